"""Exactly-once sinks for Structured Streaming queries.

* Append-only results (alerts, first deliveries) use Spark's Parquet file
  sink, whose commit log makes every micro-batch visible exactly once, even
  when a batch is re-run after a restart.
* Running aggregates are emitted in ``update`` mode into a change log: each
  micro-batch's changed rows are written once as ``changes/lote=<batch id>``
  (a batch that already has a folder is skipped on replay, and a folder is
  only moved into place when complete).  The current table is the newest
  change per key, read with :func:`current_state`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.session import path_join
from caixa.sources.publish import _fs, path_exists, publish

BATCH_COLUMN = "lote"


def changelog_writer(out_dir: str):
    """A ``foreachBatch`` function writing each batch's changes exactly once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        final = path_join(out_dir, "changes", f"{BATCH_COLUMN}={batch_id}")
        fs, final_path, jvm = _fs(spark, final)
        if fs.exists(final_path):
            return
        staging = path_join(out_dir, "_staging", f"{batch_id}-{uuid.uuid4().hex[:12]}")
        batch.write.mode("errorifexists").parquet(staging)
        fs.mkdirs(final_path.getParent())
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), final_path) and not fs.exists(final_path):
            raise OSError(f"could not commit batch {batch_id} to {final}")
    return write


def _changes_since_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    changes = spark.read.parquet(path_join(out_dir, "changes"))
    snapshot_path = path_join(out_dir, "snapshot")
    if not path_exists(spark, snapshot_path):
        return changes
    snapshot = spark.read.parquet(snapshot_path)
    upto = snapshot.agg(F.max(BATCH_COLUMN)).first()[0]
    return snapshot.unionByName(changes.where(F.col(BATCH_COLUMN) > upto))


def current_state(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The latest row per key of a change log written by :func:`changelog_writer`
    (the last snapshot plus the changes of later batches)."""
    changes = _changes_since_snapshot(spark, out_dir)
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_changelog(spark: SparkSession, out_dir: str, keys: list[str]) -> str:
    """Publish the current state as ``snapshot`` tagged with its newest batch id.

    Later reads start from the snapshot, so their cost no longer grows with
    the number of batches; older change folders can then be expired by the
    storage's retention policy.
    """
    changes = _changes_since_snapshot(spark, out_dir)
    upto = changes.agg(F.max(BATCH_COLUMN)).first()[0]
    state = current_state(spark, out_dir, keys).withColumn(BATCH_COLUMN, F.lit(upto).cast("int"))
    return publish(spark, state, path_join(out_dir, "snapshot"))


