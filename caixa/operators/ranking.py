"""Numbering rows within groups without putting a whole group in one task.

``Window.partitionBy(group).orderBy(...)`` sorts each group inside a single
task, so one branch holding a third of all rows would be ranked by one
core.  Here the rows are range-partitioned on (group, order), which spreads a
hot group over many tasks in sorted order.  Each task numbers its slice of
each group; a small table of slice sizes (one row per task and group) gives
every slice its offset, and the offsets are joined back.  The sliced rows
are checkpointed once so that both uses see the same slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caixa.session import checkpoint_dir


def row_number_within(df: DataFrame, group: list[str], order: list[Column], name: str,
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``group`` following ``order``.

    ``order`` must make the order total (end with a unique column) so the
    numbering is deterministic.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    checkpoint_dir(df.sparkSession)
    # The slice a row lands in depends on sampled range bounds, so it is
    # materialised once; both the numbering and the slice sizes read it.
    ranged = df.repartitionByRange(n, *keys).withColumn("_fatia", F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy("_fatia", *group).orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(local_w))
    sizes = local.groupBy("_fatia", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_fatia").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    o = offsets.select(F.col("_fatia").alias("_of"), *[F.col(g).alias(f"_o_{g}") for g in group], "_offset")
    cond = [F.col("_fatia") == F.col("_of")] + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group]
    joined = local.join(o, cond, "left")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias(name))
