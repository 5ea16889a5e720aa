"""What changed between two runs of the batch, record by record, before the later one is published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caixa.plans.etl import CURATED_SUFFIX
from caixa.session import path_join
from caixa.sources.publish import publish
from caixa.sources.tables import KEYS

#: Doubles that differ by no more, absolutely or in proportion to the larger, are equal.
TOLERANCE = 1e-6
SUMMARY = ("table_name string, num_iguais bigint, num_alteradas bigint, num_novas bigint, num_removidas bigint, "
           "colunas_alteradas array<string>")


def _differs(before: Column, after: Column, is_double: bool) -> Column:
    if not is_double:
        return ~before.eqNullSafe(after)
    near = F.abs(before - after) <= TOLERANCE * F.greatest(F.lit(1.0), F.abs(before), F.abs(after))
    return ~(before.eqNullSafe(after) | F.coalesce(near, F.lit(False)))


def compared_records(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """``(key, situacao, celulas, registro)`` for each record that either table has.

    ``situacao`` is ``igual``, ``alterada``, ``nova`` or ``removida``; ``celulas``
    holds the differing cells as text, ``(coluna, antes, depois)``, and ``registro``
    a new or removed record as JSON.  Rows with equal keys are copies and count
    once.  A column that only one table has, or whose type has changed, is compared
    as text, and is null where it is missing.

    Plan: both tables go through one aggregate by key, which drops copies and pairs
    the records, so each row is shuffled once.
    """
    types = [dict(before.dtypes), dict(after.dtypes)]
    names = [c for c in dict.fromkeys([*before.columns, *after.columns]) if c != key]

    def record(df: DataFrame) -> Column:
        cells = []
        for c in names:
            cell = F.col(c) if c in df.columns else F.lit(None)
            cells.append((cell if types[0].get(c) == types[1].get(c) else cell.cast("string")).alias(c))
        return F.struct(*cells)

    was, now = F.col("was"), F.col("now")
    cells = [F.when(_differs(was[c], now[c], types[0].get(c) == types[1].get(c) == "double"),
                    F.struct(F.lit(c).alias("coluna"), was[c].cast("string").alias("antes"), now[c].cast("string").alias("depois")))
             for c in names]
    rows = (before.select(key, record(before).alias("was"))
            .unionByName(after.select(key, record(after).alias("now")), allowMissingColumns=True))
    both = rows.groupBy(key).agg(*(F.first(side, ignorenulls=True).alias(side) for side in ("was", "now")))
    kept = was.isNotNull() & now.isNotNull()
    state = (F.when(was.isNull(), "nova").when(now.isNull(), "removida")
             .when(F.size("celulas") > 0, "alterada").otherwise("igual"))
    return (both.withColumn("celulas", F.when(kept, F.array_compact(F.array(*cells))))
            .select(key, state.alias("situacao"), "celulas",
                    F.when(~kept, F.coalesce(F.to_json(was), F.to_json(now))).alias("registro")))


def compare_curated_runs(spark: SparkSession, before_dir: str, after_dir: str, changes_dir: str) -> DataFrame:
    """Compare the curated tables below two folders; one summary row per table.

    All changed, new and removed records go to ``<changes_dir>/<table>``.  They are
    counted while they are written, so each table is compared once.
    """
    summary = []
    for source, key in KEYS.items():
        name = source + CURATED_SUFFIX
        if source == "contas_encerradas":  # not a curated table
            continue
        before, after = (spark.read.parquet(path_join(d, name)) for d in (before_dir, after_dir))
        seen, state = Observation(), F.col("situacao")
        columns = [c for c in dict.fromkeys([*before.columns, *after.columns]) if c != key]
        records = compared_records(before, after, key).observe(
            seen, *(F.count_if(state == s).alias(s) for s in ("igual", "alterada", "nova", "removida")),
            *(F.count_if(F.array_contains("celulas.coluna", c)).alias(f"em {c}") for c in columns))
        publish(spark, records.where(state != "igual"), path_join(changes_dir, name))
        n = seen.get
        summary.append((name, n["igual"], n["alterada"], n["nova"], n["removida"], [c for c in columns if n[f"em {c}"]]))
    return spark.createDataFrame(summary, SUMMARY)
