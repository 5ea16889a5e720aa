"""Group metrics shared by several jobs.

All of them are hash aggregations with a partial (map-side) phase, so a hot
key such as the digital-channel employee or the clearing account is reduced
inside each input partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caixa.functions.codes import APPROVED_STATUS


def approved(status: Column | str = "status_proposta") -> Column:
    """True only for the exact status ``Aprovada`` (case and blanks matter)."""
    col = F.col(status) if isinstance(status, str) else status
    return F.coalesce(col == F.lit(APPROVED_STATUS), F.lit(False))


def approval_stats(proposals: DataFrame, key: str, rate_name: str,
                   approved_name: str = "num_aprovadas",
                   total_name: str = "total_propostas") -> DataFrame:
    """Per non-null ``key``: approved rows, all rows and 100 * approved / all."""
    return (proposals.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count_if(approved()).alias(approved_name), F.count(F.lit(1)).alias(total_name))
            .withColumn(rate_name, F.col(approved_name) / F.col(total_name) * 100.0))


def percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole``, null when ``whole`` is 0 or null."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.when(w > 0, p * 100.0 / w)


def attach_group_metrics(df: DataFrame, keys: list[str], metrics: dict[str, Column],
                         method: str = "aggregate") -> DataFrame:
    """Attach per-group aggregates to every row of ``df``.

    ``metrics`` maps output names to aggregate expressions.  Rows with a null
    key get null metrics (null keys form no group).

    * ``method="aggregate"`` groups with a partial aggregation and left-joins
      the result back: a hot key costs one partial row per task, and AQE
      splits its partition of the detail side in the join.  Use this for
      large or skewed data.
    * ``method="window"`` evaluates the aggregates over
      ``Window.partitionBy(keys)``, which keeps the rows in one pass but sorts
      each group inside one task.  Use it only where groups are bounded.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    if method == "window":
        w = Window.partitionBy(*keys)
        return df.select("*", *[F.when(present, agg.over(w)).alias(name) for name, agg in metrics.items()])
    if method != "aggregate":
        raise ValueError(f"unknown method {method!r}")
    grouped = df.where(present).groupBy(*keys).agg(*[agg.alias(name) for name, agg in metrics.items()])
    return df.join(grouped, keys, "left").select(*df.columns, *metrics)
