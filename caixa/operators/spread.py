"""Dividing rows among as many tasks as their number asks for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task sorts: some hundred MB at most.
TASK_ROWS = 1_000_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` divided by ``keys``, ``rows`` being about the number of its rows.

    The session's number of shuffle partitions is a fixed one, so what a task
    holds would grow with the table.  Large tables get more partitions here.
    """
    parts = -(-rows // TASK_ROWS)
    if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(parts, *keys)
    return df.repartition(*keys)


def without_copies(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``df`` without rows that repeat another in the columns ``group`` and ``order``.

    Copies are found as neighbours, so a window over ``group`` that goes by the
    first columns of ``order`` needs no further sort, and no task a table of its rows.
    """
    row = F.struct(*order)
    before = F.lag(row).over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("_copy", F.coalesce(before == row, F.lit(False))).where("not _copy").drop("_copy")
