"""Equi-joins used by the jobs.

Null keys never match (SQL equality).  Dimension-sized sides are left for the
optimizer to broadcast: the static size estimate covers the fixed branch table
and AQE converts a join to a broadcast at run time once an aggregated side is
measured below ``spark.sql.adaptive.autoBroadcastJoinThreshold``.  Larger
sides are sort-merge joined, and AQE splits skewed partitions (a hot account
or employee) of the detail side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def left_join_suffixed(left: DataFrame, right: DataFrame, on: str,
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left join on one key; other names present on both sides get suffixes.

    Output columns: the left columns in order, then the right ones, with the
    key once (in the left's position).
    """
    clash = (set(left.columns) & set(right.columns)) - {on}
    lsuf, rsuf = suffixes
    lcols = [left[c].alias(c + lsuf) if c in clash else left[c] for c in left.columns]
    rcols = [right[c].alias(c + rsuf) if c in clash else right[c] for c in right.columns if c != on]
    return left.join(right, left[on] == right[on], "left").select(*lcols, *rcols)


def attach(detail: DataFrame, lookup: DataFrame, on: str | list[str]) -> DataFrame:
    """Left-join a keyed lookup (one row per key) onto detail rows."""
    return detail.join(lookup, on, "left")
