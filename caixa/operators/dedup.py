"""Removing repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_repeated(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct ``key``.

    For tables whose rows with equal keys are copies, which copy survives does
    not matter.  Spark plans this as a hash aggregate with a partial phase, so
    copies are removed inside each partition before the shuffle.
    """
    return df.dropDuplicates([key])
