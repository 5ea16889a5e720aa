"""Merging a batch of changed and new rows into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def merge_by_key(base: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Upsert: batch rows replace base rows with the same key, other batch rows
    are inserted, and base rows without a batch row stay unchanged.

    Planned as an anti join of the base against the batch keys plus a union,
    so only keys move through the shuffle when the batch is small (AQE then
    broadcasts the key set).  Applying the same batch twice gives the same
    table.  The batch is expected to hold one row per key.
    """
    keys = batch.select(key).where(batch[key].isNotNull()).distinct()
    kept = base.join(keys, key, "left_anti")
    return kept.unionByName(batch.select(*base.columns))
