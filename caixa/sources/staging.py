"""Typed table sets handed from one stage of a batch to the next.

A stage is a folder with one Parquet table per name.  Saving publishes each
table atomically; loading returns the tables with their schemas and fails
with ``FileNotFoundError`` when the stage or a requested table is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caixa.session import path_join
from caixa.sources.publish import _fs, publish_all


def save_stage(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Publish every table as ``<folder>/<name>`` (concurrently); return the paths."""
    return publish_all(spark, tables, folder) if tables else {}


def stage_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables in a stage folder (hidden and staging folders skipped)."""
    fs, path, _ = _fs(spark, folder)
    if not fs.exists(path):
        raise FileNotFoundError(folder)
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def load_stage(spark: SparkSession, folder: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The tables of a stage, keyed by name."""
    available = stage_names(spark, folder)
    wanted = available if names is None else list(names)
    missing = [n for n in wanted if n not in available]
    if missing:
        raise FileNotFoundError(f"{folder}: missing {', '.join(missing)}")
    return {n: spark.read.parquet(path_join(folder, n)) for n in wanted}
