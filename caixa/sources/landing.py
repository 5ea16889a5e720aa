"""Extracting the landing area: CSV files and a workbook into staged tables.

The landing folder holds one CSV file per table (UTF-8, or Latin-1 for older
exports) and the customer table as a workbook.  Every listed source is read
with its declared schema, missing-value tokens become null, and the table is
staged as Parquet under its file stem.  A listed file that is absent or
unreadable is reported and skipped; the others still load.  Rows rejected for
surplus fields and values that don't fit their column's type are counted in the
source's status.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caixa.plans.etl import shapes
from caixa.session import path_join
from caixa.sources.csvfiles import cast_to_schema, count_losses, inspect_files, null_tokens_to_null, read_landing_csv
from caixa.sources.publish import path_exists
from caixa.sources.staging import load_stage, save_stage
from caixa.sources.tables import SCHEMAS
from caixa.sources.workbook import read_workbooks, workbook_status

#: Columns that hold ``dd/MM/yyyy`` text; date cells of a workbook are brought to that form.
DAY_FIRST_COLUMNS = ("data_nascimento",)

log = logging.getLogger(__name__)

CSV_SOURCES = ("agencias", "colaborador_agencia", "colaboradores", "contas", "propostas_credito", "transacoes")


def _local(path: str) -> str:
    """A path without a ``file:`` scheme, for matching listed and found files."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return path.rstrip("/")


def _belongs(found: str, listed: str) -> bool:
    f, p = _local(found), _local(listed)
    return f == p or f.startswith(p + "/")


def _stem(name: str) -> str:
    return os.path.splitext(os.path.basename(name))[0]


def extract_sources(spark: SparkSession, landing_dir: str, staged_dir: str,
                    csv_files: list[str], workbooks: list[str]) -> tuple[DataFrame, dict[str, str]]:
    """Stage every readable listed source; return (shapes, status per source).

    Encodings (and fields spanning lines) of all present CSV files are
    detected in one distributed pass.
    """
    status: dict[str, str] = {}
    present = []
    for f in csv_files:
        p = path_join(landing_dir, f)
        if path_exists(spark, p):
            present.append(p)
        else:
            status[_stem(f)] = "missing"
            log.warning("source %s is missing; skipped", p)
    found = inspect_files(spark, present) if present else {}
    frames: dict[str, DataFrame] = {}
    losses: dict[str, Observation] = {}
    for p in present:
        name = _stem(p)
        mine = {k: v for k, v in found.items() if _belongs(k, p)}
        if not mine:
            status[name] = "unreadable"
            log.warning("source %s has no lines; skipped", p)
            continue
        losses[name] = Observation()
        frames[name] = read_landing_csv(spark, p, SCHEMAS.get(name), mine, losses[name])
        status[name] = "loaded:" + ",".join(sorted({enc for enc, _ in mine.values()}))
    for w in workbooks:
        p = path_join(landing_dir, w)
        name = _stem(w)
        if not path_exists(spark, p):
            status[name] = "missing"
            log.warning("workbook %s is missing; skipped", p)
            continue
        if not workbook_status(spark, p).agg(F.bool_and("ok")).first()[0]:
            status[name] = "unreadable"
            log.warning("workbook %s cannot be read; skipped", p)
            continue
        schema = SCHEMAS.get(name)
        raw = read_workbooks(spark, p, [f.name for f in schema.fields] if schema else None, DAY_FIRST_COLUMNS)
        losses[name] = Observation()
        frames[name] = cast_to_schema(count_losses(null_tokens_to_null(raw), schema, losses[name]), schema)
        status[name] = "loaded:workbook"
    if not frames:
        return spark.createDataFrame([], "table_name string, num_rows bigint, num_columns bigint"), status
    save_stage(spark, frames, staged_dir)
    for name, lost in losses.items():
        for what in ("rejected_rows", "unreadable_values"):
            if n := lost.get.get(what):
                status[name] += f";{what}={n}"
                log.warning("source %s: %s %s", name, n, what.replace("_", " "))
    staged = load_stage(spark, staged_dir, list(frames))
    return shapes(spark, dict(sorted(staged.items()))), status
