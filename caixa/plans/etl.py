"""The nightly batch: seven raw tables in, seven curated tables out.

``full_etl`` applies the seven curation jobs with one ``as_of`` and publishes
each result as ``<source>_tratado`` under an output folder, replacing the
earlier copy atomically (see :mod:`caixa.sources.publish`).  Because every
table is published whole and under its final name only when complete, a run
that was stopped part way is repaired by simply running again with the same
inputs.  ``load_curated_csv`` exports the curated tables as CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.plans import curation
from caixa.session import fresh_work_dir, path_join
from caixa.sources.csvfiles import read_export, write_csv
from caixa.sources.publish import publish, publish_all
from caixa.sources.tables import BANK_TABLES, read_tables

CURATED_SUFFIX = "_tratado"
SHAPE_SCHEMA = "table_name string, num_rows bigint, num_columns bigint"


def curated_tables(tables: dict[str, DataFrame], as_of=None) -> dict[str, DataFrame]:
    """The seven curated tables, keyed by source table name.

    Branch KPIs see the raw, unclipped transactions.
    """
    return {
        "clientes": curation.customer_profile(tables["clientes"], as_of),
        "agencias": curation.branch_kpis(tables["agencias"], tables["contas"], tables["transacoes"]),
        "contas": curation.account_cleanup(tables["contas"]),
        "transacoes": curation.transaction_features(tables["transacoes"], tables["contas"]),
        "propostas_credito": curation.proposal_metrics(tables["propostas_credito"]),
        "colaboradores": curation.employee_cleanup(tables["colaboradores"]),
        "colaborador_agencia": curation.employee_branch_passthrough(tables["colaborador_agencia"]),
    }


def shapes(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table: name, row count and column count (one small job)."""
    parts = [df.agg(F.count(F.lit(1)).alias("num_rows"))
             .select(F.lit(name).alias("table_name"), "num_rows",
                     F.lit(len(df.columns)).cast("bigint").alias("num_columns"))
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_etl(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, as_of=None,
             order: tuple[str, ...] | None = None) -> DataFrame:
    """Curate and publish the seven tables as Parquet; return their shapes.

    The shapes are counted on the published copies (a metadata-only count).
    ``order`` chooses the publishing order (all seven by default).
    """
    curated = curated_tables(tables, as_of)
    names = order or tuple(curated)
    written = publish_all(spark, {n + CURATED_SUFFIX: curated[n] for n in names}, out_dir)
    return shapes(spark, {n: spark.read.parquet(p) for n, p in written.items()})


def full_etl_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 as_of=None) -> DataFrame:
    """Read the raw tables from ``data_dir`` and run :func:`full_etl`."""
    out = out_dir or fresh_work_dir(spark, "curated")
    return full_etl(spark, read_tables(spark, data_dir), out, as_of)


def load_curated_csv(spark: SparkSession, curated: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Export curated tables as ``<source>_tratado`` CSV folders; report shapes
    counted on what reads back from each export."""
    frames = {name + CURATED_SUFFIX: df for name, df in curated.items()}
    written = publish_all(spark, frames, out_dir, write_csv)
    return shapes(spark, {n: read_export(spark, p, frames[n].schema) for n, p in written.items()})


def load_curated_csv_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         as_of=None) -> DataFrame:
    """Curate the raw tables of ``data_dir`` and export them as CSV."""
    out = out_dir or fresh_work_dir(spark, "exports")
    return load_curated_csv(spark, curated_tables(read_tables(spark, data_dir), as_of), out)


def employee_branch_passthrough_job(spark: SparkSession, data_dir: str,
                                    out_dir: str | None = None) -> DataFrame:
    """Publish the link table as ``colaborador_agencia_tratado`` and return it."""
    out = out_dir or fresh_work_dir(spark, "curated")
    link = curation.employee_branch_passthrough_frame(spark, data_dir)
    target = publish(spark, link, path_join(out, "colaborador_agencia" + CURATED_SUFFIX))
    return spark.read.parquet(target)


def run_batch(spark: SparkSession, landing_dir: str, out_dir: str, csv_files: list[str],
              workbooks: list[str], as_of=None) -> DataFrame:
    """The whole nightly batch from a landing folder.

    Extracts the listed CSV files and workbooks into ``<out>/staged``,
    publishes the seven curated tables as Parquet under ``<out>/curated`` and
    exports them as CSV under ``<out>/exports``.  Returns the shapes read
    back from the exports.  Every table is published atomically, so the batch
    can simply be run again after a stop.
    """
    from caixa.sources.landing import extract_sources
    from caixa.sources.staging import load_stage

    staged_dir = path_join(out_dir, "staged")
    _, status = extract_sources(spark, landing_dir, staged_dir, csv_files, workbooks)
    missing = [n for n in BANK_TABLES if not status.get(n, "").startswith("loaded")]
    if missing:
        raise FileNotFoundError(f"raw tables not loaded: {', '.join(missing)} ({status})")
    tables = load_stage(spark, staged_dir, list(BANK_TABLES))
    full_etl(spark, tables, path_join(out_dir, "curated"), as_of)
    curated = {n: spark.read.parquet(path_join(out_dir, "curated", n + CURATED_SUFFIX)) for n in tables}
    return load_curated_csv(spark, curated, path_join(out_dir, "exports"))
