"""Streaming jobs over arriving transactions and credit proposals.

Sources are folders (or globs) of Parquet files in the raw tables' schema;
each new file is a delivery.  Every job keeps its progress and state in a
checkpoint folder, so it can be stopped and restarted at any point without
losing or double-counting rows.  ``run_*`` functions process everything
available and stop (``availableNow``), which is how a scheduled job drains
its input; the same query can run continuously with another trigger.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.functions import amount_to_balance, clip_amount, month_label, parse_instant, sum_or_zero, utc_date
from caixa.functions.money import RISK_LEVEL
from caixa.operators.metrics import approval_stats
from caixa.session import fresh_work_dir, path_join
from caixa.sources.tables import SCHEMAS, read_table
from caixa.sources.publish import is_folder, publish
from caixa.streaming.sinks import changelog_writer, current_state

DEFAULT_LATENESS = "2 days"
DEFAULT_AHEAD = "1 day"


def read_stream(spark: SparkSession, table: str, source: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one raw table's rows from Parquet files under ``source``."""
    r = spark.readStream.schema(SCHEMAS[table])
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


def _drain(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _run_changelog(agg: DataFrame, out_dir: str, keys: list[str]) -> DataFrame:
    """Drain into the change log, then publish the current state as
    ``<out_dir>/current`` and return it."""
    writer = agg.writeStream.outputMode("update").foreachBatch(changelog_writer(out_dir))
    _drain(writer, path_join(out_dir, "_checkpoint"))
    spark = agg.sparkSession
    target = publish(spark, current_state(spark, out_dir, keys), path_join(out_dir, "current"))
    return spark.read.parquet(target)


def _run_append(rows: DataFrame, out_dir: str) -> None:
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", path_join(out_dir, "data"))
    _drain(writer, path_join(out_dir, "_checkpoint"))


# Running aggregates -----------------------------------------------------------

def monthly_totals_stream(transactions: DataFrame) -> DataFrame:
    """Clipped totals per UTC month (``NaT`` for unparseable time); no watermark,
    so a late row still updates its month."""
    t = transactions.select(month_label(parse_instant("data_transacao")).alias("mes_ano"),
                            clip_amount("valor_transacao").alias("v"))
    return t.groupBy("mes_ano").agg(sum_or_zero("v").alias("valor_transacao"))


def account_activity_stream(transactions: DataFrame) -> DataFrame:
    """Per account: rows, net raw volume and latest instant (never moves back)."""
    t = transactions.where(F.col("num_conta").isNotNull()).select(
        "num_conta", "valor_transacao", parse_instant("data_transacao").alias("ts"))
    return t.groupBy("num_conta").agg(
        F.count(F.lit(1)).alias("freq_transacoes"), sum_or_zero("valor_transacao").alias("valor_total"),
        F.max("ts").alias("ultima_transacao"))


def branch_volume_stream(transactions: DataFrame, contas: DataFrame) -> DataFrame:
    """Per branch code: rows and net raw volume, enriched from static accounts."""
    owners = contas.where(F.col("cod_agencia").isNotNull()).select("num_conta", "cod_agencia")
    return (transactions.join(owners, "num_conta").groupBy("cod_agencia")
            .agg(F.count(F.lit(1)).alias("num_transacoes"), sum_or_zero("valor_transacao").alias("volume_transacoes")))


def employee_approval_stream(proposals: DataFrame) -> DataFrame:
    """Per employee: approved proposals, all proposals and the rate."""
    return approval_stats(proposals, "cod_colaborador", "taxa_aprovacao_colab")


def liquidity_alerts_stream(transactions: DataFrame, contas: DataFrame) -> DataFrame:
    """Arriving transactions whose absolute amount reaches the balance."""
    bal = contas.where(F.col("saldo_disponivel") >= 0).select("num_conta", "saldo_disponivel")
    arriving = transactions.where(F.col("valor_transacao").isNotNull() & (F.col("valor_transacao") != 0))
    return (arriving.join(bal, "num_conta")
            .withColumn("valor_vs_saldo", amount_to_balance("valor_transacao", "saldo_disponivel"))
            .where(F.col("valor_vs_saldo") >= RISK_LEVEL)
            .select("cod_transacao", "num_conta", "valor_transacao", "saldo_disponivel", "valor_vs_saldo"))


def dedup_stream(transactions: DataFrame) -> DataFrame:
    """First delivery of each transaction id, however late a repeat arrives."""
    return transactions.dropDuplicates(["cod_transacao"])


def _dated_ahead(instant: Column, ahead: str) -> Column:
    """Whether an instant lies further ahead of its arrival than clocks can differ."""
    return instant > F.current_timestamp() + F.expr(f"interval {ahead}")


def misdated_stream(transactions: DataFrame, ahead: str = DEFAULT_AHEAD) -> DataFrame:
    """Transactions dated more than ``ahead`` after their arrival, as delivered."""
    return transactions.where(_dated_ahead(parse_instant("data_transacao"), ahead))


def daily_volume_stream(transactions: DataFrame, lateness: str = DEFAULT_LATENESS, ahead: str = DEFAULT_AHEAD) -> DataFrame:
    """Per UTC day: rows and net raw volume, final once the watermark passes
    the day's end plus ``lateness``; rows arriving later are dropped.

    Rows of :func:`misdated_stream` are left out before the watermark, which one
    wrong date would otherwise move past all others."""
    ts = F.col("ts")
    t = (transactions.select(parse_instant("data_transacao").alias("ts"), "valor_transacao")
         .where(ts.isNotNull() & ~_dated_ahead(ts, ahead)).withWatermark("ts", lateness))
    return (t.groupBy(F.window("ts", "1 day")).agg(
        F.count(F.lit(1)).alias("num_transacoes"), sum_or_zero("valor_transacao").alias("volume_transacoes"))
        .select(utc_date(F.col("window.start")).alias("dia"), "num_transacoes", "volume_transacoes"))


# Runners: drain the source, then return the current result ------------------

def run_monthly_totals(spark: SparkSession, source: str, out_dir: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    s = read_stream(spark, "transacoes", source, glob, max_files_per_trigger)
    return _run_changelog(monthly_totals_stream(s), out_dir, ["mes_ano"])


def run_account_activity(spark: SparkSession, source: str, out_dir: str, glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    s = read_stream(spark, "transacoes", source, glob, max_files_per_trigger)
    return _run_changelog(account_activity_stream(s), out_dir, ["num_conta"])


def run_branch_volume(spark: SparkSession, source: str, contas: DataFrame, out_dir: str,
                      glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    s = read_stream(spark, "transacoes", source, glob, max_files_per_trigger)
    return _run_changelog(branch_volume_stream(s, contas), out_dir, ["cod_agencia"])


def run_employee_approval(spark: SparkSession, source: str, out_dir: str, glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    s = read_stream(spark, "propostas_credito", source, glob, max_files_per_trigger)
    return _run_changelog(employee_approval_stream(s), out_dir, ["cod_colaborador"]).select(
        "cod_colaborador", "num_aprovadas", "total_propostas", "taxa_aprovacao_colab")


def run_liquidity_alerts(spark: SparkSession, source: str, contas: DataFrame, out_dir: str,
                         glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    s = read_stream(spark, "transacoes", source, glob, max_files_per_trigger)
    _run_append(liquidity_alerts_stream(s, contas), out_dir)
    return spark.read.parquet(path_join(out_dir, "data"))


def run_dedup(spark: SparkSession, source: str, out_dir: str, glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    _run_append(dedup_stream(read_stream(spark, "transacoes", source, glob, max_files_per_trigger)), out_dir)
    return spark.read.parquet(path_join(out_dir, "data"))


def run_daily_volume(spark: SparkSession, source: str, out_dir: str, lateness: str = DEFAULT_LATENESS,
                     glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Finished days below ``<out_dir>/data``; misdated transactions below ``<out_dir>/misdated/data``."""
    s = read_stream(spark, "transacoes", source, glob, max_files_per_trigger)
    _run_append(daily_volume_stream(s, lateness), out_dir)
    _run_append(misdated_stream(s), path_join(out_dir, "misdated"))
    return spark.read.parquet(path_join(out_dir, "data"))


# Jobs over a data folder: stream the table's file(s) through a fresh checkpoint.

def _table_source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str | None]:
    """Where a table's deliveries land: its own folder of files, or the one
    ``<table>.parquet`` file inside ``data_dir`` (selected by a glob filter)."""
    folder = path_join(data_dir, f"{table}.parquet")
    if is_folder(spark, folder):
        return folder, None
    return data_dir, f"{table}.parquet"


def stream_monthly_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped monthly totals kept current over the transaction stream."""
    src, glob = _table_source(spark, data_dir, "transacoes")
    return run_monthly_totals(spark, src, fresh_work_dir(spark, "streams", "monthly_totals"), glob)


def stream_account_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account running count, net volume and latest instant over the stream."""
    src, glob = _table_source(spark, data_dir, "transacoes")
    return run_account_activity(spark, src, fresh_work_dir(spark, "streams", "account_activity"), glob)


def stream_branch_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running net volume per branch, joining each arriving row to static accounts."""
    src, glob = _table_source(spark, data_dir, "transacoes")
    return run_branch_volume(spark, src, read_table(spark, data_dir, "contas"),
                             fresh_work_dir(spark, "streams", "branch_volume"), glob)


def stream_employee_approval_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running approval counts and rate per employee over the proposal stream."""
    src, glob = _table_source(spark, data_dir, "propostas_credito")
    return run_employee_approval(spark, src, fresh_work_dir(spark, "streams", "employee_approval"), glob)


def stream_liquidity_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for arriving transactions whose absolute amount reaches the balance."""
    src, glob = _table_source(spark, data_dir, "transacoes")
    return run_liquidity_alerts(spark, src, read_table(spark, data_dir, "contas"),
                                fresh_work_dir(spark, "streams", "liquidity_alerts"), glob)


def stream_dedup_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction id passed on once, however late a repeat arrives."""
    src, glob = _table_source(spark, data_dir, "transacoes")
    return run_dedup(spark, src, fresh_work_dir(spark, "streams", "dedup"), glob)


def stream_daily_volume_watermarked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume per UTC day, final after a lateness allowance; later rows dropped."""
    src, glob = _table_source(spark, data_dir, "transacoes")
    return run_daily_volume(spark, src, fresh_work_dir(spark, "streams", "daily_volume"), glob=glob)
