"""Transaction reports: monthly totals, per-account summaries and risk.

Every report aggregates with a partial (map-side) phase first, so the
transaction table itself is shuffled only where a per-row result needs an
attribute of its account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caixa.functions import amount_to_balance, is_clipped, sum_or_zero, utc_date
from caixa.functions.money import RISK_LEVEL
from caixa.functions.timeparse import month_of
from caixa.operators.joins import left_join_suffixed
from caixa.plans.curation import account_stats, parsed_transactions
from caixa.sources.tables import read_table, read_tables


def monthly_transaction_totals(transacoes: DataFrame) -> DataFrame:
    """Per ``mes_ano`` (``NaT`` for unparseable time): clipped total, 0 if all null."""
    return (parsed_transactions(transacoes).groupBy("mes_ano")
            .agg(sum_or_zero("valor_transacao").alias("valor_transacao")))


def next_month(label: str = "mes_ano"):
    """The ``yyyy-MM`` label of the calendar month after ``label``."""
    first = F.to_date(F.concat(F.col(label), F.lit("-01")))
    return month_of(F.add_months(first, 1))


def monthly_total_change(transacoes: DataFrame) -> DataFrame:
    """Month-over-month change of the clipped monthly total (no gap filling).

    Each monthly total is emitted twice -- as its own month's value and as
    the previous value of the next calendar month -- and one aggregation over
    the month label pairs them.  The transactions are scanned once and no
    self-join or global ``lag`` window is needed.
    """
    totals = monthly_transaction_totals(transacoes).where(F.col("mes_ano") != "NaT")
    none = F.lit(None).cast("double")
    both = totals.select(F.explode(F.array(
        F.struct(F.col("mes_ano").alias("m"), F.col("valor_transacao").alias("cur"), none.alias("prev")),
        F.struct(next_month().alias("m"), none.alias("cur"), F.col("valor_transacao").alias("prev")),
    )).alias("r")).select("r.*")
    paired = both.groupBy("m").agg(F.count("cur").alias("n"), F.max("cur").alias("valor_transacao"),
                                   F.max("prev").alias("valor_mes_anterior"))
    return paired.where(F.col("n") > 0).select(
        F.col("m").alias("mes_ano"), "valor_transacao", "valor_mes_anterior",
        (F.col("valor_transacao") - F.col("valor_mes_anterior")).alias("variacao"))


def clip_impact_by_month(transacoes: DataFrame) -> DataFrame:
    """Per month: rows, rows cut by the clip bound, totals before and after."""
    p = parsed_transactions(transacoes)
    return p.groupBy("mes_ano").agg(
        F.count(F.lit(1)).alias("num_transacoes"),
        F.count_if(F.coalesce(is_clipped("valor_bruto"), F.lit(False))).alias("num_cortadas"),
        sum_or_zero("valor_bruto").alias("valor_original"),
        sum_or_zero("valor_transacao").alias("valor_cortado"),
    )


def account_monthly_summary(transacoes: DataFrame) -> DataFrame:
    """Per account and month: rows, clipped net total, debits and credits."""
    p = parsed_transactions(transacoes).where(F.col("num_conta").isNotNull())
    v = F.col("valor_transacao")
    return p.groupBy("num_conta", "mes_ano").agg(
        F.count(F.lit(1)).alias("num_transacoes"),
        sum_or_zero(v).alias("valor_total"),
        sum_or_zero(F.when(v < 0, v)).alias("valor_debitos"),
        sum_or_zero(F.when(v > 0, v)).alias("valor_creditos"),
    )


def account_transaction_stats(transacoes: DataFrame) -> DataFrame:
    """Per account with transactions: mean unclipped amount and row count."""
    return account_stats(transacoes).select("num_conta", "valor_medio_conta", "freq_transacoes")


def account_activity_span(transacoes: DataFrame) -> DataFrame:
    """Per account: first and last instant, distinct UTC days, row count."""
    p = parsed_transactions(transacoes).where(F.col("num_conta").isNotNull())
    return p.groupBy("num_conta").agg(
        F.min("data_transacao").alias("primeira_transacao"),
        F.max("data_transacao").alias("ultima_transacao"),
        F.count_distinct(utc_date("data_transacao")).alias("dias_ativos"),
        F.count(F.lit(1)).alias("num_transacoes"),
    )


def top_accounts_by_volume(transacoes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` accounts with the largest sum of absolute amounts.

    Ties go to the smaller account number.  ``orderBy(...).limit(k)`` is
    planned as a per-partition top-k followed by a merge of k rows per
    partition; only the final k rows are numbered.
    """
    per_account = (transacoes.where(F.col("num_conta").isNotNull())
                   .groupBy("num_conta")
                   .agg(sum_or_zero(F.abs("valor_transacao")).alias("volume_absoluto")))
    order = [F.col("volume_absoluto").desc(), F.col("num_conta").asc()]
    top = per_account.orderBy(*order).limit(k)
    return top.withColumn("posicao", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def dormant_accounts(contas: DataFrame, transacoes: DataFrame) -> DataFrame:
    """Accounts that appear in no transaction row at all."""
    seen = transacoes.where(F.col("num_conta").isNotNull()).select("num_conta").distinct()
    return contas.join(seen, "num_conta", "left_anti").select("num_conta", "cod_agencia", "saldo_disponivel")


def with_balance_ratio(transacoes: DataFrame, contas: DataFrame, how: str = "left") -> DataFrame:
    """Transactions with their account's balance and ``valor_vs_saldo``."""
    bal = contas.select("num_conta", "cod_agencia", "saldo_disponivel")
    return (transacoes.join(bal, "num_conta", how)
            .withColumn("valor_vs_saldo", amount_to_balance("valor_transacao", "saldo_disponivel")))


def liquidity_risk_transactions(transacoes: DataFrame, contas: DataFrame) -> DataFrame:
    """Transactions whose absolute amount reaches the available balance.

    Rows that can never qualify -- a null or zero amount, a null or negative
    balance -- are filtered before the join, and those filters reach the
    Parquet scans.
    """
    t = transacoes.where(F.col("valor_transacao").isNotNull() & (F.col("valor_transacao") != 0))
    c = contas.where(F.col("saldo_disponivel") >= 0)
    return (with_balance_ratio(t, c, "inner")
            .where(F.col("valor_vs_saldo") >= RISK_LEVEL)
            .select("cod_transacao", "num_conta", "valor_transacao", "saldo_disponivel", "valor_vs_saldo"))


def transactions_with_branch(transacoes: DataFrame, contas: DataFrame, agencias: DataFrame) -> DataFrame:
    """Raw transactions with their account's branch, balance and branch fields."""
    acc = contas.select("num_conta", "cod_agencia", "saldo_disponivel")
    br = agencias.select("cod_agencia", F.col("nome").alias("nome_agencia"), "uf", "tipo_agencia")
    return (transacoes.join(acc, "num_conta", "left").join(br, "cod_agencia", "left")
            .select("cod_transacao", "num_conta", "data_transacao", "valor_transacao", "cod_agencia",
                    "saldo_disponivel", "nome_agencia", "uf", "tipo_agencia"))


def accounts_with_branch(contas: DataFrame, agencias: DataFrame) -> DataFrame:
    """Accounts with their branch's columns; shared names get ``_x``/``_y``."""
    return left_join_suffixed(contas, agencias, "cod_agencia")


# Job wrappers ---------------------------------------------------------------

def monthly_transaction_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_transaction_totals(read_table(spark, data_dir, "transacoes"))


def monthly_total_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_total_change(read_table(spark, data_dir, "transacoes"))


def clip_impact_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clip_impact_by_month(read_table(spark, data_dir, "transacoes"))


def account_monthly_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_monthly_summary(read_table(spark, data_dir, "transacoes"))


def account_transaction_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_transaction_stats(read_table(spark, data_dir, "transacoes"))


def account_activity_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_activity_span(read_table(spark, data_dir, "transacoes"))


def top_accounts_by_volume_job(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return top_accounts_by_volume(read_table(spark, data_dir, "transacoes"), k)


def dormant_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("contas", "transacoes"))
    return dormant_accounts(t["contas"], t["transacoes"])


def liquidity_risk_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("transacoes", "contas"))
    return liquidity_risk_transactions(t["transacoes"], t["contas"])


def transactions_with_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("transacoes", "contas", "agencias"))
    return transactions_with_branch(t["transacoes"], t["contas"], t["agencias"])


def accounts_with_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("contas", "agencias"))
    return accounts_with_branch(t["contas"], t["agencias"])
