"""Branch reports: rankings, roll-ups by state and month, risk and staffing.

Transactions reach a branch through their account.  They are first reduced
to one row per account (or per account and month) with a partial aggregate,
and only those reduced rows are joined to accounts and branches, so the raw
transaction table is never shuffled here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caixa.functions import (
    ACCOUNT_TYPE_LABELS,
    age_years,
    parse_day_first_date,
    recode,
    state_name,
    sum_or_zero,
)
from caixa.functions.money import RISK_LEVEL
from caixa.operators.metrics import approval_stats, percent
from caixa.plans.curation import account_volume, branch_volume, parsed_transactions
from caixa.plans.transactions import with_balance_ratio
from caixa.sources.tables import read_tables


def branch_volume_ranking(agencias: DataFrame, contas: DataFrame, transacoes: DataFrame) -> DataFrame:
    """Branches with a net volume, ranked largest first (ties share a rank).

    The ranking window has no partition key; it runs over one row per branch
    of the fixed-size branch table, after all heavy work is aggregated away.
    """
    vol = agencias.select("cod_agencia").join(branch_volume(contas, transacoes), "cod_agencia")
    w = Window.orderBy(F.col("volume_transacoes").desc())
    return vol.select("cod_agencia", "volume_transacoes", F.rank().over(w).cast("bigint").alias("posicao"))


def _mapped_branches(agencias: DataFrame) -> DataFrame:
    return (agencias.select("cod_agencia", state_name("uf").alias("uf"))
            .where(F.col("uf").isNotNull()))


def branch_kpis_by_state(agencias: DataFrame, contas: DataFrame, transacoes: DataFrame) -> DataFrame:
    """Branch KPIs rolled up per mapped state (null states left out).

    The mean balance is over accounts, not a mean of branch means.
    """
    br = _mapped_branches(agencias)
    accounts = (contas.select("num_conta", "cod_agencia", "saldo_disponivel")
                .join(br, "cod_agencia")
                .join(account_volume(transacoes), "num_conta", "left"))
    per_state = accounts.groupBy("uf").agg(
        F.count(F.lit(1)).alias("num_contas"),
        F.avg("saldo_disponivel").alias("saldo_medio"),
        F.sum("n_linhas").alias("_n"),
        F.sum("soma_valor").alias("_v"),
    )
    counts = br.groupBy("uf").agg(F.count(F.lit(1)).alias("num_agencias"))
    return (counts.join(per_state, "uf", "left")
            .select("uf", "num_agencias",
                    F.coalesce("num_contas", F.lit(0)).cast("bigint").alias("num_contas"),
                    "saldo_medio",
                    F.when(F.col("_n") > 0, F.coalesce(F.col("_v"), F.lit(0.0))).alias("volume_transacoes")))


def account_month_volume(transacoes: DataFrame) -> DataFrame:
    """Per non-null account and ``mes_ano``: rows and raw signed sum."""
    return (parsed_transactions(transacoes).where(F.col("num_conta").isNotNull())
            .groupBy("num_conta", "mes_ano")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("valor_bruto").alias("v")))


def branch_monthly_volume(transacoes: DataFrame, contas: DataFrame) -> DataFrame:
    """Per branch code (from accounts) and UTC month: rows and net volume."""
    owners = contas.where(F.col("cod_agencia").isNotNull()).select("num_conta", "cod_agencia")
    return (account_month_volume(transacoes).join(owners, "num_conta")
            .groupBy("cod_agencia", "mes_ano")
            .agg(F.sum("n").alias("num_transacoes"), sum_or_zero("v").alias("volume_transacoes")))


def state_monthly_volume(transacoes: DataFrame, contas: DataFrame, agencias: DataFrame) -> DataFrame:
    """Per mapped branch state and UTC month: rows and net volume."""
    owners = contas.where(F.col("cod_agencia").isNotNull()).select("num_conta", "cod_agencia")
    return (account_month_volume(transacoes).join(owners, "num_conta")
            .join(_mapped_branches(agencias), "cod_agencia")
            .groupBy("uf", "mes_ano")
            .agg(F.sum("n").alias("num_transacoes"), sum_or_zero("v").alias("volume_transacoes")))


def branch_account_type_mix(contas: DataFrame) -> DataFrame:
    """Per branch code and labelled account type: accounts, balance, overdrafts."""
    return (contas.where(F.col("cod_agencia").isNotNull())
            .withColumn("tipo_conta", recode("tipo_conta", ACCOUNT_TYPE_LABELS))
            .groupBy("cod_agencia", "tipo_conta")
            .agg(F.count(F.lit(1)).alias("num_contas"),
                 F.sum("saldo_disponivel").alias("saldo_total"),
                 F.count_if(F.col("saldo_disponivel") < 0).alias("num_negativos")))


def branch_liquidity_risk(agencias: DataFrame, contas: DataFrame, transacoes: DataFrame) -> DataFrame:
    """Per branch: transactions with a known amount-to-balance ratio, those at
    or above the risk level, and their share in percent."""
    t = transacoes.select("num_conta", "valor_transacao").where(F.col("valor_transacao").isNotNull())
    c = contas.where(F.col("saldo_disponivel").isNotNull() & F.col("cod_agencia").isNotNull())
    r = (with_balance_ratio(t, c, "inner")
         .where(F.col("valor_vs_saldo").isNotNull() & F.col("cod_agencia").isNotNull())
         .groupBy("cod_agencia")
         .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("valor_vs_saldo") >= RISK_LEVEL).alias("k")))
    out = agencias.select("cod_agencia").join(r, "cod_agencia", "left")
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    k = F.coalesce("k", F.lit(0)).cast("bigint")
    return out.select("cod_agencia", n.alias("num_transacoes"), k.alias("num_risco"),
                      percent(k, n).alias("taxa_risco"))


def branch_monthly_liquidity(transacoes: DataFrame, contas: DataFrame) -> DataFrame:
    """Per branch code (from accounts) and UTC month: transactions with a known
    amount-to-balance ratio, those at or above the risk level, and their share
    in percent -- liquidity risk over time."""
    t = parsed_transactions(transacoes).select("num_conta", "mes_ano", F.col("valor_bruto").alias("valor_transacao"))
    return (with_balance_ratio(t, contas, "inner")
            .where(F.col("valor_vs_saldo").isNotNull() & F.col("cod_agencia").isNotNull())
            .groupBy("cod_agencia", "mes_ano")
            .agg(F.count(F.lit(1)).alias("num_transacoes"),
                 F.count_if(F.col("valor_vs_saldo") >= RISK_LEVEL).alias("num_risco"))
            .withColumn("taxa_risco", percent("num_risco", "num_transacoes")))


def distinct_links(colaborador_agencia: DataFrame) -> DataFrame:
    """Employee-to-branch links with repeated deliveries counted once."""
    return colaborador_agencia.select("cod_colaborador", "cod_agencia").distinct()


def branch_approval_rates(agencias: DataFrame, colaborador_agencia: DataFrame,
                          propostas: DataFrame) -> DataFrame:
    """Per branch: proposals of its linked employees, approvals and the rate.

    Proposals are reduced to one row per employee before meeting the link
    table, so the proposal table is not joined row by row.
    """
    emp = approval_stats(propostas, "cod_colaborador", "_rate")
    per_branch = (distinct_links(colaborador_agencia).join(emp, "cod_colaborador")
                  .groupBy("cod_agencia")
                  .agg(F.sum("total_propostas").alias("p"), F.sum("num_aprovadas").alias("a")))
    out = agencias.select("cod_agencia").join(per_branch, "cod_agencia", "left")
    p = F.coalesce("p", F.lit(0)).cast("bigint")
    a = F.coalesce("a", F.lit(0)).cast("bigint")
    return out.select("cod_agencia", p.alias("num_propostas"), a.alias("num_aprovadas"),
                      percent(a, p).alias("taxa_aprovacao"))


def employee_ages(colaboradores: DataFrame, as_of=None) -> DataFrame:
    """Per employee: age from the ``d/M/yyyy`` birth date (null if unparseable)."""
    return colaboradores.select(
        "cod_colaborador", age_years(parse_day_first_date("data_nascimento"), as_of).alias("idade"))


def branch_staffing(agencias: DataFrame, colaborador_agencia: DataFrame,
                    colaboradores: DataFrame, as_of=None) -> DataFrame:
    """Per branch: distinct linked employees and the mean age of those known."""
    per_branch = (distinct_links(colaborador_agencia)
                  .join(employee_ages(colaboradores, as_of), "cod_colaborador", "left")
                  .groupBy("cod_agencia")
                  .agg(F.count(F.lit(1)).alias("n"), F.avg("idade").alias("idade_media")))
    return (agencias.select("cod_agencia").join(per_branch, "cod_agencia", "left")
            .select("cod_agencia", F.coalesce("n", F.lit(0)).cast("bigint").alias("num_colaboradores"),
                    "idade_media"))


# Job wrappers ---------------------------------------------------------------

def branch_volume_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("agencias", "contas", "transacoes"))
    return branch_volume_ranking(t["agencias"], t["contas"], t["transacoes"])


def branch_kpis_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("agencias", "contas", "transacoes"))
    return branch_kpis_by_state(t["agencias"], t["contas"], t["transacoes"])


def branch_monthly_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("transacoes", "contas"))
    return branch_monthly_volume(t["transacoes"], t["contas"])


def state_monthly_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("transacoes", "contas", "agencias"))
    return state_monthly_volume(t["transacoes"], t["contas"], t["agencias"])


def branch_account_type_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return branch_account_type_mix(read_tables(spark, data_dir, ("contas",))["contas"])


def branch_liquidity_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("agencias", "contas", "transacoes"))
    return branch_liquidity_risk(t["agencias"], t["contas"], t["transacoes"])


def branch_monthly_liquidity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("transacoes", "contas"))
    return branch_monthly_liquidity(t["transacoes"], t["contas"])


def branch_approval_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("agencias", "colaborador_agencia", "propostas_credito"))
    return branch_approval_rates(t["agencias"], t["colaborador_agencia"], t["propostas_credito"])


def branch_staffing_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = read_tables(spark, data_dir, ("agencias", "colaborador_agencia", "colaboradores"))
    return branch_staffing(t["agencias"], t["colaborador_agencia"], t["colaboradores"], as_of)
