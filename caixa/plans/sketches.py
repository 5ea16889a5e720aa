"""Approximate answers with bounded error, computed with mergeable sketches.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``) and
quantiles the Greenwald-Khanna summary behind ``percentile_approx``.  Both are
aggregate buffers that merge across partitions, so a hot branch or month is
summarised inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.plans.curation import parsed_transactions
from caixa.sources.tables import read_table, read_tables

# HLL sketch size: 2^14 buckets, relative standard error about 0.8%, which
# keeps every estimate well inside a 5% error budget.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Estimated number of distinct non-null values of ``col`` (an aggregate)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_active_accounts_by_month(transacoes: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct accounts with transactions per UTC month (no ``NaT``); 0 if no row names its account."""
    p = parsed_transactions(transacoes).where(F.col("mes_ano") != "NaT")
    estimate = F.coalesce(approx_distinct("num_conta", lg_k), F.lit(0).cast("long"))
    return p.groupBy("mes_ano").agg(estimate.alias("num_contas_ativas"))


def approx_amount_quantiles_by_branch(transacoes: DataFrame, contas: DataFrame,
                                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of raw amounts per branch code."""
    owners = contas.where(F.col("cod_agencia").isNotNull()).select("num_conta", "cod_agencia")
    t = transacoes.where(F.col("valor_transacao").isNotNull()).select("num_conta", "valor_transacao")
    q = F.percentile_approx("valor_transacao", [0.5, 0.95], accuracy)
    return (t.join(owners, "num_conta").groupBy("cod_agencia")
            .agg(F.count(F.lit(1)).alias("n_valores"), q.alias("q"))
            .select("cod_agencia", "n_valores", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def approx_distinct_customers_by_branch(contas: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per branch code: exact accounts and estimated distinct holders."""
    return (contas.where(F.col("cod_agencia").isNotNull()).groupBy("cod_agencia")
            .agg(F.count(F.lit(1)).alias("num_contas"),
                 approx_distinct("cod_cliente", lg_k).alias("num_clientes")))


def approx_heavy_accounts(transacoes: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Accounts carrying at least ``share`` of all transaction rows.

    Counting is exact and cheap here: per-account counts are partially
    aggregated, and the total row count is a scalar subquery, so the result
    has no estimation error at all.
    """
    total = transacoes.select(F.count(F.lit(1))).scalar()
    counts = (transacoes.where(F.col("num_conta").isNotNull()).groupBy("num_conta")
              .agg(F.count(F.lit(1)).alias("num_transacoes")))
    return counts.where(F.col("num_transacoes") >= total * share)


# Job wrappers ---------------------------------------------------------------

def approx_active_accounts_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_active_accounts_by_month(read_table(spark, data_dir, "transacoes"))


def approx_amount_quantiles_by_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("transacoes", "contas"))
    return approx_amount_quantiles_by_branch(t["transacoes"], t["contas"])


def approx_distinct_customers_by_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_customers_by_branch(read_table(spark, data_dir, "contas"))


def approx_heavy_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_heavy_accounts(read_table(spark, data_dir, "transacoes"))
