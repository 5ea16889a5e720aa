"""Keeping curated tables current without rebuilding them from all raw input.

* ``upsert_curated_accounts`` merges a batch of changed and new accounts into
  the curated accounts table by account number.
* ``load_transaction_delivery`` adds one delivery of transactions to the
  curated transaction table.  Only the new delivery is read from the landing
  area: it is parsed once and stored, and its per-account and per-month
  partial aggregates are stored beside it.  Account means, frequencies and
  month totals are the sums of those partials, so every row's features
  reflect all deliveries.  Re-running a delivery replaces its own partition
  and partials, so a repeated run never double-counts.

Every table is replaced through :func:`caixa.sources.publish.publish`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.functions import amount_to_balance
from caixa.operators.merge import merge_by_key
from caixa.plans.curation import account_cleanup, parsed_transactions
from caixa.session import path_join
from caixa.sources.publish import path_exists, publish

CURATED_TRANSACTION_COLUMNS = (
    "cod_transacao", "num_conta", "data_transacao", "valor_transacao", "mes_ano",
    "valor_medio_conta", "valor_vs_saldo", "freq_transacoes", "valor_transacao_evolucao",
)


# Accounts -------------------------------------------------------------------

def publish_curated_accounts(spark: SparkSession, contas: DataFrame, table_path: str) -> str:
    """Write ``account_cleanup(contas)`` as the curated accounts table."""
    return publish(spark, account_cleanup(contas), table_path)


def upsert_curated_accounts(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Merge raw account rows (labelled like ``account_cleanup``) into the
    curated accounts table at ``table_path`` and return the new table."""
    base = spark.read.parquet(table_path)
    merged = merge_by_key(base, account_cleanup(batch), "num_conta")
    publish(spark, merged, table_path)
    return spark.read.parquet(table_path)


# Transactions ------------------------------------------------------------------

def _part(state_dir: str, name: str, delivery: str) -> str:
    return path_join(state_dir, name, f"entrega={delivery}")


def load_transaction_delivery(spark: SparkSession, state_dir: str, delivery_id: str,
                              delivery: DataFrame, contas: DataFrame) -> DataFrame:
    """Add one delivery and republish ``<state_dir>/transacoes_tratado``.

    Returns the curated table with the nine curated transaction columns.
    """
    parsed = parsed_transactions(delivery)
    accounts = (parsed.where(F.col("num_conta").isNotNull()).groupBy("num_conta")
                .agg(F.sum("valor_bruto").alias("soma"), F.count("valor_bruto").alias("n_valores"),
                     F.count(F.lit(1)).alias("n_linhas")))
    months = parsed.groupBy("mes_ano").agg(F.sum("valor_transacao").alias("soma"),
                                           F.count(F.lit(1)).alias("n_linhas"))
    parts = {"linhas": parsed, "parciais_conta": accounts, "parciais_mes": months}
    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        for f in [pool.submit(publish, spark, df, _part(state_dir, name, delivery_id)) for name, df in parts.items()]:
            f.result()
    return publish_curated_transactions(spark, state_dir, contas)


def publish_curated_transactions(spark: SparkSession, state_dir: str, contas: DataFrame) -> DataFrame:
    """Rebuild the curated transaction table from stored rows and partials."""
    rows = spark.read.parquet(path_join(state_dir, "linhas")).drop("entrega")
    acc = (spark.read.parquet(path_join(state_dir, "parciais_conta")).groupBy("num_conta")
           .agg(F.sum("soma").alias("soma"), F.sum("n_valores").alias("n_valores"),
                F.sum("n_linhas").alias("freq_transacoes"))
           .select("num_conta", F.when(F.col("n_valores") > 0, F.col("soma") / F.col("n_valores"))
                   .alias("valor_medio_conta"), "freq_transacoes")
           .join(contas.select("num_conta", "saldo_disponivel"), "num_conta", "left"))
    mon = (spark.read.parquet(path_join(state_dir, "parciais_mes")).groupBy("mes_ano")
           .agg(F.coalesce(F.sum("soma"), F.lit(0.0)).alias("valor_transacao_evolucao")))
    # Accounts are hashed, so rows pass by unsorted, however many one account has; the calendar bounds the months.
    curated = (rows.join(acc.hint("shuffle_hash"), "num_conta", "left").join(F.broadcast(mon), "mes_ano", "left")
               .withColumn("valor_vs_saldo", amount_to_balance("valor_bruto", "saldo_disponivel"))
               .select(*CURATED_TRANSACTION_COLUMNS))
    target = path_join(state_dir, "transacoes_tratado")
    publish(spark, curated, target)
    return spark.read.parquet(target)


def delivery_loaded(spark: SparkSession, state_dir: str, delivery_id: str) -> bool:
    """True when a delivery's rows are already stored."""
    return path_exists(spark, _part(state_dir, "linhas", delivery_id))
