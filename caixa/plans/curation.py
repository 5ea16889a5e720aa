"""The seven curation jobs that turn raw bank tables into curated tables.

Each ``f(raw tables...) -> DataFrame`` keeps one output row per input row
(repeated deliveries included) and appends the derived columns the curated
table lists.  ``*_job(spark, data_dir)`` wrappers read the raw
tables from ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.functions import (
    ACCOUNT_TYPE_LABELS,
    CUSTOMER_TYPE_LABELS,
    age_years,
    amount_to_balance,
    clip_amount,
    extract_state,
    full_name,
    month_label,
    parse_day_first_date,
    parse_instant,
    parse_wall_clock,
    recode,
    state_name,
    sum_or_zero,
    tenure_months,
)
from caixa.operators.columns import if_columns, insert_column, replace_columns
from caixa.operators.metrics import approval_stats, approved
from caixa.sources.tables import read_table, read_tables


# --------------------------------------------------------------------------
# Customers
# --------------------------------------------------------------------------

@if_columns("primeiro_nome", "ultimo_nome")
def with_full_name(df: DataFrame) -> DataFrame:
    """Replace ``primeiro_nome``/``ultimo_nome`` by ``nome_completo`` (second);
    a table without both name columns is returned unchanged."""
    return insert_column(df, "nome_completo", full_name("primeiro_nome", "ultimo_nome"), 1,
                         drop=("primeiro_nome", "ultimo_nome"))


def customer_profile(clientes: DataFrame, as_of=None) -> DataFrame:
    """Clean customer records.

    Labels ``tipo_cliente``; merges the names into ``nome_completo``; parses
    ``data_inclusao`` (ISO-like, wall clock kept) and ``data_nascimento``
    (``d/M/yyyy``); appends ``uf`` (state found in the address, as a full
    name), ``tempo_como_cliente_meses`` and ``idade``.  A pure projection: no
    shuffle.
    """
    df = replace_columns(clientes, {
        "tipo_cliente": recode("tipo_cliente", CUSTOMER_TYPE_LABELS),
        "data_inclusao": parse_wall_clock("data_inclusao"),
        "data_nascimento": parse_day_first_date("data_nascimento"),
    })
    df = with_full_name(df)
    return df.select(
        *df.columns,
        state_name(extract_state("endereco")).alias("uf"),
        tenure_months("data_inclusao", as_of).alias("tempo_como_cliente_meses"),
        age_years("data_nascimento", as_of).alias("idade"),
    )


# --------------------------------------------------------------------------
# Branches
# --------------------------------------------------------------------------

def account_volume(transacoes: DataFrame) -> DataFrame:
    """Per non-null account: raw signed sum (null if all null) and row count.

    The partial aggregation runs before the shuffle, so this is the only
    shuffle transactions go through on their way to branch totals.
    """
    return (transacoes.where(F.col("num_conta").isNotNull())
            .groupBy("num_conta")
            .agg(F.sum("valor_transacao").alias("soma_valor"),
                 F.count(F.lit(1)).alias("n_linhas")))


def branch_volume(contas: DataFrame, transacoes: DataFrame) -> DataFrame:
    """Per branch code: net unclipped volume of its accounts' transactions.

    0 when every matched amount is null; branches without any matched
    transaction get no row (null after a left join).
    """
    per_account = account_volume(transacoes)
    owners = contas.where(F.col("cod_agencia").isNotNull()).select("num_conta", "cod_agencia")
    return (per_account.join(owners, "num_conta")
            .groupBy("cod_agencia")
            .agg(F.when(F.sum("n_linhas") > 0, sum_or_zero("soma_valor")).alias("volume_transacoes")))


def branch_accounts(contas: DataFrame) -> DataFrame:
    """Per branch code: mean balance and number of accounts."""
    return (contas.where(F.col("cod_agencia").isNotNull())
            .groupBy("cod_agencia")
            .agg(F.avg("saldo_disponivel").alias("saldo_medio"),
                 F.count("num_conta").alias("num_contas")))


def branch_kpis(agencias: DataFrame, contas: DataFrame, transacoes: DataFrame) -> DataFrame:
    """Branches with the state as a full name plus ``saldo_medio``,
    ``num_contas`` and ``volume_transacoes``.

    Accounts and transactions are aggregated separately (averaging after the
    transaction join would weight balances by activity) and then left-joined
    to the branch table, which is small and broadcast.
    """
    base = replace_columns(agencias, {"uf": state_name("uf")})
    return (base.join(branch_accounts(contas), "cod_agencia", "left")
            .join(branch_volume(contas, transacoes), "cod_agencia", "left")
            .select(*base.columns, "saldo_medio", "num_contas", "volume_transacoes"))


# --------------------------------------------------------------------------
# Accounts
# --------------------------------------------------------------------------

def account_cleanup(contas: DataFrame) -> DataFrame:
    """Label ``tipo_conta`` exactly (PF, PJ); everything else unchanged."""
    return replace_columns(contas, {"tipo_conta": recode("tipo_conta", ACCOUNT_TYPE_LABELS)})


# --------------------------------------------------------------------------
# Transactions
# --------------------------------------------------------------------------

def _instants(transacoes: DataFrame) -> DataFrame:
    """Transactions with the instant parsed and the unclipped amount as ``valor_bruto``."""
    return transacoes.select("cod_transacao", "num_conta", parse_instant("data_transacao").alias("data_transacao"),
                             F.col("valor_transacao").alias("valor_bruto"))


def _with_month(instants: DataFrame) -> DataFrame:
    """Adds the clipped ``valor_transacao`` and ``mes_ano``."""
    return (instants.withColumn("valor_transacao", clip_amount("valor_bruto"))
            .withColumn("mes_ano", month_label("data_transacao")))


def parsed_transactions(transacoes: DataFrame) -> DataFrame:
    """Transactions with the instant parsed, ``mes_ano`` and both amounts.

    Adds ``valor_bruto`` (unclipped) next to the clipped ``valor_transacao``.
    """
    return _with_month(_instants(transacoes)).select(
        "cod_transacao", "num_conta", "data_transacao", "valor_transacao", "valor_bruto", "mes_ano")


def account_stats(transacoes: DataFrame, amount: str = "valor_transacao") -> DataFrame:
    """Per non-null account: mean unclipped amount and row count."""
    return (transacoes.where(F.col("num_conta").isNotNull())
            .groupBy("num_conta")
            .agg(F.avg(amount).alias("valor_medio_conta"),
                 F.count(F.lit(1)).alias("freq_transacoes")))


def monthly_totals(parsed: DataFrame) -> DataFrame:
    """Per ``mes_ano`` (``NaT`` included): sum of clipped amounts, 0 if all null."""
    return parsed.groupBy("mes_ano").agg(sum_or_zero("valor_transacao").alias("valor_transacao_evolucao"))


def transaction_features(transacoes: DataFrame, contas: DataFrame) -> DataFrame:
    """Per transaction: instant, month, clipped amount and account/month features.

    Plan: per-account statistics are aggregated (partial aggregation absorbs
    the clearing account), joined with the balance into one per-account
    table, and attached with a single left join on ``num_conta`` that hashes the
    accounts, so a busy account's rows are never sorted in one task.  Month and clipped
    amount are derived after that join, so they are not shuffled; monthly
    totals are broadcast, as the calendar bounds their number.  No window puts a whole
    account or month into one task.
    """
    parsed = parsed_transactions(transacoes)
    per_account = (account_stats(parsed, "valor_bruto")
                   .join(contas.select("num_conta", "saldo_disponivel"), "num_conta", "left"))
    months = monthly_totals(parsed)
    joined = (_with_month(_instants(transacoes).join(per_account.hint("shuffle_hash"), "num_conta", "left"))
              .join(F.broadcast(months), "mes_ano", "left"))
    return joined.select(
        "cod_transacao", "num_conta", "data_transacao", "valor_transacao", "mes_ano",
        "valor_medio_conta",
        amount_to_balance("valor_bruto", "saldo_disponivel").alias("valor_vs_saldo"),
        "freq_transacoes", "valor_transacao_evolucao",
    )


# --------------------------------------------------------------------------
# Credit proposals
# --------------------------------------------------------------------------

def proposal_metrics(propostas: DataFrame) -> DataFrame:
    """Per proposal: approval rates of its employee and customer, the mean
    amount per (status, customer), the customer's proposal count and the
    deviation from that mean.  Rates are 0 on rows that are not approved.

    Plan: three aggregates (per employee, per customer, per status and
    customer) are computed with partial aggregation; the customer-level ones
    are combined into one table keyed by (customer, status) and attached with
    a null-safe join, so proposals are joined twice rather than three times.
    """
    emp = approval_stats(propostas, "cod_colaborador", "taxa_aprovacao_colab").select(
        "cod_colaborador", "taxa_aprovacao_colab")
    cust = approval_stats(propostas, "cod_cliente", "taxa_aprovacao_cliente",
                          total_name="total_propostas_cliente").select(
        "cod_cliente", "taxa_aprovacao_cliente", "total_propostas_cliente")
    by_status = (propostas.where(F.col("cod_cliente").isNotNull())
                 .groupBy("cod_cliente", "status_proposta")
                 .agg(F.avg("valor_proposta").alias("media_grupo")))
    per_customer = (by_status.join(cust, "cod_cliente")
                    .select(F.col("cod_cliente").alias("_cli"), F.col("status_proposta").alias("_st"),
                            F.when(F.col("status_proposta").isNotNull(), F.col("media_grupo"))
                            .alias("media_status_cliente"),
                            "taxa_aprovacao_cliente", "total_propostas_cliente"))
    p = propostas.alias("p")
    joined = (p.join(emp, "cod_colaborador", "left")
              .join(per_customer,
                    (F.col("cod_cliente") == F.col("_cli"))
                    & F.col("status_proposta").eqNullSafe(F.col("_st")), "left"))
    ok = approved()
    return joined.select(
        *[F.col(c) for c in propostas.columns],
        F.when(ok, F.col("taxa_aprovacao_colab")).otherwise(F.lit(0.0)).alias("taxa_aprovacao_colab"),
        F.when(ok, F.col("taxa_aprovacao_cliente")).otherwise(F.lit(0.0)).alias("taxa_aprovacao_cliente"),
        "media_status_cliente",
        "total_propostas_cliente",
        (F.col("valor_proposta") - F.col("media_status_cliente")).alias("diferenca_media_cliente"),
    )


# --------------------------------------------------------------------------
# Employees and the link table
# --------------------------------------------------------------------------

def employee_cleanup(colaboradores: DataFrame) -> DataFrame:
    """Merge the employee names into ``nome_completo`` (second column)."""
    return with_full_name(colaboradores)


def employee_branch_passthrough(colaborador_agencia: DataFrame) -> DataFrame:
    """The employee-to-branch link table, unchanged and complete."""
    return colaborador_agencia.select("cod_colaborador", "cod_agencia")


# --------------------------------------------------------------------------
# Job wrappers
# --------------------------------------------------------------------------

def customer_profile_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return customer_profile(read_table(spark, data_dir, "clientes"), as_of)


def branch_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("agencias", "contas", "transacoes"))
    return branch_kpis(t["agencias"], t["contas"], t["transacoes"])


def account_cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_cleanup(read_table(spark, data_dir, "contas"))


def transaction_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("transacoes", "contas"))
    return transaction_features(t["transacoes"], t["contas"])


def proposal_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proposal_metrics(read_table(spark, data_dir, "propostas_credito"))


def employee_cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_cleanup(read_table(spark, data_dir, "colaboradores"))


def employee_branch_passthrough_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_branch_passthrough(read_table(spark, data_dir, "colaborador_agencia"))
