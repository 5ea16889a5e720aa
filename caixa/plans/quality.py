"""Data-quality jobs: validation with quarantine, integrity and duplicate
reports, unparseable values, deduplication and customer identity groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.functions import (
    blank_to_null,
    normalized_email,
    parse_date_time,
    parse_day_first_date,
    parse_instant,
    parse_iso_date,
)
from caixa.operators.dedup import drop_repeated
from caixa.operators.graph import connected_components
from caixa.session import fresh_work_dir, path_join
from caixa.sources.publish import publish_all
from caixa.sources.tables import BANK_TABLES, KEYS, read_table, read_tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --------------------------------------------------------------------------
# Validation with quarantine
# --------------------------------------------------------------------------

def _known(df: DataFrame, parent: DataFrame, child_col: str, parent_col: str, flag: str) -> DataFrame:
    keys = parent.select(F.col(parent_col).alias(child_col)).where(F.col(child_col).isNotNull()) \
        .distinct().withColumn(flag, F.lit(True))
    return df.join(keys, child_col, "left")


def _unknown(col: str, flag: str) -> Column:
    return F.col(col).isNotNull() & F.col(flag).isNull()


def _with_reasons(df: DataFrame, rules: list[tuple[str, Column]], drop: list[str]) -> DataFrame:
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return df.withColumn("motivos", reasons).drop(*drop)


def flagged_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each checked raw table with a ``motivos`` array of failed rules."""
    t = _known(tables["transacoes"], tables["contas"], "num_conta", "num_conta", "_k_conta")
    trans = _with_reasons(t, [
        ("null_account", F.col("num_conta").isNull()),
        ("unknown_account", _unknown("num_conta", "_k_conta")),
        ("bad_time", parse_instant("data_transacao").isNull()),
        ("null_amount", F.col("valor_transacao").isNull()),
    ], ["_k_conta"])
    p = _known(tables["propostas_credito"], tables["clientes"], "cod_cliente", "cod_cliente", "_k_cli")
    p = _known(p, tables["colaboradores"], "cod_colaborador", "cod_colaborador", "_k_col")
    props = _with_reasons(p, [
        ("null_customer", F.col("cod_cliente").isNull()),
        ("unknown_customer", _unknown("cod_cliente", "_k_cli")),
        ("null_employee", F.col("cod_colaborador").isNull()),
        ("unknown_employee", _unknown("cod_colaborador", "_k_col")),
        ("null_status", F.col("status_proposta").isNull()),
        ("null_amount", F.col("valor_proposta").isNull()),
    ], ["_k_cli", "_k_col"])
    c = _known(tables["contas"], tables["agencias"], "cod_agencia", "cod_agencia", "_k_ag")
    accts = _with_reasons(c, [
        ("null_branch", F.col("cod_agencia").isNull()),
        ("unknown_branch", _unknown("cod_agencia", "_k_ag")),
        ("null_balance", F.col("saldo_disponivel").isNull()),
    ], ["_k_ag"])
    order = {"transacoes": tables["transacoes"].columns, "propostas_credito": tables["propostas_credito"].columns,
             "contas": tables["contas"].columns}
    out = {"transacoes": trans, "propostas_credito": props, "contas": accts}
    return {n: df.select(*order[n], "motivos") for n, df in out.items()}


def validate_raw_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Split transactions, proposals and accounts into accepted and quarantined rows.

    Each table is checked in one pass and written once, partitioned by
    ``situacao`` (``aceito`` / ``quarentena``), so every delivered row lands in
    exactly one of the two; accepted rows keep their columns unchanged and
    quarantined rows carry their ``motivos``.  Returns the distinct
    ``(table_name, record_id, reason)`` quarantine entries.
    """
    status = F.when(F.size("motivos") == 0, F.lit("aceito")).otherwise(F.lit("quarentena"))
    frames = {f"{name}_validado": df.withColumn("situacao", status) for name, df in flagged_rows(tables).items()}
    written = publish_all(spark, frames, out_dir, lambda d, p: d.write.partitionBy("situacao").parquet(p))
    entries = []
    for table, target in written.items():
        name = table[: -len("_validado")]
        q = spark.read.parquet(target).where(F.col("situacao") == "quarentena")
        entries.append(q.select(F.lit(name).alias("table_name"), F.col(KEYS[name]).alias("record_id"),
                                F.explode("motivos").alias("reason")))
    return _union(entries).distinct()


def accepted_rows(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The accepted rows of one validated table, with its original columns."""
    df = spark.read.parquet(path_join(out_dir, f"{name}_validado")).where(F.col("situacao") == "aceito")
    return df.drop("situacao", "motivos")


# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------

REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("contas", "cod_agencia", "agencias", "cod_agencia"),
    ("contas", "cod_cliente", "clientes", "cod_cliente"),
    ("transacoes", "num_conta", "contas", "num_conta"),
    ("propostas_credito", "cod_cliente", "clientes", "cod_cliente"),
    ("propostas_credito", "cod_colaborador", "colaboradores", "cod_colaborador"),
    ("colaborador_agencia", "cod_colaborador", "colaboradores", "cod_colaborador"),
    ("colaborador_agencia", "cod_agencia", "agencias", "cod_agencia"),
)


def referential_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference between tables: rows, null values, dangling rows and values.

    The child column is reduced to one row per value before the lookup, so
    a hot value costs one row, not its row count.
    """
    parts = []
    for child, ccol, parent, pcol in REFERENCES:
        counts = tables[child].groupBy(F.col(ccol).alias("v")).agg(F.count(F.lit(1)).alias("c"))
        keys = tables[parent].select(F.col(pcol).alias("v")).where(F.col("v").isNotNull()).distinct() \
            .withColumn("known", F.lit(True))
        orphan = F.col("v").isNotNull() & F.col("known").isNull()
        parts.append(counts.join(keys, "v", "left").agg(
            F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("num_rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("num_null"),
            F.coalesce(F.sum(F.when(orphan, F.col("c"))), F.lit(0)).cast("bigint").alias("num_orphan"),
            F.count_if(orphan).alias("num_orphan_values"),
        ).select(F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("reference"), "*"))
    return _union(parts)


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, repeated deliveries, conflicting keys.

    Rows are grouped on all columns (null equals null, text exact), then per
    key value; a key conflicts when it carries two or more distinct rows.
    """
    parts = []
    for name in BANK_TABLES:
        df = tables[name]
        key = df.columns[0]
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
        per_key = distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("d"), F.sum("c").alias("r"))
        parts.append(per_key.agg(
            F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("num_rows"),
            F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("num_distinct_rows"),
            F.count_if(F.col(key).isNotNull() & (F.col("d") >= 2)).alias("num_conflicting_keys"),
        ).select(F.lit(name).alias("table_name"), "num_rows", "num_distinct_rows",
                 (F.col("num_rows") - F.col("num_distinct_rows")).alias("num_repeated"),
                 "num_conflicting_keys"))
    return _union(parts)


# Date and time text columns and the parser of each column's format.
DATE_COLUMNS: tuple[tuple[str, str, object], ...] = (
    ("agencias", "data_abertura", parse_day_first_date),
    ("clientes", "data_nascimento", parse_day_first_date),
    ("clientes", "data_inclusao", parse_instant),
    ("colaboradores", "data_nascimento", parse_day_first_date),
    ("contas", "data_abertura", parse_iso_date),
    ("propostas_credito", "data_entrada_proposta", parse_date_time),
    ("transacoes", "data_transacao", parse_instant),
)


def unparseable_values_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per date/time text column: rows, missing values and unparseable values.

    Each table is scanned once; its columns are counted side by side and
    then unpivoted into one row per column.
    """
    parts = []
    by_table: dict[str, list[tuple[str, object]]] = {}
    for table, col, parser in DATE_COLUMNS:
        by_table.setdefault(table, []).append((col, parser))
    for table, cols in by_table.items():
        aggs = [F.count(F.lit(1)).alias("num_rows")]
        for col, parser in cols:
            missing = blank_to_null(col).isNull()
            aggs.append(F.count_if(missing).alias(f"{col}__m"))
            aggs.append(F.count_if(~missing & parser(col).isNull()).alias(f"{col}__i"))
        row = tables[table].agg(*aggs)
        for col, _ in cols:
            parts.append(row.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                    "num_rows", F.col(f"{col}__m").alias("num_missing"),
                                    F.col(f"{col}__i").alias("num_invalid")))
    return _union(parts)


# --------------------------------------------------------------------------
# Deduplication and identity
# --------------------------------------------------------------------------

def deduplicate_transactions(transacoes: DataFrame) -> DataFrame:
    """One row per transaction id (repeated deliveries are copies)."""
    return drop_repeated(transacoes, "cod_transacao")


def deduplicate_customers(clientes: DataFrame) -> DataFrame:
    """One row per customer id (repeated deliveries are copies)."""
    return drop_repeated(clientes, "cod_cliente")


def customer_identity_groups(clientes: DataFrame) -> DataFrame:
    """Customers linked, transitively, by a shared cpf or e-mail.

    ``grupo`` is the smallest customer id of the group and ``tamanho_grupo``
    its number of distinct customers.  E-mails match up to case and
    surrounding blanks; empty values link nothing.
    """
    c = clientes.select("cod_cliente", "cpf", "email")
    cpf = F.when(F.col("cpf") != "", F.concat(F.lit("cpf:"), F.col("cpf")))
    mail = F.concat(F.lit("email:"), normalized_email("email"))
    edges = (c.select("cod_cliente", F.explode(F.array(cpf, mail)).alias("attr"))
             .where(F.col("attr").isNotNull()))
    comp = connected_components(c.select("cod_cliente"), edges, node="cod_cliente", attr="attr")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("tamanho_grupo"))
    return (comp.join(sizes, "component")
            .select("cod_cliente", F.col("component").alias("grupo"), "tamanho_grupo"))


# Job wrappers ---------------------------------------------------------------

def validate_raw_tables_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = read_tables(spark, data_dir, ("transacoes", "propostas_credito", "contas", "clientes",
                                      "colaboradores", "agencias"))
    return validate_raw_tables(spark, t, out_dir or fresh_work_dir(spark, "validated"))


def referential_integrity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return referential_integrity_report(read_tables(spark, data_dir))


def duplicate_rows_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_rows_report(read_tables(spark, data_dir))


def unparseable_values_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unparseable_values_report(read_tables(spark, data_dir))


def deduplicate_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_transactions(read_table(spark, data_dir, "transacoes"))


def deduplicate_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_customers(read_table(spark, data_dir, "clientes"))


def customer_identity_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_identity_groups(read_table(spark, data_dir, "clientes"))
