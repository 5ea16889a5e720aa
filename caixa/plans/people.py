"""Customer and employee views: directory, overview and state summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.functions import age_years, extract_state, full_name, parse_day_first_date, state_name
from caixa.operators.dedup import drop_repeated
from caixa.operators.metrics import approved, percent
from caixa.plans.branches import distinct_links
from caixa.plans.curation import customer_profile
from caixa.sources.csvfiles import cast_to_schema, null_tokens_to_null
from caixa.sources.landing import DAY_FIRST_COLUMNS
from caixa.sources.tables import SCHEMAS, read_table, read_tables
from caixa.sources.workbook import read_workbooks


def employee_directory(colaboradores: DataFrame, colaborador_agencia: DataFrame,
                       agencias: DataFrame, as_of=None) -> DataFrame:
    """Per employee: full name, home state, age, branch code and branch name.

    With several linked branches the smallest code is shown.
    """
    base = colaboradores.select(
        "cod_colaborador",
        full_name("primeiro_nome", "ultimo_nome").alias("nome_completo"),
        state_name(extract_state("endereco")).alias("uf"),
        age_years(parse_day_first_date("data_nascimento"), as_of).alias("idade"),
    )
    branch = distinct_links(colaborador_agencia).groupBy("cod_colaborador").agg(
        F.min("cod_agencia").alias("cod_agencia"))
    names = agencias.select("cod_agencia", F.col("nome").alias("nome_agencia"))
    return (base.join(branch, "cod_colaborador", "left").join(names, "cod_agencia", "left")
            .select("cod_colaborador", "nome_completo", "uf", "idade", "cod_agencia", "nome_agencia"))


def customer_state_summary(clientes: DataFrame, as_of=None) -> DataFrame:
    """Per home state: distinct customers, mean age and mean tenure in months."""
    prof = customer_profile(drop_repeated(clientes, "cod_cliente"), as_of)
    return (prof.where(F.col("uf").isNotNull()).groupBy("uf")
            .agg(F.count_distinct("cod_cliente").alias("num_clientes"),
                 F.avg("idade").alias("idade_media"),
                 F.avg("tempo_como_cliente_meses").alias("tempo_medio_meses")))


def customer_overview(clientes: DataFrame, contas: DataFrame, propostas: DataFrame,
                      as_of=None) -> DataFrame:
    """Per customer: name, state, accounts and balance, proposals and approval rate.

    Accounts and proposals are each reduced to one row per customer before
    the joins.
    """
    prof = customer_profile(drop_repeated(clientes, "cod_cliente"), as_of).select(
        "cod_cliente", "nome_completo", "uf")
    acc = (contas.where(F.col("cod_cliente").isNotNull()).groupBy("cod_cliente")
           .agg(F.count(F.lit(1)).alias("_nc"), F.sum("saldo_disponivel").alias("saldo_total")))
    props = (drop_repeated(propostas.select("cod_proposta", "cod_cliente", "status_proposta"), "cod_proposta")
             .where(F.col("cod_cliente").isNotNull()).groupBy("cod_cliente")
             .agg(F.count(F.lit(1)).alias("_np"), F.count_if(approved()).alias("_na")))
    out = prof.join(acc, "cod_cliente", "left").join(props, "cod_cliente", "left")
    np_ = F.coalesce("_np", F.lit(0)).cast("bigint")
    na_ = F.coalesce("_na", F.lit(0)).cast("bigint")
    return out.select("cod_cliente", "nome_completo", "uf",
                      F.coalesce("_nc", F.lit(0)).cast("bigint").alias("num_contas"), "saldo_total",
                      np_.alias("num_propostas"), na_.alias("num_aprovadas"),
                      percent(na_, np_).alias("taxa_aprovacao"))


def customer_profile_from_workbooks(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Customer profiles from all workbooks at ``path``, which together are one customer table.

    Headers may differ: columns go by name, and one that a workbook lacks (such as
    the birth dates) is null for its rows.  Dates may be date cells or text.
    Empty text and missing-value tokens are null.  A workbook without
    ``cod_cliente`` fails the job, since it holds something else.
    """
    schema = SCHEMAS["clientes"]
    rows = read_workbooks(spark, path, schema.names, DAY_FIRST_COLUMNS, ("cod_cliente",))
    return customer_profile(cast_to_schema(null_tokens_to_null(rows), schema), as_of)


# Job wrappers ---------------------------------------------------------------

def employee_directory_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = read_tables(spark, data_dir, ("colaboradores", "colaborador_agencia", "agencias"))
    return employee_directory(t["colaboradores"], t["colaborador_agencia"], t["agencias"], as_of)


def customer_state_summary_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return customer_state_summary(read_table(spark, data_dir, "clientes"), as_of)


def customer_overview_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = read_tables(spark, data_dir, ("clientes", "contas", "propostas_credito"))
    return customer_overview(t["clientes"], t["contas"], t["propostas_credito"], as_of)
