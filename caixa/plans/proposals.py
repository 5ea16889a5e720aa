"""Credit-proposal reports: approval rates, rankings and status summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.functions import parse_date_time, recode, sum_or_zero, wall_month
from caixa.operators.metrics import approval_stats, approved
from caixa.operators.ranking import row_number_within
from caixa.plans.branches import distinct_links
from caixa.sources.tables import read_table, read_tables

# Example recoding of proposal statuses to English labels; "Em análise" maps
# to None and therefore keeps its original text.
STATUS_TRANSLATION: dict[str, str | None] = {
    "Aprovada": "approved",
    "Reprovada": "rejected",
    "Em análise": None,
}


def employee_approval_rates(propostas: DataFrame) -> DataFrame:
    """Per employee who handled proposals: approved, all, rate in percent."""
    return approval_stats(propostas, "cod_colaborador", "taxa_aprovacao_colab").select(
        "cod_colaborador", "num_aprovadas", "total_propostas", "taxa_aprovacao_colab")


def customer_approval_rates(propostas: DataFrame) -> DataFrame:
    """Per customer who applied: approved, all, rate in percent."""
    return approval_stats(propostas, "cod_cliente", "taxa_aprovacao_cliente").select(
        "cod_cliente", "num_aprovadas", "total_propostas", "taxa_aprovacao_cliente")


def status_customer_means(propostas: DataFrame) -> DataFrame:
    """Mean requested amount per exact status text and customer."""
    return (propostas.where(F.col("status_proposta").isNotNull() & F.col("cod_cliente").isNotNull())
            .groupBy("status_proposta", "cod_cliente")
            .agg(F.avg("valor_proposta").alias("media_status_cliente")))


def proposal_status_summary(propostas: DataFrame) -> DataFrame:
    """Per exact status text (null is a group): count, total and mean amount."""
    return propostas.groupBy("status_proposta").agg(
        F.count(F.lit(1)).alias("num_propostas"),
        sum_or_zero("valor_proposta").alias("valor_total"),
        F.avg("valor_proposta").alias("valor_medio"),
    )


def proposal_status_by_month(propostas: DataFrame) -> DataFrame:
    """Per entry month and exact status: proposals and requested amount."""
    month = wall_month(parse_date_time("data_entrada_proposta"))
    return (propostas.withColumn("mes_entrada", month)
            .where(F.col("mes_entrada").isNotNull() & F.col("status_proposta").isNotNull())
            .groupBy("mes_entrada", "status_proposta")
            .agg(F.count(F.lit(1)).alias("num_propostas"), sum_or_zero("valor_proposta").alias("valor_total")))


def employee_monthly_approvals(propostas: DataFrame) -> DataFrame:
    """Per employee and entry month: proposals, approvals and the rate.

    Rows with a null employee or an entry time that does not parse are left
    out; every delivered row counts.
    """
    month = wall_month(parse_date_time("data_entrada_proposta"))
    p = (propostas.withColumn("mes_entrada", month)
         .where(F.col("mes_entrada").isNotNull() & F.col("cod_colaborador").isNotNull()))
    return (p.groupBy("cod_colaborador", "mes_entrada")
            .agg(F.count(F.lit(1)).alias("total_propostas"), F.count_if(approved()).alias("num_aprovadas"))
            .withColumn("taxa_aprovacao", F.col("num_aprovadas") / F.col("total_propostas") * 100.0))


def employee_approval_ranking(colaborador_agencia: DataFrame, propostas: DataFrame) -> DataFrame:
    """Employees ranked within each linked branch by approval rate.

    Order: rate descending, then proposals descending, then employee code.
    Numbering is range-partitioned (see :mod:`caixa.operators.ranking`), so a
    branch holding most employees is still ranked by many tasks.
    """
    stats = employee_approval_rates(propostas)
    ranked = (distinct_links(colaborador_agencia).join(stats, "cod_colaborador")
              .select("cod_agencia", "cod_colaborador", "total_propostas", "taxa_aprovacao_colab"))
    order = [F.col("taxa_aprovacao_colab").desc(), F.col("total_propostas").desc(), F.col("cod_colaborador").asc()]
    return row_number_within(ranked, ["cod_agencia"], order, "posicao")


def recode_column(propostas: DataFrame, mapping=None, column: str = "status_proposta") -> DataFrame:
    """``cod_proposta`` and ``column`` recoded through ``mapping``."""
    m = STATUS_TRANSLATION if mapping is None else mapping
    return propostas.select("cod_proposta", recode(column, m).alias(column))


# Job wrappers ---------------------------------------------------------------

def employee_approval_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_approval_rates(read_table(spark, data_dir, "propostas_credito"))


def customer_approval_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_approval_rates(read_table(spark, data_dir, "propostas_credito"))


def status_customer_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_customer_means(read_table(spark, data_dir, "propostas_credito"))


def proposal_status_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proposal_status_summary(read_table(spark, data_dir, "propostas_credito"))


def proposal_status_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proposal_status_by_month(read_table(spark, data_dir, "propostas_credito"))


def employee_monthly_approvals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_monthly_approvals(read_table(spark, data_dir, "propostas_credito"))


def employee_approval_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("colaborador_agencia", "propostas_credito"))
    return employee_approval_ranking(t["colaborador_agencia"], t["propostas_credito"])


def recode_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recode_column(read_table(spark, data_dir, "propostas_credito"))
