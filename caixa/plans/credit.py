"""What approved credit brings in: instalments and interest per calendar month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.functions.codes import APPROVED_STATUS
from caixa.functions.timeparse import month_of, parse_date_time
from caixa.sources.tables import read_table


def credit_instalment_forecast(propostas: DataFrame) -> DataFrame:
    """``(mes, num_parcelas, valor_parcelas, valor_juros)`` for each month with instalments due.

    Approved credit is repaid in equal monthly instalments from the month after
    entry.  An instalment is in proportion to the amount lent, so amounts with one
    entry month, term and rate are added up before the schedule is laid out, and
    its size doesn't grow with the number of proposals.  Proposals without a known
    entry time, amount, rate or term are left out; repeated rows count once.
    """
    credit = (propostas.where(F.col("status_proposta") == APPROVED_STATUS)
              .select("cod_proposta", F.trunc(F.to_date(parse_date_time("data_entrada_proposta")), "month").alias("entrada"),
                      F.col("valor_proposta").alias("valor"), (F.col("taxa_juros_mensal") / 100).alias("i"),
                      F.col("quantidade_parcelas").alias("n"))
              .where("entrada is not null and valor is not null and i is not null and n >= 1").distinct()
              .groupBy("entrada", "i", "n").agg(F.sum("valor").alias("valor"), F.count(F.lit(1)).alias("contratos")))
    # In terms of log(1 + i), small rates lose no digits.
    growth = F.log1p("i")

    def repaid(periods):
        return -F.expm1(-periods * growth)

    instalment = F.when(F.col("i") == 0, F.col("valor") / F.col("n")).otherwise(F.col("valor") * F.col("i") / repaid(F.col("n")))
    interest = F.when(F.col("i") == 0, 0.0).otherwise(F.col("parcela") * repaid(F.col("n") - F.col("k") + 1))
    return (credit.withColumn("parcela", instalment).withColumn("k", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
            .groupBy(month_of(F.add_months("entrada", F.col("k").cast("int"))).alias("mes"))
            .agg(F.sum("contratos").alias("num_parcelas"), F.sum("parcela").alias("valor_parcelas"),
                 F.sum(interest).alias("valor_juros")))


def credit_instalment_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit_instalment_forecast(read_table(spark, data_dir, "propostas_credito"))
