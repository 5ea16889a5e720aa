"""Liquidity over time: month-end balances, bursts of transactions, dormant customers.

None of these jobs orders a whole account in one task.  Balances come from monthly
sums; the time before a transaction or proposal is divided into days or hours, so even
an account with a tenth of all rows spreads over hundreds of groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caixa.functions.timeparse import parse_date_time, parse_iso_date, utc_date
from caixa.operators.spread import spread, without_copies
from caixa.plans.curation import customer_profile, parsed_transactions
from caixa.sources.tables import read_table

AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
#: Exact sums of amounts: 24 digits before the point, 6 behind it.
AMOUNT = "decimal(30,6)"
HOUR = 3_600_000_000
DAY = 24 * HOUR


def _distinct_transactions(transacoes: DataFrame) -> DataFrame:
    """Repeated deliveries once, with the parsed instant and the unclipped amount."""
    return (parsed_transactions(transacoes)
            .where(F.col("num_conta").isNotNull() & F.col("data_transacao").isNotNull())
            .select("cod_transacao", "num_conta", "data_transacao", F.col("valor_bruto").alias("valor")))


def account_month_end_balances(contas: DataFrame, transacoes: DataFrame, as_of: dt.datetime = AS_OF,
                               months: int = 24) -> DataFrame:
    """``(num_conta, mes, movimento, saldo_fim_mes)`` for each account and each of the last ``months`` ended months.

    ``saldo_disponivel`` is the balance at ``as_of``; sums of later movements lead
    back from it.  Sums are exact to the cent.
    """
    last = as_of.year * 12 + as_of.month - 1  # the month that has not ended; months count from year 0
    date = utc_date("data_transacao")
    moves = (_distinct_transactions(transacoes)
             .where(F.col("valor").isNotNull() & (F.col("data_transacao") < F.lit(as_of)))
             .withColumn("i", (F.year(date) * 12 + F.month(date) - 1 - last + months).cast("int")).where("i >= 0")
             .select("cod_transacao", "num_conta", "i", F.col("valor").cast(AMOUNT).alias("valor")).distinct()
             .groupBy("num_conta", "i").agg(F.sum("valor").cast(AMOUNT).alias("soma"))
             .groupBy("num_conta").agg(F.map_from_entries(F.collect_list(F.struct("i", "soma"))).alias("somas")))
    zero = F.lit(0).cast(AMOUNT)
    each = F.transform(F.sequence(F.lit(0), F.lit(months)), lambda i: F.coalesce(F.col("somas")[i], zero))
    later = F.aggregate(F.slice("somas", F.col("i") + 2, F.lit(months + 1)), zero, lambda a, b: (a + b).cast(AMOUNT))
    labels = [f"{m // 12:04}-{m % 12 + 1:02}" for m in range(last - months, last)]
    return (contas.select("num_conta", "saldo_disponivel").join(moves, "num_conta", "left").withColumn("somas", each)
            .select("*", F.posexplode(F.array(*map(F.lit, labels))).alias("i", "mes"))
            .select("num_conta", "mes", F.col("somas")[F.col("i")].cast("double").alias("movimento"),
                    (F.col("saldo_disponivel").cast(AMOUNT) - later).cast("double").alias("saldo_fim_mes")))


def transaction_velocity(transacoes: DataFrame) -> DataFrame:
    """Each transaction with the number and volume of its account's in the 24 hours up to it.

    The window holds transactions later than 24 hours before and not later than
    this one, itself included.  It is the start of the own day and the end of the
    day before.  Both are running sums over one group of an account's day, since
    every transaction is also copied to the same time a day later.
    """
    rows = (_distinct_transactions(transacoes)
            .select("num_conta", "cod_transacao", F.unix_micros("data_transacao").alias("at"),
                    F.coalesce(F.abs("valor"), F.lit(0.0)).alias("volume"), F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
            .withColumn("at", F.col("at") + F.col("later") * DAY)
            .withColumn("day", F.floor(F.col("at") / DAY)))
    rows = without_copies(spread(rows, 2 * transacoes.count(), "num_conta", "day"), ["num_conta", "day"],
                          ["at", "cod_transacao", "later", "volume"])
    own, old = F.col("later") == 0, F.col("later") > 0
    day = Window.partitionBy("num_conta", "day")
    up_to = day.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = day.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    sums = rows.select(
        "*", F.count_if(own).over(up_to).alias("n_own"), F.sum(F.when(own, F.col("volume"))).over(up_to).alias("v_own")).select(
        "*", F.count_if(old).over(after).alias("n_old"), F.sum(F.when(old, F.col("volume"))).over(after).alias("v_old"))
    return (sums.where(own)
            .select("cod_transacao", "num_conta", F.timestamp_micros("at").alias("data_transacao"),
                    (F.col("n_own") + F.col("n_old")).alias("num_24h"),
                    (F.col("v_own") + F.coalesce("v_old", F.lit(0.0))).alias("volume_24h")))


def proposal_account_activity(propostas: DataFrame, contas: DataFrame, transacoes: DataFrame, days: int = 90) -> DataFrame:
    """Per credit proposal, what moved through the applicant's accounts in the ``days`` before its entry.

    ``(cod_proposta, num_transacoes_90d, entradas_90d, saidas_90d)``: the number of
    transactions, incoming and outgoing amounts; all null where the customer or the
    entry time is unknown.  Nothing at or after the entry counts.

    Each proposal sets two marks on its customer's time line, the entry and ``days``
    before it, and takes the difference of the running totals there.  A total is that
    of all whole hours before, which is at most a row for each hour on the calendar,
    and of the own hour up to the mark.  So no proposal is paired with single
    transactions, and even a customer with a third of them spreads over many tasks.
    """
    entry = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), parse_date_time("data_entrada_proposta"))
    asked = propostas.distinct().select("cod_proposta", "cod_cliente", entry.alias("entry"))
    known = F.col("cod_cliente").isNotNull() & F.col("entry").isNotNull()
    ends = F.array(F.struct(F.col("entry").alias("at"), F.lit(1).alias("sign")),
                   F.struct((F.col("entry") - days * DAY).alias("at"), F.lit(-1).alias("sign")))
    nothing = F.lit(None).cast("long")
    marks = asked.where(known).select("cod_cliente", "cod_proposta", F.inline(ends)).select(
        "cod_cliente", "at", "cod_proposta", "sign", nothing.alias("cod_transacao"), nothing.alias("num_conta"),
        F.lit(None).cast("double").alias("valor"))
    holders = contas.where("cod_cliente is not null").select("num_conta", "cod_cliente").distinct()
    # Accounts are hashed, so the transactions of a busy one pass by unsorted.
    moves = (_distinct_transactions(transacoes).join(holders.hint("shuffle_hash"), "num_conta").select(
        "cod_cliente", F.unix_micros("data_transacao").alias("at"), nothing.alias("cod_proposta"),
        F.lit(None).cast("int").alias("sign"), "cod_transacao", "num_conta", "valor"))
    line = spread(moves.union(marks).withColumn("hour", F.floor(F.col("at") / HOUR)),
                  transacoes.count() + 2 * propostas.count(), "cod_cliente", "hour")
    line = without_copies(line, ["cod_cliente", "hour"], ["at", "cod_proposta", "sign", "cod_transacao", "num_conta", "valor"])
    zero, value = F.lit(0).cast(AMOUNT), F.coalesce(F.col("valor").cast(AMOUNT), F.lit(0).cast(AMOUNT))
    sums = {"n": F.when(F.col("sign").isNull(), 1).otherwise(0), "paid_in": F.greatest(value, zero),
            "paid_out": F.greatest(-value, zero)}

    def before(order: str, values: dict[str, Column], *group: str) -> list[Column]:
        frame = Window.partitionBy(*group).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(v).over(frame), F.lit(0)).alias(f"{c}_{order}") for c, v in values.items()]

    marked = (line.select("cod_cliente", "hour", "cod_proposta", "sign", *before("at", sums, "cod_cliente", "hour"))
              .where("sign is not null"))
    hours = (line.groupBy("cod_cliente", "hour").agg(*(F.sum(v).alias(c) for c, v in sums.items()))
             .select("cod_cliente", "hour", *before("hour", {c: F.col(c) for c in sums}, "cod_cliente")))
    found = (marked.join(hours, ["cod_cliente", "hour"]).groupBy("cod_proposta")
             .agg(*(F.sum(F.col("sign") * (F.col(f"{c}_at") + F.col(f"{c}_hour"))).alias(c) for c in sums)))
    return asked.join(found, "cod_proposta", "left").select(
        "cod_proposta", F.col("n").cast("long").alias(f"num_transacoes_{days}d"),
        F.col("paid_in").cast("double").alias(f"entradas_{days}d"), F.col("paid_out").cast("double").alias(f"saidas_{days}d"))


def months_before(instant: dt.datetime, months: int) -> dt.datetime:
    """The same day and time ``months`` calendar months earlier, or that month's last day."""
    month = instant.year * 12 + instant.month - 1 - months
    for day in range(instant.day, 0, -1):
        try:
            return instant.replace(year=month // 12, month=month % 12 + 1, day=day)
        except ValueError:
            continue
    raise ValueError(f"no date {months} months before {instant}")


def customer_dormancy_by_state(clientes: DataFrame, contas: DataFrame, encerradas: DataFrame, transacoes: DataFrame,
                               months: int = 6, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per home state: customers with an open account, and those without a transaction in the last ``months``."""
    instant = F.col("data_transacao")
    active = (parsed_transactions(transacoes).where((instant >= F.lit(months_before(as_of, months))) & (instant < F.lit(as_of)))
              .select("num_conta").distinct().withColumn("ativa", F.lit(True)))
    closed = (encerradas.where(parse_iso_date("data_encerramento") <= F.lit(as_of.date())).select("num_conta").distinct()
              .withColumn("encerrada", F.lit(True)))
    holders = (contas.select("num_conta", "cod_cliente").where("cod_cliente is not null")
               .join(closed, "num_conta", "left").join(active, "num_conta", "left")
               .groupBy("cod_cliente").agg(F.bool_or(F.col("encerrada").isNull()).alias("aberta"),
                                           F.bool_or(F.col("ativa").isNotNull()).alias("ativo")).where("aberta"))
    states = customer_profile(clientes).where("uf is not null").select("cod_cliente", "uf").distinct()
    dormant = F.count_if(~F.col("ativo"))
    return (states.join(holders, "cod_cliente").groupBy("uf")
            .agg(F.count(F.lit(1)).alias("num_clientes"), dormant.alias("num_dormentes"),
                 (100.0 * dormant / F.count(F.lit(1))).alias("taxa_dormencia")))


# Job wrappers ---------------------------------------------------------------

def account_month_end_balances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_month_end_balances(read_table(spark, data_dir, "contas"), read_table(spark, data_dir, "transacoes"))


def transaction_velocity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_velocity(read_table(spark, data_dir, "transacoes"))


def customer_dormancy_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("clientes", "contas", "contas_encerradas", "transacoes")
    return customer_dormancy_by_state(*(read_table(spark, data_dir, n) for n in names))


def proposal_account_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proposal_account_activity(*(read_table(spark, data_dir, n) for n in ("propostas_credito", "contas", "transacoes")))
