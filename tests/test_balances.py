"""Balances, bursts, dormancy, instalments and versions on small tables made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from caixa.operators.spread import TASK_ROWS, spread
from caixa.plans.balances import (
    account_month_end_balances,
    account_month_end_balances_job,
    customer_dormancy_by_state,
    months_before,
    proposal_account_activity,
    transaction_velocity,
)
from caixa.plans.credit import credit_instalment_forecast
from caixa.plans.history import apply_customer_export
from caixa.plans.models import grouped_auc
from caixa.sources.tables import SCHEMAS, read_table

UTC = dt.timezone.utc


def test_month_ends(spark):
    contas = spark.createDataFrame([(1, 100.0), (2, None), (3, 0.3)], "num_conta long, saldo_disponivel double")
    rows = [(1, 1, "2024-12-31 23:30:00-03:00", 5.0),  # already January in UTC: after as_of
            (2, 1, "2024-12-31T23:59:59Z", -7.5), (2, 1, "2024-12-31T23:59:59Z", -7.5), (3, 1, "2024-11-30 10:00:00", 0.1),
            (4, 1, "2024-11-01 00:00:00", 0.2), (5, 1, "invalid", 9.0), (6, 1, "2024-10-05 00:00:00", None),
            (7, 2, "2023-01-01 00:00:00", 1.0), (8, 1, "2022-12-31 00:00:00", 50.0), (9, None, "2024-12-01 00:00:00", 1.0)]
    t = spark.createDataFrame(rows, SCHEMAS["transacoes"])
    got = {(r["num_conta"], r["mes"]): (r["movimento"], r["saldo_fim_mes"])
           for r in account_month_end_balances(contas, t).collect()}
    assert len(got) == 3 * 24
    assert got[1, "2024-12"] == (-7.5, 100.0) and got[1, "2024-11"] == (0.3, 107.5) and got[1, "2024-10"] == (0.0, 107.2)
    assert got[1, "2023-01"] == (0.0, 107.2) and got[2, "2023-01"] == (1.0, None) and got[3, "2024-12"] == (0.0, 0.3)
    part = {r["mes"]: r["saldo_fim_mes"] for r in account_month_end_balances(
        contas.where("num_conta = 1"), t, dt.datetime(2024, 12, 31, 23, 59, 59, 500000, UTC), 2).collect()}
    assert part == {"2024-10": 107.2, "2024-11": 107.5}


def test_balance_law(spark, sf0001):
    got = account_month_end_balances_job(spark, sf0001).toPandas().sort_values(["num_conta", "mes"])
    before = got.groupby("num_conta")["saldo_fim_mes"].shift()
    off = (got["saldo_fim_mes"] - got["movimento"] - before).abs()
    assert off.max() < 0.005 and len(got) == 24 * read_table(spark, sf0001, "contas").count()


def test_activity_before_a_proposal_ends_at_its_entry(spark):
    contas = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, None)], "num_conta long, cod_cliente long")
    rows = [(1, 1, "2024-01-01 12:00:00", 5.0),  # 90 days before the first entry, which counts
            (2, 1, "2024-01-01 11:59:59.999999", 100.0), (3, 2, "2024-03-31T11:59:59Z", -2.5), (3, 2, "2024-03-31T11:59:59Z", -2.5),
            (4, 2, "2024-03-31 09:00:00-03:00", 1000.0),  # the entry itself
            (5, 1, "2024-02-01", None), (6, 3, "2024-02-01", 9.0), (7, 4, "2024-02-01", 9.0), (8, 1, "invalid", 9.0)]
    asked = [(1, 7, "2024-03-31 12:00:00"), (1, 7, "2024-03-31 12:00:00"), (2, 7, "2024-03-31 12:00:01"), (3, 9, "2024-03-31 12:00:00"),
             (4, None, "2024-03-31 12:00:00"), (5, 7, "31/03/2024"), (6, 7, None), (7, 8, "2024-02-01 00:00:00")]
    got = proposal_account_activity(spark.createDataFrame(asked, "cod_proposta long, cod_cliente long, data_entrada_proposta string"),
                                    contas, spark.createDataFrame(rows, SCHEMAS["transacoes"])).collect()
    assert sorted(map(tuple, got)) == [(1, 3, 5.0, 2.5), (2, 3, 1000.0, 2.5), (3, 0, 0.0, 0.0), (4, None, None, None),
                                       (5, None, None, None), (6, None, None, None), (7, 0, 0.0, 0.0)]


def test_velocity_equals_plain_count(spark):
    """A hot account with many equal instants, and rows exactly a day apart."""
    rng = random.Random(5)
    start = dt.datetime(2024, 2, 27, tzinfo=UTC)
    rows = []
    for i in range(3000):
        at = start + dt.timedelta(minutes=rng.choice([30, 60, 1]) * rng.randrange(120))
        rows.append((i, rng.choice([1, 1, 1, 2, 3, None]), at.strftime("%Y-%m-%dT%H:%M:%SZ"), rng.choice([None, 2.5, -4.0, 2e6])))
    rows += rows[:200] + [(5000, 1, "invalid", 1.0), (5001, 1, None, 1.0)]
    got = transaction_velocity(spark.createDataFrame(rows, SCHEMAS["transacoes"]).repartition(3)).collect()
    known = {r[0]: (r[1], dt.datetime.fromisoformat(r[2]), abs(r[3] or 0)) for r in rows[:3000] if r[1] is not None}
    assert len(got) == len(known)
    day = dt.timedelta(days=1)
    for r in got:
        account, at, _ = known[r["cod_transacao"]]
        near = [v for a, b, v in known.values() if a == account and at - day < b <= at]
        assert (r["num_conta"], r["num_24h"]) == (account, len(near)) and r["volume_24h"] == pytest.approx(sum(near))


def test_velocity_moves_each_transaction_twice_at_most(spark):
    """Rows that tasks hand on grow with the transactions, not with the hours that a transaction counts in."""
    rows = [(i, i % 50, f"2024-{i % 12 + 1:02}-{i % 28 + 1:02} {i % 24:02}:00:00", 1.0) for i in range(2000)]  # made up
    found = transaction_velocity(spark.createDataFrame(rows, SCHEMAS["transacoes"]))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "sequence(" not in plan and "Join" not in plan and plan.count("Generate explode") == 1
    assert found.count() == 2000


def test_large_tables_get_more_partitions(spark):
    keys = spark.range(100).withColumnRenamed("id", "k")
    assert spread(keys, 50 * TASK_ROWS, "k").rdd.getNumPartitions() == 50


def test_dormancy(spark):
    address = "Rua A, 1 - Centro, Campinas - SP"
    clientes = spark.createDataFrame([(i, address if i < 5 else None) for i in (1, 2, 3, 4, 4, 5)], "cod_cliente long, endereco string")
    for c in SCHEMAS["clientes"].names:
        if c not in clientes.columns:
            clientes = clientes.withColumn(c, F.lit(None).cast("string"))
    contas = spark.createDataFrame([(10, 1), (20, 2), (21, 2), (30, 3), (40, 4), (50, 5), (60, None)], "num_conta long, cod_cliente long")
    closed = spark.createDataFrame([(21, "2024-05-01"), (30, "2025-01-01"), (40, "2025-01-02"), (10, None)], SCHEMAS["contas_encerradas"])
    t = spark.createDataFrame([(1, 10, "2024-07-01 00:00:00", None), (2, 21, "2024-12-31 00:00:00", 1.0),
                               (3, 40, "2024-06-30 23:59:59", 1.0), (4, 40, "2025-01-01 00:00:00", 1.0)], SCHEMAS["transacoes"])
    row = customer_dormancy_by_state(clientes, contas, closed, t).collect()
    # Customer 3 has no open account; 1 is active, 2 through a closed account; 4 is silent.
    assert [tuple(r) for r in row] == [("São Paulo", 3, 1, pytest.approx(100 / 3))]
    assert months_before(dt.datetime(2024, 3, 31), 1) == dt.datetime(2024, 2, 29)


def test_instalments(spark):
    rows = [(1, "2024-11-05 10:00:00", 1.0, 1000.0, 3, "Aprovada"), (1, "2024-11-05 10:00:00", 1.0, 1000.0, 3, "Aprovada"),
            (2, "2024-12-01 00:00:00", 0.0, 600.0, 2, "Aprovada"), (3, "2024-11-05 10:00:00", 1.0, 1000.0, 3, "aprovada"),
            (4, None, 1.0, 1000.0, 3, "Aprovada"), (5, "2024-11-05 10:00:00", None, 1000.0, 3, "Aprovada"),
            (6, "2024-11-05 10:00:00", 1.0, 1000.0, 0, "Aprovada")]
    p = spark.createDataFrame(rows, "cod_proposta long, data_entrada_proposta string, taxa_juros_mensal double, "
                                    "valor_proposta double, quantidade_parcelas long, status_proposta string")
    got = {r["mes"]: tuple(r)[1:] for r in credit_instalment_forecast(p).collect()}
    pay = 1000 * 0.01 / (1 - 1.01 ** -3)
    debt = [1000, 1000 * 1.01 - pay, (1000 * 1.01 - pay) * 1.01 - pay]
    assert got == {"2024-12": (1, pytest.approx(pay), pytest.approx(10)),
                   "2025-01": (2, pytest.approx(pay + 300), pytest.approx(debt[1] * 0.01)),
                   "2025-02": (2, pytest.approx(pay + 300), pytest.approx(debt[2] * 0.01))}
    assert sum(v - j for _, v, j in got.values()) == pytest.approx(1600)


def test_versions(spark, scratch):
    names = SCHEMAS["clientes"].names

    def export(rows):
        return spark.createDataFrame([(i, name, *[None] * (len(names) - 2)) for i, name in rows], SCHEMAS["clientes"])

    table = scratch + "/historico"
    days = [dt.date(2024, 12, d) for d in (28, 29, 30)]
    apply_customer_export(spark, table, export([(1, "Ana"), (2, "Bia"), (2, "Bia"), (3, None)]), days[0])
    apply_customer_export(spark, table, export([(1, "ana"), (3, None)]), days[1])
    last = export([(1, "Ana"), (2, "Bia"), (3, None)])
    want = {(1, "Ana", days[0], days[1]), (1, "ana", days[1], days[2]), (1, "Ana", days[2], None), (2, "Bia", days[0], days[1]),
            (2, "Bia", days[2], None), (3, None, days[0], None)}
    for _ in range(2):
        rows = apply_customer_export(spark, table, last, days[2]).select("cod_cliente", "primeiro_nome", "valido_de", "valido_ate")
        assert rows.count() == len(want) and {tuple(r) for r in rows.collect()} == want
    with pytest.raises(ValueError):
        apply_customer_export(spark, table, last, days[1])


def test_area_under_curve_per_group(spark):
    rng = random.Random(2)
    rows = [(g, rng.choice([0.1, 0.25, 0.2501, 0.7, rng.random()]), float(rng.random() < 0.4)) for g in (1, 2) for _ in range(300)]
    rows += [(3, 0.5, 1.0), (3, 0.6, 1.0), (4, 0.5, 1.0), (4, 0.5, 0.0)]
    got = {r["g"]: r["auc"] for r in grouped_auc(spark.createDataFrame(rows, "g int, s double, y double"), "g", "s", "y").collect()}
    for g in (1, 2, 4):
        ones, zeros = ([s for a, s, y in rows if a == g and y == v] for v in (1, 0))
        assert got[g] == pytest.approx(sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / len(ones) / len(zeros))
    assert got[3] is None
