"""Erasure reaches all records of a person and every stored copy."""

import os

import pytest

from caixa.plans.curation import customer_profile
from caixa.plans.erasure import PERSONAL_COLUMNS, erase_customers
from caixa.sources.publish import publish
from caixa.sources.tables import SCHEMAS

# Customers made up for the test: 1, 2 and 3 are one person, through an e-mail and a taxpayer id.
ROWS = [(1, "Ana", "Sá", "PF", "111", "ana@x.br", "Rua A - SP", "2020-01-01", "01/02/1980"),
        (2, "Ana", "Sa", "PF", "222", " ANA@x.br", "Rua B - SP", None, None),
        (3, "A.", "Sá", "PF", "222", None, "Rua C - RJ", "2020-01-01", "01/02/1980"),
        (4, "Bia", "Luz", "PF", "444", "bia@x.br", "Rua D - RJ", None, "03/04/1990")]


def stored(spark, folder):
    table = os.path.join(folder, "clientes_tratado")
    publish(spark, customer_profile(spark.createDataFrame(ROWS + ROWS[:1] + ROWS[3:], SCHEMAS["clientes"])), table)
    return table, sorted(map(repr, spark.read.parquet(table).collect()))


def check(spark, table, before):
    rows = spark.read.parquet(table).collect()
    assert len(rows) == 6
    for r in rows:
        assert all((r[c] is None) == (r["cod_cliente"] != 4) for c in PERSONAL_COLUMNS)
        assert r["uf"] is not None and (r["idade"] is None) == (r["cod_cliente"] == 2)
    assert {repr(r) for r in rows if r["cod_cliente"] == 4} <= set(before)


def test_all_records_of_a_person(spark, scratch):
    table, before = stored(spark, scratch)
    asked = spark.createDataFrame([(3,), (3,), (99,), (None,)], "cod_cliente long")
    for _ in range(2):
        erase_customers(spark, table, asked)
        check(spark, table, before)
    kept = [os.path.join(d, f) for d, _, files in os.walk(scratch) for f in files if f.endswith(".parquet")]
    assert all(os.path.dirname(f) == table for f in kept)


def test_stopped_runs(spark, scratch):
    """Stopped between the two moves, a run starts again; a copy left behind is named."""
    table, before = stored(spark, scratch)
    aside = os.path.join(scratch, "_retired", "clientes_tratado-0123456789ab")
    os.makedirs(os.path.dirname(aside), exist_ok=True)
    os.rename(table, aside)
    asked = spark.createDataFrame([(1,)], "cod_cliente long")
    erase_customers(spark, table, asked)
    check(spark, table, before)
    spark.read.parquet(table).write.parquet(aside)
    with pytest.raises(RuntimeError, match="clientes_tratado-0123456789ab"):
        erase_customers(spark, table, asked)
    check(spark, table, before)
