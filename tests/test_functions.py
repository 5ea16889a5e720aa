"""Scalar expressions on hand-worked cases, with as_of = 2025-01-01 12:00:00."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caixa.functions import (
    age_years,
    clip_amount,
    extract_state,
    full_name,
    month_label,
    parse_day_first_date,
    parse_instant,
    parse_wall_clock,
    recode,
    state_name,
    tenure_months,
)

AS_OF = "2025-01-01 12:00:00"


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("address,expected", [
    ("Rua A, 1 / RS", "RS"),
    ("Porto Alegre RS 90000-000", "RS"),
    ("Porto Alegre RS90000000", "RS"),
    ("Rua A - MG", "MG"),
    ("Rua B / SP fundos RJ", "SP"),
    ("Rua A / ZZ", "ZZ"),
    ("Rua A / rs", None),
    ("Rua A / SEÇÃO", None),
    ("Recife - PE, 51021-020", None),
    ("  Rua A - BA  ", "BA"),
    (None, None),
])
def test_extract_state(spark, address, expected):
    assert one(spark, extract_state("s"), address) == expected


def test_state_name_keeps_unknown_codes(spark):
    assert one(spark, state_name("s"), "SP") == "São Paulo"
    assert one(spark, state_name("s"), "sp") == "sp"
    assert one(spark, state_name("s"), None) is None


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ana", None), ("Ana ", "Lima")], "a string, b string")
    assert [r[0] for r in df.select(full_name("a", "b")).collect()] == [None, "Ana  Lima"]


@pytest.mark.parametrize("birth,expected", [
    ("24/04/1974", 50), ("05/01/1990", 35), ("1/2/1990", 34), ("02/01/2025", -1),
    ("31/02/1990", None), ("1990-02-01", None), (None, None),
])
def test_age_years(spark, birth, expected):
    assert one(spark, age_years(parse_day_first_date("s"), AS_OF), birth) == expected


@pytest.mark.parametrize("since,expected", [
    ("2024-12-17 12:00:00", 0), ("2024-11-17 12:00:00", 2), ("2024-11-17 12:00:01", 1),
    ("2024-10-18 12:00:00", 2), ("2024-11-17 11:00:00-03:00", 2), ("invalid", None), ("", None),
])
def test_tenure_months(spark, since, expected):
    assert one(spark, tenure_months(parse_wall_clock("s"), AS_OF), since) == expected


@pytest.mark.parametrize("text,month", [
    ("2024-01-31 23:30:00-03:00", "2024-02"),
    ("2024-01-15T10:00:00Z", "2024-01"),
    ("2024-01-15 10:00:00", "2024-01"),
    ("2024-02-30 10:00:00", "NaT"),
    ("2024-01-15", "2024-01"),
    (" 2024-01-15", "NaT"),
    ("invalid", "NaT"),
    ("", "NaT"),
    (None, "NaT"),
])
def test_month_label_is_utc_and_independent_of_session_zone(spark, text, month):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert one(spark, month_label(parse_instant("s")), text) == month
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_instant_honours_offset(spark):
    ts = one(spark, F.unix_seconds(parse_instant("s")), "2024-01-31 23:30:00-03:00")
    assert ts == int(dt.datetime(2024, 2, 1, 2, 30, tzinfo=dt.timezone.utc).timestamp())


def test_clip_keeps_null_and_is_idempotent(spark):
    df = spark.createDataFrame([(2e6,), (-3e6,), (5.0,), (None,)], "v double")
    once = [r[0] for r in df.select(clip_amount("v")).collect()]
    twice = [r[0] for r in df.select(clip_amount(clip_amount("v"))).collect()]
    assert once == twice == [1e6, -1e6, 5.0, None]


def test_recode_laws(spark):
    df = spark.createDataFrame([("Aprovada",), ("aprovada",), ("Em análise",), (None,)], "s string")
    m = {"Aprovada": "approved", "Em análise": None}
    assert [r[0] for r in df.select(recode("s", m)).collect()] == ["approved", "aprovada", "Em análise", None]
    assert [r[0] for r in df.select(recode("s", {})).collect()] == ["Aprovada", "aprovada", "Em análise", None]
    assert [r[0] for r in df.select(recode("s", lambda: m)).collect()][0] == "approved"
    with pytest.raises(TypeError):
        recode("s", ["not", "a", "mapping"])
