"""Curation jobs on small hand-worked tables."""

import math

import pytest
from pyspark.sql import functions as F

from caixa.plans import curation, etl
from caixa.sources.tables import SCHEMAS


@pytest.fixture
def contas(spark):
    rows = [(10, 1, None, "PF", 100.0, None), (11, 1, None, "pf", 0.0, None), (12, 1, None, None, None, None),
            (20, 2, None, "PJ ", -50.0, None), (30, 3, None, "PJ", 40.0, None)]
    return spark.createDataFrame(rows, SCHEMAS["contas"])


@pytest.fixture
def transacoes(spark):
    rows = [(1, 10, "2024-01-31 23:30:00-03:00", 50.0), (2, 10, "2024-01-15 10:00:00+00:00", -2000000.0),
            (3, 11, "2024-01-20 10:00:00+00:00", 2.0), (4, 20, "invalid", 25.0),
            (5, 99, "2024-02-10 10:00:00+00:00", 10.0), (6, None, "2024-02-11 10:00:00+00:00", 5.0),
            (7, 10, "2024-03-01 10:00:00+00:00", None)]
    return spark.createDataFrame(rows, SCHEMAS["transacoes"])


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)


def test_transaction_features(spark, contas, transacoes):
    got = {r["cod_transacao"]: r for r in curation.transaction_features(transacoes, contas).collect()}
    want = {  # clipped, mes_ano, valor_medio_conta, valor_vs_saldo, freq, evolucao
        1: (50, "2024-02", -999975, 0.5, 3, 65), 2: (-1000000, "2024-01", -999975, 20000, 3, -999998),
        3: (2, "2024-01", 2, 2000000, 1, -999998), 4: (25, "NaT", 25, -0.5, 1, 25),
        5: (10, "2024-02", 10, None, 1, 65), 6: (5, "2024-02", None, None, None, 65),
        7: (None, "2024-03", -999975, None, 3, 0),
    }
    assert set(got) == set(want)
    for k, (v, m, mean, ratio, freq, evo) in want.items():
        r = got[k]
        assert close(r["valor_transacao"], v) and r["mes_ano"] == m
        assert close(r["valor_medio_conta"], mean) and close(r["valor_vs_saldo"], ratio)
        assert r["freq_transacoes"] == freq and close(r["valor_transacao_evolucao"], evo)
    assert got[4]["data_transacao"] is None


def test_branch_kpis(spark, contas, transacoes):
    agencias = spark.createDataFrame(
        [(1, "A", None, None, "SP", None, None), (2, "B", None, None, "RS", None, None),
         (3, "C", None, None, "ZZ", None, None), (4, "D", None, None, None, None, None)], SCHEMAS["agencias"])
    got = {r["cod_agencia"]: r for r in curation.branch_kpis(agencias, contas, transacoes).collect()}
    want = {1: ("São Paulo", 50, 3, -1999948), 2: ("Rio Grande do Sul", -50, 1, 25), 3: ("ZZ", 40, 1, None),
            4: (None, None, None, None)}
    for k, (uf, saldo, n, vol) in want.items():
        r = got[k]
        assert r["uf"] == uf and close(r["saldo_medio"], saldo) and r["num_contas"] == n
        assert close(r["volume_transacoes"], vol)


def test_branch_volume_is_zero_when_all_amounts_are_null(spark, contas):
    agencias = spark.createDataFrame([(3, "C", None, None, "ZZ", None, None)], SCHEMAS["agencias"])
    t = spark.createDataFrame([(1, 30, "2024-01-01", None)], SCHEMAS["transacoes"])
    assert curation.branch_kpis(agencias, contas, t).first()["volume_transacoes"] == 0.0


def test_proposal_metrics(spark):
    rows = [(1, 1, 7, "Aprovada", 100.0), (2, 1, 7, "Aprovada", 300.0), (3, 1, 8, "Enviada", 50.0),
            (4, 1, 7, None, 80.0), (5, 2, 8, "aprovada", 60.0), (6, None, 8, "Aprovada", 40.0),
            (7, 2, None, "Aprovada", 20.0)]
    df = spark.createDataFrame([(i, c, e, None, None, v, None, s) for i, c, e, s, v in rows],
                               SCHEMAS["propostas_credito"])
    got = {r["cod_proposta"]: r for r in curation.proposal_metrics(df).collect()}
    want = {  # colab, cliente, media, total, diferenca
        1: (200 / 3, 50, 200, 4, -100), 2: (200 / 3, 50, 200, 4, 100), 3: (0, 0, 50, 4, 0),
        4: (0, 0, None, 4, None), 5: (0, 0, 60, 2, 0), 6: (100 / 3, None, None, None, None),
        7: (None, 50, 20, 2, 0),
    }
    for k, (colab, cli, media, total, dif) in want.items():
        r = got[k]
        assert close(r["taxa_aprovacao_colab"], colab), (k, r)
        assert close(r["taxa_aprovacao_cliente"], cli), (k, r)
        assert close(r["media_status_cliente"], media) and r["total_propostas_cliente"] == total
        assert close(r["diferenca_media_cliente"], dif)
    assert list(curation.proposal_metrics(df).columns[:8]) == df.columns


def test_customer_profile_columns_and_values(spark):
    rows = [(1, "Ana", "Lima", "PF", "1", "a@x", "Rua A / RS", "2024-11-17 11:00:00-03:00", "5/3/1980"),
            (2, None, "Lima", "PJ ", "2", "b@x", "Rua A / SEÇÃO 1, Cidade - BA", "invalid", "30/02/1971")]
    df = spark.createDataFrame(rows, SCHEMAS["clientes"])
    out = curation.customer_profile(df, "2025-01-01 12:00:00")
    assert out.columns == ["cod_cliente", "nome_completo", "tipo_cliente", "cpf", "email", "endereco",
                           "data_inclusao", "data_nascimento", "uf", "tempo_como_cliente_meses", "idade"]
    a, b = sorted(out.collect(), key=lambda r: r["cod_cliente"])
    assert (a["nome_completo"], a["tipo_cliente"], a["uf"], a["tempo_como_cliente_meses"], a["idade"]) == \
        ("Ana Lima", "Pessoa Física", "Rio Grande do Sul", 2, 44)
    assert (b["nome_completo"], b["tipo_cliente"], b["uf"], b["data_inclusao"], b["idade"]) == \
        (None, "PJ ", "Bahia", None, None)


def test_employee_cleanup_and_accounts_keep_other_columns(spark, sf0001):
    from caixa.sources.tables import read_table
    e = curation.employee_cleanup(read_table(spark, sf0001, "colaboradores"))
    assert e.columns == ["cod_colaborador", "nome_completo", "email", "cpf", "data_nascimento", "endereco", "cep"]
    c = curation.account_cleanup(read_table(spark, sf0001, "contas"))
    assert c.columns == [f.name for f in SCHEMAS["contas"].fields]


def test_full_etl_counts_and_replaces(spark, sf0001, scratch):
    from caixa.sources.tables import read_tables
    tables = read_tables(spark, sf0001)
    first = {r["table_name"]: (r["num_rows"], r["num_columns"]) for r in etl.full_etl(spark, tables, scratch).collect()}
    again = {r["table_name"]: (r["num_rows"], r["num_columns"]) for r in etl.full_etl(spark, tables, scratch).collect()}
    assert first == again
    cols = {"agencias": 10, "clientes": 11, "colaborador_agencia": 2, "colaboradores": 7, "contas": 6,
            "propostas_credito": 13, "transacoes": 9}
    for name, n in cols.items():
        assert first[name + "_tratado"] == (tables[name].count(), n)
    curated = spark.read.parquet(f"{scratch}/transacoes_tratado")
    assert curated.where(F.col("valor_transacao") > 1e6).count() == 0
