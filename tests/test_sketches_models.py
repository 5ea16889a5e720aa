"""Error bounds of the sketch-based jobs and properties of the models."""

import math

import pandas as pd
from pyspark.sql import functions as F

from caixa.plans import models, sketches
from caixa.plans.curation import parsed_transactions
from caixa.sources.tables import read_table, read_tables


def test_active_accounts_within_five_percent(spark, sf001):
    t = read_table(spark, sf001, "transacoes")
    got = {r[0]: r[1] for r in sketches.approx_active_accounts_by_month(t).collect()}
    exact = {r[0]: r[1] for r in parsed_transactions(t).where("mes_ano != 'NaT' and num_conta is not null")
             .groupBy("mes_ano").agg(F.count_distinct("num_conta")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_distinct_customers_within_five_percent(spark, sf001):
    c = read_table(spark, sf001, "contas")
    got = {r[0]: (r[1], r[2]) for r in sketches.approx_distinct_customers_by_branch(c).collect()}
    exact = {r[0]: (r[1], r[2]) for r in c.where("cod_agencia is not null").groupBy("cod_agencia")
             .agg(F.count(F.lit(1)), F.count_distinct("cod_cliente")).collect()}
    assert set(got) == set(exact)
    for k, (n, d) in exact.items():
        assert got[k][0] == n and abs(got[k][1] - d) <= 0.05 * d


def test_quantiles_within_rank_error(spark, sf001):
    t = read_tables(spark, sf001, ("transacoes", "contas"))
    got = {r["cod_agencia"]: r for r in sketches.approx_amount_quantiles_by_branch(t["transacoes"], t["contas"]).collect()}
    pdf = (t["transacoes"].join(t["contas"].select("num_conta", "cod_agencia"), "num_conta")
           .where("cod_agencia is not null and valor_transacao is not null").toPandas())
    for branch, g in pdf.groupby("cod_agencia"):
        values = sorted(g["valor_transacao"])
        n = len(values)
        r = got[branch]
        assert r["n_valores"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            want = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - want) for p in positions) <= 0.01 * n + 1e-9


def test_heavy_accounts(spark, sf001):
    t = read_table(spark, sf001, "transacoes")
    n = t.count()
    counts = t.where("num_conta is not null").groupBy("num_conta").count().toPandas()
    got = {r[0]: r[1] for r in sketches.approx_heavy_accounts(t).collect()}
    must = set(counts[counts["count"] >= 0.01 * n]["num_conta"])
    never = set(counts[counts["count"] < 0.005 * n]["num_conta"])
    assert must <= set(got) and not (never & set(got))
    exact = dict(zip(counts["num_conta"], counts["count"]))
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_approval_model_scores_every_distinct_proposal(spark, sf001):
    p = read_table(spark, sf001, "propostas_credito")
    scores = models.proposal_approval_model(p).toPandas()
    assert len(scores) == p.select("cod_proposta").distinct().count() == scores["cod_proposta"].nunique()
    assert scores["prob_aprovacao"].between(0, 1).all() and scores["prob_aprovacao"].notna().all()
    holdout = (models.proposal_features(p).where(models.in_holdout() & F.col("label").isNotNull())
               .select("cod_proposta", "label").toPandas().merge(scores, on="cod_proposta"))
    r = holdout["prob_aprovacao"].rank()
    pos = holdout["label"] == 1
    auc = (r[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    assert auc >= 0.75


def test_anomaly_scores_match_brute_force(spark):
    from caixa.sources.tables import SCHEMAS
    # Made-up transactions: account 1 has one outlier; account 2 a single row.
    rows = [(i, 1, "2024-01-01", float(v)) for i, v in enumerate([10, 12, 11, 9, 10, 500])] + \
        [(100, 2, "2024-01-01", 5.0), (101, None, "2024-01-01", 7.0), (102, 1, "2024-01-02", None)]
    t = spark.createDataFrame(rows, SCHEMAS["transacoes"])
    c = spark.createDataFrame([(1, 1, 1, "PF", 100.0, None)], SCHEMAS["contas"])
    got = models.transaction_anomaly_scores(t, c).toPandas().set_index("cod_transacao")
    v = pd.Series([10, 12, 11, 9, 10, 500], dtype=float)
    for i in range(6):
        others = v.drop(i)
        assert math.isclose(got.loc[i, "z_score"], (v[i] - others.mean()) / others.std(ddof=1), rel_tol=1e-6)
    assert got.loc[range(6), "anomala"].tolist() == [False] * 5 + [True]
    assert got.loc[[100, 101, 102], "z_score"].isna().all() and not got.loc[[100, 101, 102], "anomala"].any()


def test_clusters_cover_every_active_account(spark, sf001):
    t = read_tables(spark, sf001, ("transacoes", "contas"))
    out = models.account_behaviour_clusters(t["transacoes"], t["contas"]).toPandas()
    active = t["transacoes"].where("num_conta is not null").select("num_conta").distinct().count()
    assert len(out) == out["num_conta"].nunique() == active
    assert out["cluster"].between(0, 3).all() and out["cluster"].nunique() > 1


def test_account_features_match_brute_force(spark, sf001):
    import numpy as np

    from caixa.plans.curation import parsed_transactions
    t = read_tables(spark, sf001, ("transacoes", "contas"))
    got = models.account_features(t["transacoes"], t["contas"]).toPandas().set_index("num_conta").sort_index()
    p = parsed_transactions(t["transacoes"]).where("num_conta is not null").select(
        "num_conta", F.unix_seconds("data_transacao").alias("s"), "valor_bruto").toPandas()
    bal = t["contas"].select("num_conta", "saldo_disponivel").toPandas().set_index("num_conta")["saldo_disponivel"]
    g = p.groupby("num_conta")
    freq = g.size()
    vol = g["valor_bruto"].apply(lambda x: x.abs().sum())
    span = ((g["s"].max() - g["s"].min()) / 86400.0).fillna(0.0)
    b = bal.reindex(freq.index)
    ratio = (vol / freq) / b.where(b != 0, 1e-6)
    ratio = ratio.fillna(0.0)
    assert (got["freq_transacoes"] == freq).all()
    assert np.allclose(got["volume_absoluto"], vol, rtol=1e-9)
    assert np.allclose(got["dias_atividade"], span, rtol=1e-9)
    assert np.allclose(got["razao_saldo"], ratio, rtol=1e-9)


def test_clusters_are_a_k_means_fixed_point(spark, sf001):
    import numpy as np
    t = read_tables(spark, sf001, ("transacoes", "contas"))
    out = models.account_behaviour_clusters(t["transacoes"], t["contas"]).toPandas()
    x = np.column_stack([np.log1p(out["freq_transacoes"].clip(lower=0)),
                         np.log1p(out["volume_absoluto"].clip(lower=0)),
                         np.log1p(out["dias_atividade"].clip(lower=0)),
                         np.sign(out["razao_saldo"]) * np.log1p(out["razao_saldo"].abs())])
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    centres = np.stack([x[out["cluster"] == c].mean(axis=0) for c in sorted(out["cluster"].unique())])
    labels = sorted(out["cluster"].unique())
    nearest = np.array(labels)[((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)]
    assert (nearest == out["cluster"].to_numpy()).mean() >= 0.99
