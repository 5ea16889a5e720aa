"""Properties that must hold on the real tables, whatever the partitioning."""

import pytest
from pyspark.sql import functions as F

from caixa.plans import branches, curation, proposals, transactions
from caixa.sources.tables import read_table, read_tables
from tests.compare import rows_of, same_rows


def test_rates_between_0_and_100(spark, sf001):
    p = read_table(spark, sf001, "propostas_credito")
    m = curation.proposal_metrics(p)
    for c in ("taxa_aprovacao_colab", "taxa_aprovacao_cliente"):
        assert m.where((F.col(c) < 0) | (F.col(c) > 100)).count() == 0
    assert m.count() == p.count()


def test_deviations_sum_to_zero_per_group(spark, sf001):
    m = curation.proposal_metrics(read_table(spark, sf001, "propostas_credito"))
    sums = (m.where("diferenca_media_cliente is not null").groupBy("status_proposta", "cod_cliente")
            .agg(F.sum("diferenca_media_cliente").alias("s"), F.max(F.abs("valor_proposta")).alias("m")))
    assert sums.where(F.abs("s") > F.col("m") * 1e-9 + 1e-6).count() == 0


def test_debits_plus_credits_equal_total(spark, sf001):
    s = transactions.account_monthly_summary(read_table(spark, sf001, "transacoes"))
    bad = s.where(F.abs(F.col("valor_debitos") + F.col("valor_creditos") - F.col("valor_total")) > 1e-6)
    assert bad.count() == 0


def test_clip_law(spark, sf001):
    c = transactions.clip_impact_by_month(read_table(spark, sf001, "transacoes"))
    assert c.where((F.col("num_cortadas") == 0) & (F.abs(F.col("valor_original") - F.col("valor_cortado")) > 1e-6)).count() == 0


@pytest.mark.parametrize("job", [curation.transaction_features, branches.branch_monthly_volume])
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    t = read_tables(spark, sf001, ("transacoes", "contas"))
    base = job(t["transacoes"], t["contas"])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = job(t["transacoes"].repartition(5), t["contas"].repartition(2))
        cols = base.columns
        assert same_rows(rows_of(base.toPandas(), cols), rows_of(other.toPandas(), cols)) is None
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_ranking_positions(spark, sf001):
    t = read_tables(spark, sf001, ("colaborador_agencia", "propostas_credito"))
    r = proposals.employee_approval_ranking(t["colaborador_agencia"], t["propostas_credito"]).toPandas()
    for _, g in r.groupby("cod_agencia"):
        assert sorted(g["posicao"]) == list(range(1, len(g) + 1))


def test_no_python_in_batch_plans(spark, sf001):
    t = read_tables(spark, sf001)
    for df in (curation.transaction_features(t["transacoes"], t["contas"]),
               curation.proposal_metrics(t["propostas_credito"]),
               branches.branch_kpis_by_state(t["agencias"], t["contas"], t["transacoes"])):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
