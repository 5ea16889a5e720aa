"""Physical plan shapes that keep the jobs scalable."""

import re

from caixa.plans import balances, branches, curation, quality, transactions
from caixa.sources.tables import read_tables


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_window_over_accounts_employees_or_customers(spark, sf001):
    t = read_tables(spark, sf001)
    for df in (curation.transaction_features(t["transacoes"], t["contas"]),
               curation.proposal_metrics(t["propostas_credito"]),
               transactions.monthly_total_change(t["transacoes"])):
        plan = executed_plan(df)
        assert "Window" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_rows_of_a_busy_account_are_not_sorted(spark, sf001):
    """Joins with accounts hash the accounts, so one task may get any number of a busy account's rows."""
    t = read_tables(spark, sf001)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many accounts
    try:
        plan = executed_plan(curation.transaction_features(t["transacoes"], t["contas"]))
        assert "ShuffledHashJoin [num_conta" in plan
        activity = executed_plan(balances.proposal_account_activity(t["propostas_credito"], t["contas"], t["transacoes"]))
        assert "ShuffledHashJoin [num_conta" in activity and "SortMergeJoin [num_conta" not in activity
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_branch_rollups_shuffle_only_aggregates(spark, sf001):
    t = read_tables(spark, sf001)
    for df in (curation.branch_kpis(t["agencias"], t["contas"], t["transacoes"]),
               branches.branch_monthly_volume(t["transacoes"], t["contas"]),
               branches.branch_approval_rates(t["agencias"], t["colaborador_agencia"], t["propostas_credito"])):
        plan = executed_plan(df)
        # Every exchange sits above a partial aggregate (or is a broadcast).
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange hashpartitioning" in line:
                below = "\n".join(lines[i + 1:i + 4])
                assert "partial_" in below or "HashAggregate" in below, "\n".join(lines[i:i + 4])


def test_scans_prune_columns_and_push_null_filters(spark, sf001):
    t = read_tables(spark, sf001)
    plan = executed_plan(curation.branch_kpis(t["agencias"], t["contas"], t["transacoes"]))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*PushedFilters: \[([^\]]*)\]", plan)
    trans = [cols for cols, _ in scans if "valor_transacao" in cols]
    assert trans and all("data_transacao" not in c and "cod_transacao" not in c for c in trans)
    assert any("IsNotNull(num_conta)" in f for _, f in scans)


def test_identity_groups_never_pair_members(spark, sf001):
    t = read_tables(spark, sf001, ("clientes",))
    plan = executed_plan(quality.customer_identity_groups(t["clientes"]))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_accounts_is_a_per_partition_top_k(spark, sf001):
    t = read_tables(spark, sf001, ("transacoes",))
    plan = executed_plan(transactions.top_accounts_by_volume(t["transacoes"], 100))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()
