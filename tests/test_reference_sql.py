"""Every job that has reference SQL returns the same rows as DuckDB does."""

import os

import pandas as pd
import pytest
from pyspark.sql.types import DateType

from caixa.plans import balances, branches, credit, curation, etl, people, proposals, quality, transactions
from caixa.streaming import jobs as streams
from caixa.plans.reference_sql import all_reference_sql
from tests.compare import duck, rows_of, same_rows

JOBS = {
    "account_cleanup": curation.account_cleanup_job,
    "accounts_with_branch": transactions.accounts_with_branch_job,
    "transactions_with_branch": transactions.transactions_with_branch_job,
    "branch_kpis": curation.branch_kpis_job,
    "transaction_features": curation.transaction_features_job,
    "proposal_metrics": curation.proposal_metrics_job,
    "customer_profile": curation.customer_profile_job,
    "employee_cleanup": curation.employee_cleanup_job,
    "employee_branch_passthrough": curation.employee_branch_passthrough_frame,
    "monthly_transaction_totals": transactions.monthly_transaction_totals_job,
    "monthly_total_change": transactions.monthly_total_change_job,
    "clip_impact_by_month": transactions.clip_impact_by_month_job,
    "account_monthly_summary": transactions.account_monthly_summary_job,
    "account_transaction_stats": transactions.account_transaction_stats_job,
    "account_activity_span": transactions.account_activity_span_job,
    "top_accounts_by_volume": transactions.top_accounts_by_volume_job,
    "dormant_accounts": transactions.dormant_accounts_job,
    "liquidity_risk_transactions": transactions.liquidity_risk_transactions_job,
    "branch_volume_ranking": branches.branch_volume_ranking_job,
    "branch_kpis_by_state": branches.branch_kpis_by_state_job,
    "branch_monthly_volume": branches.branch_monthly_volume_job,
    "state_monthly_volume": branches.state_monthly_volume_job,
    "branch_account_type_mix": branches.branch_account_type_mix_job,
    "branch_liquidity_risk": branches.branch_liquidity_risk_job,
    "branch_approval_rates": branches.branch_approval_rates_job,
    "branch_staffing": branches.branch_staffing_job,
    "branch_monthly_liquidity": branches.branch_monthly_liquidity_job,
    "employee_monthly_approvals": proposals.employee_monthly_approvals_job,
    "employee_approval_rates": proposals.employee_approval_rates_job,
    "customer_approval_rates": proposals.customer_approval_rates_job,
    "status_customer_means": proposals.status_customer_means_job,
    "proposal_status_summary": proposals.proposal_status_summary_job,
    "proposal_status_by_month": proposals.proposal_status_by_month_job,
    "employee_approval_ranking": proposals.employee_approval_ranking_job,
    "recode_column": proposals.recode_column_job,
    "employee_directory": people.employee_directory_job,
    "customer_state_summary": people.customer_state_summary_job,
    "customer_overview": people.customer_overview_job,
    "validate_raw_tables": quality.validate_raw_tables_job,
    "referential_integrity_report": quality.referential_integrity_report_job,
    "duplicate_rows_report": quality.duplicate_rows_report_job,
    "unparseable_values_report": quality.unparseable_values_report_job,
    "deduplicate_transactions": quality.deduplicate_transactions_job,
    "deduplicate_customers": quality.deduplicate_customers_job,
    "full_etl": etl.full_etl_job,
    "load_curated_csv": etl.load_curated_csv_job,
    "proposal_account_activity": balances.proposal_account_activity_job,
    "transaction_velocity": balances.transaction_velocity_job,
    "account_month_end_balances": balances.account_month_end_balances_job,
    "customer_dormancy_by_state": balances.customer_dormancy_by_state_job,
    "credit_instalment_forecast": credit.credit_instalment_forecast_job,
    "stream_monthly_totals": streams.stream_monthly_totals_job,
    "stream_account_activity": streams.stream_account_activity_job,
    "stream_branch_volume": streams.stream_branch_volume_job,
    "stream_employee_approval_rates": streams.stream_employee_approval_rates_job,
    "stream_liquidity_alerts": streams.stream_liquidity_alerts_job,
    "stream_dedup_transactions": streams.stream_dedup_transactions_job,
}

SQL = all_reference_sql()
DATASETS = ["sf0.01", "odd"]


def test_every_sql_file_has_a_job():
    assert set(SQL) <= set(JOBS), set(SQL) - set(JOBS)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, dataset):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), dataset)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {dataset} tables")
    got = JOBS[name](spark, data_dir)
    want = duck(SQL[name], data_dir)
    for field in got.schema.fields:
        if isinstance(field.dataType, DateType):
            want[field.name] = [None if v is None or v is pd.NaT else v.date() for v in want[field.name]]
    assert list(want.columns) == got.columns
    msg = same_rows(rows_of(got.toPandas(), got.columns), rows_of(want, got.columns))
    assert msg is None, msg
