"""Results that must not depend on how a path is written, on later runs or on end-of-time dates."""

import os

import pytest

from caixa.plans.etl import full_etl_job
from caixa.plans.transactions import monthly_total_change, monthly_transaction_totals
from caixa.sources.files import new_file, open_file
from caixa.sources.tables import SCHEMAS
from caixa.streaming import jobs


def test_end_of_time_has_a_month(spark):
    rows = [(1, 1, "9999-12-31 23:59:59-03:00", 5.0), (2, 1, "9999-12-31 10:00:00-03:00", 2.0)]
    t = spark.createDataFrame(rows, SCHEMAS["transacoes"])
    totals = {r["mes_ano"]: r["valor_transacao"] for r in monthly_transaction_totals(t).collect()}
    assert totals == {"9999-12": 2.0, "10000-01": 5.0}
    change = {r["mes_ano"]: r["variacao"] for r in monthly_total_change(t).collect()}
    assert change == {"9999-12": None, "10000-01": 3.0}


@pytest.mark.parametrize("as_folder", [False, True])
def test_streams_read_uris(spark, sf0001, scratch, as_folder):
    folder = sf0001
    if as_folder:
        folder = scratch
        spark.read.parquet(os.path.join(sf0001, "transacoes.parquet")).repartition(2).write.parquet(
            os.path.join(scratch, "transacoes.parquet"))
    by_path = sorted(map(tuple, jobs.stream_monthly_totals_job(spark, sf0001).select("mes_ano").collect()))
    by_uri = sorted(map(tuple, jobs.stream_monthly_totals_job(spark, f"file://{folder}").select("mes_ano").collect()))
    assert by_path == by_uri and by_path


def test_an_earlier_run_stays_readable(spark, sf0001):
    first = full_etl_job(spark, sf0001)
    full_etl_job(spark, sf0001).collect()
    assert first.count() == 7


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_task_files_appear_whole_in_folders_with_blanks(scratch, scheme):
    folder = f"{scheme}{scratch}/landing night/100%"
    with new_file(folder, "a.bin") as out:
        out.write(b"whole")
        assert not os.path.exists(f"{scratch}/landing night/100%/a.bin")
    with open_file(folder, "a.bin") as f:
        assert f.read() == b"whole"
