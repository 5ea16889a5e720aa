"""Every month with transactions has a row, also one whose rows name no account."""

from caixa.plans.sketches import approx_active_accounts_by_month
from caixa.sources.tables import SCHEMAS


def test_month_without_known_accounts(spark):
    rows = [(1, None, "2024-01-05 00:00:00", 1.0), (2, None, "2024-01-06 00:00:00", 1.0), (3, 7, "2024-02-01 00:00:00", 1.0),
            (4, 7, "2024-02-02 00:00:00", 1.0), (5, 8, "invalid", 1.0)]  # made up for the test
    got = approx_active_accounts_by_month(spark.createDataFrame(rows, SCHEMAS["transacoes"]))
    assert {r["mes_ano"]: r["num_contas_ativas"] for r in got.collect()} == {"2024-01": 0, "2024-02": 1}
