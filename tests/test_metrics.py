"""Both forms of attaching group metrics agree, including null keys."""

from pyspark.sql import functions as F

from caixa.operators.metrics import attach_group_metrics
from caixa.sources.tables import read_table
from tests.compare import rows_of, same_rows


def test_window_and_aggregate_forms_agree(spark, sf001):
    t = read_table(spark, sf001, "transacoes")
    metrics = {"valor_medio_conta": F.avg("valor_transacao"), "freq_transacoes": F.count(F.lit(1))}
    a = attach_group_metrics(t, ["num_conta"], metrics, "aggregate")
    w = attach_group_metrics(t, ["num_conta"], metrics, "window")
    assert a.columns == w.columns == t.columns + list(metrics)
    assert same_rows(rows_of(a.toPandas(), a.columns), rows_of(w.toPandas(), w.columns)) is None
    assert a.where("num_conta is null and freq_transacoes is not null").count() == 0
