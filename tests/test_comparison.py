"""Records of two runs compared, on small tables made up for the test."""

import json

from caixa.plans.comparison import compared_records


def test_records_and_cells(spark):
    was = [(1, "a", 1.0, 5), (2, "b", None, 5), (3, "c", 3e9, 5), (3, "c", 3e9, 5), (4, None, float("nan"), 5), (5, "é", 1.0, 5), (7, None, None, None)]
    now = [(1, "a", 1.0000005, "5"), (2, "B", 2.0, "5"), (3, "c", 3e9 + 2000, "5"), (4, None, float("nan"), "6"), (6, "f", 0.5, None), (7, None, None, None)]
    before = spark.createDataFrame(was, "id long, t string, x double, n int")
    after = spark.createDataFrame(now, "id long, t string, x double, n string")
    got = {r["id"]: r for r in compared_records(before, after, "id").collect()}
    assert {k: r["situacao"] for k, r in got.items()} == {
        1: "igual", 2: "alterada", 3: "igual", 4: "alterada", 5: "removida", 6: "nova", 7: "igual"}
    assert [tuple(c) for c in got[2]["celulas"]] == [("t", "b", "B"), ("x", None, "2.0")]
    assert [tuple(c) for c in got[4]["celulas"]] == [("n", "5", "6")]
    assert json.loads(got[5]["registro"]) == {"t": "é", "x": 1.0, "n": "5"} and got[1]["registro"] is None
    swapped = {r["id"]: r["situacao"] for r in compared_records(after, before, "id").collect()}
    turned = {"nova": "removida", "removida": "nova"}
    assert swapped == {k: turned.get(r["situacao"], r["situacao"]) for k, r in got.items()}


def test_a_column_of_one_run_only(spark):
    before = spark.createDataFrame([(1, "a"), (2, None)], "id long, old string")
    after = spark.createDataFrame([(1,), (2,)], "id long")
    got = {r["id"]: r["situacao"] for r in compared_records(before, after, "id").collect()}
    assert got == {1: "alterada", 2: "igual"}


def test_each_row_is_shuffled_once(spark):
    """Records without a key are paired too, and that takes no second shuffle."""
    before = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], "id long, t string")
    after = spark.createDataFrame([(None, "a"), (1, "c"), (2, None)], "id long, t string")
    compared = compared_records(before, after, "id")
    assert {r["id"]: r["situacao"] for r in compared.collect()} == {None: "igual", 1: "alterada", 2: "nova"}
    plan = compared._jdf.queryExecution().sparkPlan().toString(), compared._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan[0] and plan[1].split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
