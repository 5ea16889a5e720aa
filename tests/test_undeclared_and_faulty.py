"""Types found from data, and rows set aside, on small files made up for the tests."""

import os

from caixa.sources.quarantine import land_with_quarantine
from caixa.sources.undeclared import load_undeclared_csv


def put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_types_follow_from_all_values(spark, scratch):
    header = "whole,gaps,large,number,text,none,sign,date,mixed\n"
    rows = ["1,,9223372036854775807,1.5,a,,+1,2024-01-02,1\n", "-2,3,9223372036854775808,1e3,1,NA,-0,2024-01-03,2.5\n",
            "007,N/A,1,.5,,null,12,,NaN\n", '"4",NaN,2,7,"x,y",,3,2024-01-03, 3\n']
    put(os.path.join(scratch, "t.csv"), "a.csv", header + "".join(rows[:2]))
    put(os.path.join(scratch, "t.csv"), "b.csv", header + "".join(rows[2:]))
    got = {r["column_name"]: (r["column_type"], r["num_missing"])
           for r in load_undeclared_csv(spark, scratch, os.path.join(scratch, "staged"), ["t"]).collect()}
    assert got == {"whole": ("bigint", 0), "gaps": ("bigint", 3), "large": ("double", 0), "number": ("double", 0),
                   "text": ("string", 1), "none": ("double", 4), "sign": ("bigint", 0), "date": ("string", 1),
                   "mixed": ("string", 1)}
    staged = spark.read.parquet(os.path.join(scratch, "staged", "t"))
    assert dict(staged.dtypes) == {c: t for c, (t, _) in got.items()}
    assert sorted(r["whole"] for r in staged.collect()) == [-2, 1, 4, 7]
    assert sorted(r["number"] for r in staged.collect()) == [0.5, 1.5, 7.0, 1000.0]


def landing(scratch):
    folder = os.path.join(scratch, "night 1")
    put(os.path.join(folder, "contas.csv"), "a.csv",
        'num_conta,cod_agencia,cod_cliente,tipo_conta,saldo_disponivel,data_abertura\n'
        '1,10,NA,"PF, PJ",5.5,2020-01-01\n2,10,7,PF,5,2020-01-01,extra\n3,10,7,PF,x,"2020,01"\n4,10.0,,PF,,\n4,10.0,,PF,,\n5,1,2\n'
        '6,10,7,PF,5,2020-01-01,\n')
    put(os.path.join(folder, "contas.csv"), "b.csv",
        'saldo_disponivel,num_conta,cod_agencia,cod_cliente,tipo_conta,data_abertura\n7.25,8,1,1,PJ,2021-01-01\n')
    put(folder, "clientes.xlsx", "no workbook")
    return folder


def test_sound_rows_are_staged_and_others_kept_as_delivered(spark, scratch):
    folder = landing(scratch)
    staged, aside = os.path.join(scratch, "staged"), os.path.join(scratch, "aside")
    got = land_with_quarantine(spark, folder, staged, aside, ["contas.csv"], ["clientes.xlsx"]).collect()
    assert [tuple(r) for r in got] == [("contas", "loaded", 5, 3), ("clientes", "unreadable", 0, 0)]
    rows = {tuple(r) for r in spark.read.parquet(os.path.join(staged, "contas"))
            .select("num_conta", "cod_agencia", "cod_cliente", "tipo_conta", "saldo_disponivel", "data_abertura").collect()}
    assert rows == {(1, 10, None, "PF, PJ", 5.5, "2020-01-01"), (4, 10, None, "PF", None, None), (5, 1, 2, None, None, None),
                    (8, 1, 1, "PJ", 7.25, "2021-01-01")}
    bad = {r["_linha"]: (r["_motivo"], r["_arquivo"].rsplit("/", 1)[1]) for r in
           spark.read.parquet(os.path.join(aside, "contas")).collect()}
    assert bad == {"2,10,7,PF,5,2020-01-01,extra": ("surplus fields", "a.csv"),
                   "6,10,7,PF,5,2020-01-01,": ("surplus fields", "a.csv"),
                   '3,10,7,PF,x,"2020,01"': ("saldo_disponivel is no double", "a.csv")}


def test_whole_files_can_be_skipped(spark, scratch):
    folder = landing(scratch)
    aside = os.path.join(scratch, "aside")
    got = land_with_quarantine(spark, folder, os.path.join(scratch, "staged"), aside, ["contas.csv"], [], skip_files=True)
    assert [tuple(r) for r in got.collect()] == [("contas", "loaded", 1, 7)]
    reasons = [r["_motivo"] for r in spark.read.parquet(os.path.join(aside, "contas")).collect()]
    assert reasons.count("file skipped") == 4
