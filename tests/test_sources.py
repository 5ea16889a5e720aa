"""Landing-file readers, workbook decoding and atomic publishing."""

import os
import zipfile
from datetime import date

from pyspark.sql import functions as F

from caixa.plans.curation import customer_profile
from caixa.sources import csvfiles
from caixa.sources.csvfiles import detect_encodings, read_landing_csv
from caixa.sources.landing import extract_sources
from caixa.sources.publish import publish
from caixa.sources.staging import load_stage
from caixa.sources.tables import SCHEMAS
from caixa.sources.workbook import read_workbooks, workbook_status
from tests.xlsx_writer import write_styled_dates_workbook, write_workbook

HEADER = "cod_agencia,nome,endereco,cidade,uf,data_abertura,tipo_agencia\n"
# Made-up branch rows for the test, with accents, quoting and missing values.
BODY = ('1,Agência São João,"Rua A, 10 - Centro, Recife - PE, 51021-020",Recife,PE,05/07/2013,Física\n'
        '2,"Agência ""Nova""","Rua B\nfundos",Natal,NA,,Digital\n'
        '3,Agência Três,,Ração,null,N/A,NaN\n')


def _write(path, text, encoding):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_utf8_and_latin1_read_the_same(spark, scratch):
    u, l = os.path.join(scratch, "u.csv"), os.path.join(scratch, "l.csv")
    _write(u, HEADER + BODY, "utf-8")
    _write(l, HEADER + BODY, "latin-1")
    enc = detect_encodings(spark, [u, l])
    assert sorted(enc.values()) == ["ISO-8859-1", "UTF-8"]
    a = read_landing_csv(spark, u, SCHEMAS["agencias"]).orderBy("cod_agencia").collect()
    b = read_landing_csv(spark, l, SCHEMAS["agencias"]).orderBy("cod_agencia").collect()
    assert a == b
    assert a[0]["nome"] == "Agência São João" and a[0]["endereco"].startswith("Rua A, 10")
    assert a[1]["nome"] == 'Agência "Nova"' and a[1]["endereco"] == "Rua B\nfundos"
    assert a[1]["uf"] is None and a[1]["data_abertura"] is None
    assert (a[2]["endereco"], a[2]["uf"], a[2]["data_abertura"], a[2]["tipo_agencia"]) == (None, None, None, None)
    assert a[2]["cidade"] == "Ração"


def test_missing_and_corrupt_sources_are_reported_and_skipped(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _write(os.path.join(landing, "agencias.csv"), HEADER + BODY, "latin-1")
    with open(os.path.join(landing, "clientes.xlsx"), "wb") as f:
        f.write(b"this is not a workbook")  # deliberately corrupt, made up for the test
    report, status = extract_sources(spark, landing, os.path.join(scratch, "staged"),
                                     ["agencias.csv", "contas.csv"], ["clientes.xlsx"])
    assert {r["table_name"]: r["num_rows"] for r in report.collect()} == {"agencias": 3}
    assert status["contas"] == "missing" and status["clientes"] == "unreadable"
    assert status["agencias"] == "loaded:ISO-8859-1"


def test_landing_losses_are_reported(spark, scratch):
    landing = os.path.join(scratch, "landing area")
    os.makedirs(os.path.join(landing, "agencias.csv"))
    # Made-up rows: one with a field too many, a code that is no number, and a part with another column order.
    _write(os.path.join(landing, "agencias.csv", "a.csv"),
           HEADER + "1,Um,Rua A,Recife,PE,05/07/2013,Digital\n2,Dois,Rua B,10,Natal,RN,05/07/2013,Digital\n"
                    "x3,Tres,Rua C,Natal,RN,05/07/2013,Digital\n", "utf-8")
    _write(os.path.join(landing, "agencias.csv", "b.csv"),
           "nome,cod_agencia,endereco,cidade,uf,data_abertura,tipo_agencia\nQuatro,4,Rua D,Natal,RN,,Digital\n", "utf-8")
    staged = os.path.join(scratch, "staged")
    _, status = extract_sources(spark, landing, staged, ["agencias.csv"], [])
    assert status == {"agencias": "loaded:UTF-8;rejected_rows=1;unreadable_values=1"}
    rows = load_stage(spark, staged, ["agencias"])["agencias"].collect()
    assert {(r["cod_agencia"], r["nome"]) for r in rows} == {(1, "Um"), (None, "Tres"), (4, "Quatro")}


def test_workbook_damaged_part_way_is_unreadable(spark, scratch):
    path = os.path.join(scratch, "clientes.xlsx")
    write_workbook(path, [("clientes", ["cod_cliente"], [(i,) for i in range(12000)])])
    with zipfile.ZipFile(path) as z:
        parts = {n: z.read(n) for n in z.namelist()}
    with zipfile.ZipFile(path, "w") as z:  # deliberately cut off, made up for the test
        for name, data in parts.items():
            z.writestr(name, data[:len(data) * 3 // 4] if "worksheets/" in name else data)
    _, status = extract_sources(spark, scratch, os.path.join(scratch, "staged"), [], ["clientes.xlsx"])
    assert status == {"clientes": "unreadable"}


def test_birth_dates_in_date_cells(spark, scratch):
    write_styled_dates_workbook(os.path.join(scratch, "clientes.xlsx"), ["cod_cliente", "data_nascimento"],
                                [[1, 29221.0], [2, "1980-01-01"], [3, "1/1/1980"]])
    staged = os.path.join(scratch, "staged")
    extract_sources(spark, scratch, staged, [], ["clientes.xlsx"])
    customers = load_stage(spark, staged, ["clientes"])["clientes"]
    got = {r["cod_cliente"]: r["data_nascimento"] for r in customers.collect()}
    assert got == {1: "01/01/1980", 2: "1980-01-01", 3: "1/1/1980"}
    profile = {r["cod_cliente"]: r["data_nascimento"] for r in customer_profile(customers).collect()}
    assert profile == {1: date(1980, 1, 1), 2: None, 3: date(1980, 1, 1)}


def test_workbook_first_sheet_blanks_and_types(spark, scratch):
    path = os.path.join(scratch, "clientes.xlsx")
    header = ["cod_cliente", "primeiro_nome", "ultimo_nome", "tipo_cliente", "cpf", "email", "endereco",
              "data_inclusao", "data_nascimento"]
    # Made-up customer rows for the test.
    rows = [(5000000001, "Rôca", "Çusoba ", "PF", "416.270.458-29", None, "Rua / SC", "2010-10-04 06:35:45", "5/3/1980"),
            (5000000002, None, "Nába", "PJ", "395.943.726-61", "c@x", None, "", "25/04/1983")]
    write_workbook(path, [("clientes", header, rows), ("outra", ["x"], [("y",)])])
    df = read_workbooks(spark, path, header).orderBy("cod_cliente")
    got = [tuple(r) for r in df.collect()]
    assert got[0] == ("5000000001", "Rôca", "Çusoba ", "PF", "416.270.458-29", None, "Rua / SC",
                      "2010-10-04 06:35:45", "5/3/1980")
    assert got[1][1] is None and got[1][7] == ""
    assert workbook_status(spark, path).first()["header"] == header


def test_workbook_serial_dates_become_iso_text(spark, scratch):
    path = os.path.join(scratch, "d.xlsx")
    write_styled_dates_workbook(path, ["id", "data"], [[1, 45292.0], [2, 45292.5], [3, "texto"]])
    got = {r["id"]: r["data"] for r in read_workbooks(spark, path).collect()}
    assert got == {"1": "2024-01-01", "2": "2024-01-01 12:00:00", "3": "texto"}


def test_publish_replaces_an_existing_table(spark, scratch):
    target = os.path.join(scratch, "t")
    publish(spark, spark.range(5), target)
    publish(spark, spark.range(3), target)
    assert spark.read.parquet(target).count() == 3
    assert not [p for p in os.listdir(scratch) if p.startswith("_retired")] or \
        not os.listdir(os.path.join(scratch, "_retired"))


def test_csv_export_round_trip(spark, sf0001, scratch):
    from caixa.plans import etl
    from caixa.sources.tables import read_tables
    curated = etl.curated_tables(read_tables(spark, sf0001))
    report = {r["table_name"]: r["num_rows"] for r in etl.load_curated_csv(spark, curated, scratch).collect()}
    for name, df in curated.items():
        assert report[name + "_tratado"] == df.count()
    from caixa.sources.csvfiles import read_export
    t = curated["transacoes"]
    back = read_export(spark, os.path.join(scratch, "transacoes_tratado"), t.schema)
    assert back.exceptAll(t).count() == 0 and t.exceptAll(back).count() == 0
    c = curated["clientes"]
    back = read_export(spark, os.path.join(scratch, "clientes_tratado"), c.schema)
    norm = [F.when(F.col(x) == "", None).otherwise(F.col(x)).alias(x) if dict(c.dtypes)[x] == "string" else F.col(x)
            for x in c.columns]
    assert back.select(*norm).exceptAll(c.select(*norm)).count() == 0


def test_exports_are_cut_into_files_of_bounded_length(spark, scratch, monkeypatch):
    monkeypatch.setattr(csvfiles, "FILE_ROWS", 40)
    rows = spark.range(100).coalesce(1)
    csvfiles.write_csv(rows, os.path.join(scratch, "export"))
    assert len([f for f in os.listdir(os.path.join(scratch, "export")) if f.endswith(".csv")]) == 3
    back = csvfiles.read_export(spark, os.path.join(scratch, "export"), rows.schema)
    assert sorted(r["id"] for r in back.collect()) == list(range(100))


def test_stage_round_trip_and_missing_stage(spark, sf0001, scratch):
    import pytest
    from caixa.sources.staging import load_stage, save_stage
    from caixa.sources.tables import read_tables
    tables = read_tables(spark, sf0001, ("agencias", "contas"))
    folder = os.path.join(scratch, "stage")
    save_stage(spark, tables, folder)
    back = load_stage(spark, folder)
    assert sorted(back) == ["agencias", "contas"]
    for name, df in tables.items():
        assert back[name].schema == df.schema
        assert back[name].exceptAll(df).count() == 0 and df.exceptAll(back[name]).count() == 0
    with pytest.raises(FileNotFoundError):
        load_stage(spark, os.path.join(scratch, "nowhere"))
    with pytest.raises(FileNotFoundError):
        load_stage(spark, folder, ["transacoes"])


def test_only_files_with_spanning_fields_are_read_multi_line(spark, scratch):
    from caixa.sources.csvfiles import inspect_files
    a, b = os.path.join(scratch, "a.csv"), os.path.join(scratch, "b.csv")
    _write(a, HEADER + BODY, "utf-8")
    _write(b, HEADER + '1,"Agência ""Um""",x,y,SP,01/01/2000,Física\n', "utf-8")
    info = {os.path.basename(k): v for k, v in inspect_files(spark, [a, b]).items()}
    assert info == {"a.csv": ("UTF-8", True), "b.csv": ("UTF-8", False)}
    rows = read_landing_csv(spark, b, SCHEMAS["agencias"]).collect()
    assert [r["nome"] for r in rows] == ['Agência "Um"']


def test_whole_batch_from_landing_files(spark, sf0001, scratch):
    from caixa.plans import etl
    from caixa.sources.tables import read_tables
    raw = read_tables(spark, sf0001)
    landing = os.path.join(scratch, "landing")
    csvs = []
    for name, df in raw.items():
        if name == "clientes":
            continue
        enc = "ISO-8859-1" if name == "agencias" else "UTF-8"
        (df.coalesce(1).write.option("header", True).option("encoding", enc).option("escape", '"')
         .csv(os.path.join(landing, f"{name}.csv")))
        csvs.append(f"{name}.csv")
    cols = raw["clientes"].columns
    write_workbook(os.path.join(landing, "clientes.xlsx"),
                   [("clientes", cols, [tuple(r) for r in raw["clientes"].collect()])])
    out = os.path.join(scratch, "nightly")
    report = {r["table_name"]: (r["num_rows"], r["num_columns"])
              for r in etl.run_batch(spark, landing, out, csvs, ["clientes.xlsx"]).collect()}
    assert report == {f"{n}_tratado": (df.count(), c) for (n, df), c in zip(
        raw.items(), [10, 11, 2, 7, 6, 13, 9])}
    again = {r["table_name"]: r["num_rows"] for r in etl.run_batch(spark, landing, out, csvs, ["clientes.xlsx"]).collect()}
    assert again == {k: v[0] for k, v in report.items()}


def test_nothing_loadable_gives_an_empty_report(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _write(os.path.join(landing, "vazio.csv"), "", "utf-8")
    report, status = extract_sources(spark, landing, os.path.join(scratch, "staged"),
                                     ["vazio.csv", "ausente.csv"], [])
    assert report.count() == 0
    assert status == {"vazio": "unreadable", "ausente": "missing"}


def test_failed_write_leaves_the_published_table_alone(spark, scratch):
    import pytest
    target = os.path.join(scratch, "t")
    publish(spark, spark.range(4), target)

    def broken(df, path):
        df.limit(1).write.parquet(path)
        raise RuntimeError("stopped while writing")  # a write that dies part way

    with pytest.raises(RuntimeError):
        publish(spark, spark.range(10), target, broken)
    assert sorted(r[0] for r in spark.read.parquet(target).collect()) == [0, 1, 2, 3]


def test_command_line_runs_a_job(spark, sf0001, scratch):
    from caixa.__main__ import main
    out = os.path.join(scratch, "kpis")
    main(["run", "branch_kpis", "--data", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == 120


def test_workbook_shared_strings_and_sparse_cells(spark, scratch):
    from tests.xlsx_writer import write_shared_strings_workbook
    path = os.path.join(scratch, "s.xlsx")
    # Made-up rows; None cells are left out of the sheet entirely.
    write_shared_strings_workbook(path, [["id", "nome", "cidade", "valor"],
                                         [1, "Ação", None, 10.5],
                                         [2, None, "Ração", None],
                                         [3, "Ação", "Niterói", 7]])
    got = {r["id"]: (r["nome"], r["cidade"], r["valor"]) for r in read_workbooks(spark, path).collect()}
    assert got == {"1": ("Ação", None, "10.5"), "2": (None, "Ração", None), "3": ("Ação", "Niterói", "7")}
