"""Customer profiles from workbooks whose headers and date cells differ."""

import datetime as dt
import os
import zipfile

import pytest

from caixa.plans.people import customer_profile_from_workbooks
from caixa.sources.workbook import _serial_to_text, read_workbooks
from tests.xlsx_writer import write_styled_dates_workbook, write_workbook

# The customers are made up for the test.
TEXTS = ["cod_cliente", "data_nascimento", "data_inclusao", "primeiro_nome", "ultimo_nome", "tipo_cliente", "endereco"]


def test_cells_and_texts_give_equal_profiles_and_a_missing_column_is_null(spark, scratch):
    rest = ["2020-03-01 10:30:00", "Ana", "Reis", "PF", "Rua A, 1 / SP"]
    write_workbook(os.path.join(scratch, "a.xlsx"), [("s", TEXTS, [[4, "15/6/1980", *rest], [8, "NA", *rest]])])
    write_styled_dates_workbook(os.path.join(scratch, "b.xlsx"), TEXTS, [[1, 29387.0, *rest], [5, "1980-06-15", *rest]])
    write_workbook(os.path.join(scratch, "c.xlsx"), [("s", [*TEXTS[:1:-1], "cod_cliente"], [[*rest[::-1], 3]])])
    got = {r["cod_cliente"]: r for r in customer_profile_from_workbooks(spark, scratch).collect()}
    assert {k: (r["data_nascimento"], r["idade"]) for k, r in got.items()} == {
        4: (dt.date(1980, 6, 15), 44), 1: (dt.date(1980, 6, 15), 44), 8: (None, None), 5: (None, None), 3: (None, None)}
    assert {(r["nome_completo"], r["tipo_cliente"], r["data_inclusao"], r["tempo_como_cliente_meses"], r["cpf"])
            for r in got.values()} == {("Ana Reis", "Pessoa Física", dt.datetime(2020, 3, 1, 10, 30), 59, None)}


def test_a_workbook_without_customer_codes_fails(spark, scratch):
    write_workbook(os.path.join(scratch, "a.xlsx"), [("s", ["codigo", "cpf"], [[1, "x"]])])
    with pytest.raises(Exception, match="no column cod_cliente"):
        customer_profile_from_workbooks(spark, scratch).collect()


@pytest.mark.parametrize("serial, text", [
    ("1", "1900-01-01"), ("59", "1900-02-28"), ("61", "1900-03-01"), ("45292.4375173611", "2024-01-01 10:30:01.500000"),
    ("2958465", "9999-12-31"), ("99999999", "99999999")])
def test_serial_dates(serial, text):
    assert _serial_to_text(serial) == text


def test_dates_from_1904_and_iso_date_cells(spark, scratch):
    path = os.path.join(scratch, "a.xlsx")
    write_styled_dates_workbook(path, ["id", "data"], [[1, 366.0]])
    other = os.path.join(scratch, "b.xlsx")
    with zipfile.ZipFile(path) as old, zipfile.ZipFile(other, "w") as new:
        for name in old.namelist():
            data = old.read(name).decode()
            data = data.replace("<sheets>", '<workbookPr date1904="1"/><sheets>')
            data = data.replace("</sheetData>", '<row><c><v>2</v></c><c t="d"><v>1850-02-03T04:05:06Z</v></c></row></sheetData>')
            new.writestr(name, data)
    got = {r["id"]: r["data"] for r in read_workbooks(spark, other).collect()}
    assert got == {"1": "1905-01-01", "2": "1850-02-03 04:05:06"}
