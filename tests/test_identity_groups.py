"""Customer identity groups against a brute-force union-find."""

import os

import pandas as pd

from caixa.plans.quality import customer_identity_groups
from caixa.sources.tables import SCHEMAS


def union_find_groups(pdf: pd.DataFrame) -> dict[int, tuple[int, int]]:
    parent: dict[int, int] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for c in pdf["cod_cliente"].unique():
        parent[int(c)] = int(c)
    first_by_key: dict[str, int] = {}
    for row in pdf.itertuples(index=False):
        keys = []
        if isinstance(row.cpf, str) and row.cpf != "":
            keys.append("cpf:" + row.cpf)
        if isinstance(row.email, str) and row.email.strip() != "":
            keys.append("email:" + row.email.strip().lower())
        for k in keys:
            if k in first_by_key:
                union(first_by_key[k], int(row.cod_cliente))
            else:
                first_by_key[k] = int(row.cod_cliente)
    roots = {c: find(c) for c in parent}
    sizes: dict[int, int] = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {c: (r, sizes[r]) for c, r in roots.items()}


def _check(spark, df):
    got = {r["cod_cliente"]: (r["grupo"], r["tamanho_grupo"]) for r in customer_identity_groups(df).collect()}
    assert got == union_find_groups(df.toPandas())


def test_chains_cases_and_blanks(spark):
    # Made-up customer records for the test.
    rows = [
        (1, None, None, None, "111", "a@x.com", None, None, None),
        (2, None, None, None, "222", " A@X.com ", None, None, None),   # same e-mail as 1 up to case/blanks
        (3, None, None, None, "222", "c@x.com", None, None, None),     # same cpf as 2 -> chain 1-2-3
        (4, None, None, None, "", "", None, None, None),               # empty values link nothing
        (5, None, None, None, "", "", None, None, None),
        (6, None, None, None, None, None, None, None, None),
        (7, None, None, None, "777", "c@x.com", None, None, None),     # joins the chain by e-mail
        (7, None, None, None, "777", "c@x.com", None, None, None),     # a repeated delivery
        (9, None, None, None, "999", "z@x.com", None, None, None),
        (8, None, None, None, "999", "y@x.com", None, None, None),     # smallest id of {8, 9} is 8
    ]
    df = spark.createDataFrame(rows, SCHEMAS["clientes"])
    got = {r["cod_cliente"]: (r["grupo"], r["tamanho_grupo"]) for r in customer_identity_groups(df).collect()}
    assert got[1] == got[2] == got[3] == got[7] == (1, 4)
    assert got[4] == (4, 1) and got[5] == (5, 1) and got[6] == (6, 1)
    assert got[8] == got[9] == (8, 2)
    _check(spark, df)


def test_long_chain_settles(spark):
    # Made-up records forming one chain of 40 customers through alternating keys.
    rows = []
    for i in range(40):
        cpf = f"cpf{i // 2}" if i % 2 == 0 else f"cpf{(i - 1) // 2}"
        mail = f"m{(i + 1) // 2}@x" if i % 2 == 0 else f"m{(i + 1) // 2}@x"
        rows.append((1000 - i, None, None, None, cpf, mail, None, None, None))
    df = spark.createDataFrame(rows, SCHEMAS["clientes"])
    _check(spark, df)


def test_matches_brute_force_on_tables(spark, sf001):
    df = spark.read.schema(SCHEMAS["clientes"]).parquet(os.path.join(sf001, "clientes.parquet"))
    _check(spark, df)
