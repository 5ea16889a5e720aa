"""Declared schemas of the raw bank tables and a reader for them.

Reading with a declared schema keeps ids as 64-bit integers, money as
doubles and dates as text, whatever the files would infer to.  Columns a job
does not select are pruned by the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "agencias": _schema(
        ("cod_agencia", _L), ("nome", _S), ("endereco", _S), ("cidade", _S),
        ("uf", _S), ("data_abertura", _S), ("tipo_agencia", _S)),
    "clientes": _schema(
        ("cod_cliente", _L), ("primeiro_nome", _S), ("ultimo_nome", _S), ("tipo_cliente", _S),
        ("cpf", _S), ("email", _S), ("endereco", _S), ("data_inclusao", _S),
        ("data_nascimento", _S)),
    "contas": _schema(
        ("num_conta", _L), ("cod_agencia", _L), ("cod_cliente", _L), ("tipo_conta", _S),
        ("saldo_disponivel", _D), ("data_abertura", _S)),
    "contas_encerradas": _schema(("num_conta", _L), ("data_encerramento", _S)),
    "transacoes": _schema(
        ("cod_transacao", _L), ("num_conta", _L), ("data_transacao", _S),
        ("valor_transacao", _D)),
    "propostas_credito": _schema(
        ("cod_proposta", _L), ("cod_cliente", _L), ("cod_colaborador", _L),
        ("data_entrada_proposta", _S), ("taxa_juros_mensal", _D), ("valor_proposta", _D),
        ("quantidade_parcelas", _L), ("status_proposta", _S)),
    "colaboradores": _schema(
        ("cod_colaborador", _L), ("primeiro_nome", _S), ("ultimo_nome", _S), ("email", _S),
        ("cpf", _S), ("data_nascimento", _S), ("endereco", _S), ("cep", _S)),
    "colaborador_agencia": _schema(("cod_colaborador", _L), ("cod_agencia", _L)),
}

BANK_TABLES: tuple[str, ...] = (
    "agencias", "clientes", "colaborador_agencia", "colaboradores", "contas",
    "propostas_credito", "transacoes",
)

# The key column of each table (its first column).
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table: ``<data_dir>/<name>.parquet`` (file or folder), or a
    staged folder ``<data_dir>/<name>`` when only that exists locally."""
    parquet = os.path.join(data_dir, f"{name}.parquet")
    staged = os.path.join(data_dir, name)
    if "://" not in data_dir and not os.path.exists(parquet) and os.path.isdir(staged):
        return staged
    return parquet


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw bank table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names=BANK_TABLES) -> dict[str, DataFrame]:
    """Read several raw bank tables, keyed by table name."""
    return {n: read_table(spark, data_dir, n) for n in names}
