"""CSV tables without a declared schema: column types found from all values.

A column is ``bigint`` if every value is an integer that fits 64 bits, else
``double`` if every value is a decimal number, else ``string``.  Missing values
decide nothing, so integers with gaps stay integers; a column without values is
``double``.  Each value only has to pass or fail three tests, so one aggregate
with partial sums finds all types, whatever the order of rows and files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.session import path_join
from caixa.sources.csvfiles import read_landing_csv
from caixa.sources.staging import save_stage

INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def column_types(df: DataFrame) -> dict[str, tuple[str, int]]:
    """Type and number of missing values of each text column."""
    def all_of(test):
        return F.coalesce(F.bool_and(test), F.lit(True))

    facts = []
    for i, c in enumerate(df.columns):
        value = F.col(f"`{c}`")
        facts += [F.count(value).alias(f"n{i}"),
                  all_of(F.when(value.isNotNull(), value.rlike(INTEGER) & value.try_cast("bigint").isNotNull())).alias(f"i{i}"),
                  all_of(value.rlike(DECIMAL)).alias(f"d{i}")]
    row = df.agg(F.count(F.lit(1)).alias("rows"), *facts).first()
    return {c: ("bigint" if row[f"n{i}"] and row[f"i{i}"] else "double" if row[f"d{i}"] else "string",
                row["rows"] - row[f"n{i}"]) for i, c in enumerate(df.columns)}


def load_undeclared_csv(spark: SparkSession, landing_dir: str, staged_dir: str, names: list[str]) -> DataFrame:
    """Stage ``<landing_dir>/<name>.csv`` (files or folders) with the types found.

    Returns ``(table_name, column_name, column_type, num_missing)``, a row for
    each column.  All rows are kept, repeated ones too.
    """
    staged, report = {}, []
    for name in names:
        table = read_landing_csv(spark, path_join(landing_dir, f"{name}.csv"))
        types = column_types(table)
        staged[name] = table.select(*[F.col(f"`{c}`").cast(kind).alias(c) for c, (kind, _) in types.items()])
        report += [(name, c, kind, missing) for c, (kind, missing) in types.items()]
    save_stage(spark, staged, staged_dir)
    return spark.createDataFrame(report, "table_name string, column_name string, column_type string, num_missing bigint")
