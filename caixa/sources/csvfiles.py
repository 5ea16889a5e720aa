"""CSV landing files: reading with per-file encoding detection, and export.

Landing files are UTF-8, except some older exports in Latin-1.  A file is
read as UTF-8 when every line is valid UTF-8 and wholly as Latin-1 otherwise.
Detection is one distributed scan: the text source keeps raw bytes, so
``is_valid_utf8`` is aggregated per ``_metadata.file_path``; no file content
travels to the driver, only two booleans per file.

The same scan finds files with quoted fields that span lines: such a line
holds an odd number of quote characters (an escaped quote is doubled).  Only
those files are parsed in multi-line mode, which reads a file in one task;
all others are split across tasks like any text file.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caixa.functions.codes import CSV_NULL_TOKENS

LATIN1 = "ISO-8859-1"
#: Takes the first field beyond those of the header.
SURPLUS = "_campo_excedente"
#: Rows of an exported part file.  Text may span lines, so one task reads a whole file back.
FILE_ROWS = 500_000


def inspect_files(spark: SparkSession, paths: list[str]) -> dict[str, tuple[str, bool]]:
    """Map each file below ``paths`` to (encoding, has fields spanning lines)."""
    lines = spark.read.text(paths)
    quotes = F.length("value") - F.length(F.regexp_replace("value", '"', ""))
    per_file = (lines.select(F.col("_metadata.file_path").alias("path"),
                             F.is_valid_utf8("value").alias("ok"),
                             (quotes % 2 == 1).alias("open_quote"))
                .groupBy("path").agg(F.bool_and("ok").alias("utf8"), F.bool_or("open_quote").alias("spans")))
    # File paths come URL-encoded, but readers take them as they are.
    return {unquote(r["path"]): ("UTF-8" if r["utf8"] else LATIN1, bool(r["spans"])) for r in per_file.collect()}


def file_headers(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """The first line of each file."""
    lines = (spark.read.text(paths)
             .select("value", F.col("_metadata.file_path").alias("path"),
                     F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place")))
    return {unquote(r["path"]): r["header"]
            for r in lines.groupBy("path").agg(F.min_by("value", "place").alias("header")).collect()}


def detect_encodings(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """Map each file below ``paths`` to ``UTF-8`` or ``ISO-8859-1``."""
    return {p: enc for p, (enc, _) in inspect_files(spark, paths).items()}


def read_csv_text(spark: SparkSession, paths: list[str], encoding: str,
                  multi_line: bool = True, surplus: bool = False) -> DataFrame:
    """CSV files (header row, ``"`` quoting with doubled quotes) as text columns.

    With ``surplus``, a last column takes the first field beyond the header's.
    """
    reader = (spark.read.option("header", True).option("encoding", encoding)
              .option("quote", '"').option("escape", '"').option("multiLine", multi_line)
              .option("inferSchema", False).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", None).option("emptyValue", ""))
    found = reader.csv(paths)
    if not surplus:
        return found
    return reader.schema(T.StructType([*found.schema.fields, T.StructField(SURPLUS, T.StringType())])).csv(paths)


def null_tokens_to_null(df: DataFrame, tokens=CSV_NULL_TOKENS) -> DataFrame:
    """Turn the missing-value tokens (and empty fields) of text columns into null."""
    toks = list(tokens)
    return df.select(*[
        F.when(F.col(c).isin(toks), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        if isinstance(df.schema[c].dataType, T.StringType) else F.col(c)
        for c in df.columns])


def declared_value(c: str, t: T.DataType | None) -> Column:
    """A text column as type ``t``, null where a value doesn't fit; integers may be written ``12.0``."""
    if t is None or isinstance(t, T.StringType):
        return F.col(c)
    if isinstance(t, (T.LongType, T.IntegerType)):
        number = F.col(c).try_cast("double")
        return F.coalesce(F.col(c).try_cast(t), F.when(number == F.floor(number), number.try_cast(t)))
    return F.col(c).try_cast(t)


def count_losses(df: DataFrame, schema: T.StructType | None, losses: Observation) -> DataFrame:
    """``df``, which also counts for ``losses`` its rows with surplus fields and the values that ``schema`` can't take."""
    kinds = {f.name: f.dataType for f in schema.fields} if schema else {}
    unread = [F.count_if(F.col(c).isNotNull() & declared_value(c, kinds[c]).isNull()) for c in df.columns if c in kinds]
    surplus = F.count_if(F.col(SURPLUS).isNotNull()) if SURPLUS in df.columns else F.lit(0).cast("long")
    return df.observe(losses, F.count(F.lit(1)).alias("rows"), surplus.alias("rejected_rows"),
                      sum(unread, F.lit(0)).alias("unreadable_values"))


def cast_to_schema(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    """Cast text columns to a declared schema with ``try_cast``; keep extra columns.

    Integer columns accept whole-number text written as floats (``12.0``).
    """
    if schema is None:
        return df
    declared = {f.name: f.dataType for f in schema.fields}
    return df.select(*[declared_value(c, declared.get(c)).alias(c) for c in df.columns])


def read_landing_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                     files: dict[str, tuple[str, bool]] | None = None,
                     losses: Observation | None = None) -> DataFrame:
    """Read one CSV table (a file or a folder of part files) from a landing area.

    Each file is decoded with its detected encoding and parsed in multi-line
    mode only if it has fields spanning lines; the missing-value tokens
    become null; columns are cast to ``schema`` when given.  ``files`` is the
    result of :func:`inspect_files` for the table's files.

    Columns go by name, so part files may order them differently.  Rows with
    more fields than the header are rejected, since their values may have
    shifted; ``losses`` counts them, and the values that ``schema`` can't take.
    """
    info = files if files is not None else inspect_files(spark, [path])
    if not info:
        raise FileNotFoundError(path)
    headers = file_headers(spark, list(info)) if len(info) > 1 else {}
    groups: dict[tuple[str, bool, str], list[str]] = {}
    for p, (enc, spans) in info.items():
        groups.setdefault((enc, spans, headers.get(p, "")), []).append(p)
    parts = [read_csv_text(spark, paths, enc, multi_line=spans, surplus=True)
             for (enc, spans, _), paths in sorted(groups.items())]
    df = parts[0]
    for extra in parts[1:]:
        df = df.unionByName(extra, allowMissingColumns=True)
    df = null_tokens_to_null(df)
    if losses is not None:
        df = count_losses(df, schema, losses)
    return cast_to_schema(df.where(F.col(SURPLUS).isNull()).drop(SURPLUS), schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Export as UTF-8 CSV with a header, text kept byte for byte.

    Null is an empty field; empty text is ``""``; embedded quotes are doubled;
    instants carry their offset and doubles print in a form that reads back to
    the same value.  Part files are written in parallel and hold ``FILE_ROWS`` at most.
    """
    (df.write.mode("errorifexists").option("maxRecordsPerFile", FILE_ROWS)
     .option("header", True).option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by :func:`write_csv` back with its schema."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .option("dateFormat", "yyyy-MM-dd")
            .option("enforceSchema", False)
            .csv(path))
