"""Landing files of which some are faulty: sound rows are staged, others set aside.

A row is malformed if it has more fields than its file's header, since its values
may have shifted, or if a value doesn't fit its column's declared type.  Such rows
are stored with the file they came in, the reason and their text as delivered.
A workbook that can't be read to its end is reported and not staged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caixa.session import path_join
from caixa.sources.csvfiles import (
    cast_to_schema,
    declared_value,
    file_headers,
    inspect_files,
    null_tokens_to_null,
)
from caixa.sources.landing import DAY_FIRST_COLUMNS
from caixa.sources.publish import publish
from caixa.sources.tables import SCHEMAS
from caixa.sources.workbook import read_workbooks, workbook_status

log = logging.getLogger(__name__)

FILE, TEXT, REASON = "_arquivo", "_linha", "_motivo"
REPORT = "table_name string, status string, num_rows bigint, num_rejected bigint"


def _csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """The text columns of a table's files with ``FILE``, and ``TEXT`` for rows with surplus fields."""
    info = inspect_files(spark, [path])
    headers = file_headers(spark, list(info))
    groups: dict[tuple[str, bool, str], list[str]] = {}
    for file, (encoding, spans) in info.items():
        groups.setdefault((encoding, spans, headers[file]), []).append(file)
    parts = []
    for (encoding, spans, _), files in sorted(groups.items()):
        reader = (spark.read.option("header", True).option("encoding", encoding).option("multiLine", spans)
                  .option("quote", '"').option("escape", '"').option("emptyValue", "").option("columnPruning", False)
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                  .option("columnNameOfCorruptRecord", TEXT))
        names = reader.csv(files[0]).columns
        # The record's own text is given for rows with another number of fields than the header.
        rows = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in [*names, TEXT]])).csv(files)
        commas = F.regexp_count(F.regexp_replace(TEXT, '"[^"]*"', ""), F.lit(","))
        parts.append(rows.select(*names, F.when(commas >= len(names), F.col(TEXT)).alias(TEXT),
                                 F.col("_metadata.file_path").alias(FILE)))
    table = parts[0]
    for more in parts[1:]:
        table = table.unionByName(more, allowMissingColumns=True)
    return table


def _judged(rows: DataFrame, schema: T.StructType | None) -> DataFrame:
    """``rows`` with missing-value tokens as null, every row's ``TEXT``, and a ``REASON`` for malformed ones."""
    own = [c for c in rows.columns if c not in (FILE, TEXT)]
    known = {f.name: f.dataType for f in schema.fields if f.dataType != T.StringType()} if schema else {}
    unfit = [F.when(F.col(c).isNotNull() & declared_value(c, known[c]).isNull(),
                    F.lit(f"{c} is no {known[c].simpleString()}")) for c in own if c in known]
    surplus = F.when(F.col("_delivered")[TEXT].isNotNull(), F.lit("surplus fields"))
    delivered = F.struct(TEXT, F.to_csv(F.struct(*own)).alias("fields"))
    return (null_tokens_to_null(rows.withColumn("_delivered", delivered))
            .withColumn(REASON, F.coalesce(surplus, *unfit, F.lit(None).cast("string")))
            .withColumn(TEXT, F.coalesce(F.col("_delivered")[TEXT], F.col("_delivered.fields"))).drop("_delivered"))


def land_with_quarantine(spark: SparkSession, landing_dir: str, staged_dir: str, quarantine_dir: str,
                         csv_files: list[str], workbooks: list[str], skip_files: bool = False) -> DataFrame:
    """Stage the sound rows of every listed source below ``staged_dir``.

    Malformed rows go to ``<quarantine_dir>/<table>`` as ``(_arquivo, _motivo,
    _linha)``.  With ``skip_files``, a file with any malformed row is skipped and
    reported whole: its other rows are quarantined too, as ``file skipped``.
    Returns a row for each table: ``status`` is ``loaded`` or ``unreadable``, with
    the numbers of rows staged and quarantined, repeated rows included.
    """
    report = []
    for file in [*csv_files, *workbooks]:
        name, path = file.rsplit(".", 1)[0], path_join(landing_dir, file)
        schema = SCHEMAS.get(name)
        if file in workbooks:
            if not workbook_status(spark, path).agg(F.bool_and("ok")).first()[0]:
                log.warning("workbook %s can't be read to its end; not staged", path)
                report.append((name, "unreadable", 0, 0))
                continue
            sheet = read_workbooks(spark, path, schema.names if schema else None, DAY_FIRST_COLUMNS)
            rows = sheet.select("*", F.lit(None).cast("string").alias(TEXT), F.lit(path).alias(FILE))
        else:
            rows = _csv_rows(spark, path)
        rows = _judged(rows, schema)
        if skip_files:
            faulty = rows.where(F.col(REASON).isNotNull()).select(FILE).distinct()  # a row for each file at most
            marked = rows.join(F.broadcast(faulty.withColumn("_faulty", F.lit(True))), FILE, "left")
            rows = marked.withColumn(REASON, F.when(F.col("_faulty"), F.coalesce(REASON, F.lit("file skipped")))).drop("_faulty")
        seen = Observation()
        sound = (rows.observe(seen, F.count_if(F.col(REASON).isNull()).alias("sound"), F.count(REASON).alias("rejected"))
                 .where(F.col(REASON).isNull()).drop(FILE, TEXT, REASON))
        publish(spark, cast_to_schema(sound, schema), path_join(staged_dir, name))
        if rejected := seen.get["rejected"]:
            log.warning("source %s: %s rows quarantined", path, rejected)
            publish(spark, rows.where(F.col(REASON).isNotNull()).select(FILE, REASON, TEXT), path_join(quarantine_dir, name))
        report.append((name, "loaded", seen.get["sound"], rejected))
    return spark.createDataFrame(report, REPORT)
