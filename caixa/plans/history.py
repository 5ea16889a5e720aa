"""Customer records over time: every version, with the dates between which it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.sources.publish import path_exists, publish
from caixa.sources.tables import SCHEMAS

FROM, UNTIL = "valido_de", "valido_ate"


def merge_export(history: DataFrame | None, export: DataFrame, date: dt.date) -> DataFrame:
    """The history after ``export``, the whole customer table as of ``date``.

    A version is a record's columns, compared as exact text with null equal to
    null.  It ends at the first export that no longer has it.  One aggregate over
    the open versions and the export tells which are new, unchanged or gone;
    repeated rows are one version.  An export of the date that was applied last
    takes that one's place.
    """
    columns = export.columns
    new = export.select(*columns, F.lit(None).cast("date").alias(FROM), F.lit(True).alias("atual"))
    closed = None
    if history is not None:
        # Undo what an earlier export of this date has done.
        before = (history.where(F.col(FROM) < F.lit(date))
                  .withColumn(UNTIL, F.when(F.col(UNTIL) < F.lit(date), F.col(UNTIL))))
        closed = before.where(F.col(UNTIL).isNotNull())
        new = new.union(before.where(F.col(UNTIL).isNull()).select(*columns, FROM, F.lit(False)))
    versions = (new.groupBy(*columns).agg(F.min(FROM).alias(FROM), F.bool_or("atual").alias("atual"))
                .select(*columns, F.coalesce(FROM, F.lit(date)).alias(FROM),
                        F.when(~F.col("atual"), F.lit(date)).alias(UNTIL)))
    return versions if closed is None else versions.unionByName(closed)


def apply_customer_export(spark: SparkSession, table: str, export: DataFrame, date: dt.date) -> DataFrame:
    """Merge an export into the history stored at ``table`` and return it.

    Exports must come in order of date; the latest may be applied again.
    """
    history = spark.read.parquet(table) if path_exists(spark, table) else None
    if history is not None:
        latest = history.agg(F.greatest(F.max(FROM), F.max(UNTIL))).first()[0]
        if latest is not None and latest > date:
            raise ValueError(f"the history already has an export of {latest}, later than {date}")
    publish(spark, merge_export(history, export.select(*SCHEMAS["clientes"].names), date), table)
    return spark.read.parquet(table)
