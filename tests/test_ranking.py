"""Range-partitioned numbering within groups equals a per-group window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from caixa.operators.ranking import row_number_within


def test_matches_window_on_a_skewed_group(spark):
    # Made-up rows: group 1 holds two thirds of them, and one group key is null.
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.col("id") % 7).when(F.col("id") % 11 == 1, None)
        .otherwise(F.lit(1)).alias("g"),
        (F.col("id") * 7919 % 1000).alias("v"), F.col("id"))
    order = [F.col("v").desc(), F.col("id").asc()]
    got = row_number_within(df, ["g"], order, "pos", partitions=6)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("bigint"))
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    slices = got.where("g = 1").groupBy(F.spark_partition_id()).count().count()
    assert slices > 1
