"""caixa: retail-bank ETL and analytics on Apache Spark.

The library turns raw bank extracts (branches, customers, accounts,
transactions, credit proposals, employees and the employee-to-branch link)
into curated tables, KPIs, data-quality reports, sketches, models and
streaming aggregates.  Every job is a lazy Spark DataFrame plan built from
``pyspark.sql.functions``; Python runs inside tasks only where Spark has no
built-in operator (workbook decoding).

Sub-packages:

* ``caixa.functions``  -- Column -> Column scalar expressions (parsing,
  labels, state extraction, money arithmetic).
* ``caixa.operators``  -- DataFrame -> DataFrame building blocks (recoding,
  joins, group metrics, deduplication, graph labelling, merges).
* ``caixa.sources``    -- readers and writers (declared schemas, CSV with
  encoding detection, workbooks, atomic table publishing).
* ``caixa.plans``      -- the batch jobs, each a function of DataFrames plus
  a ``*_job(spark, data_dir)`` wrapper that reads the tables.
* ``caixa.streaming``  -- Structured Streaming versions of the running
  aggregates, with checkpointed state and exactly-once sinks.
"""

__version__ = "0.1.0"
