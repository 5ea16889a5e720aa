"""Batch jobs over the bank tables (each with a ``*_job(spark, data_dir)``)."""
