"""The shared work folder comes from the session's checkpoint setting."""

from caixa.session import checkpoint_dir, fresh_work_dir, work_dir


def test_work_folders_live_under_the_checkpoint_dir(spark):
    base = spark.sparkContext.getCheckpointDir()
    assert base and checkpoint_dir(spark) == base
    assert work_dir(spark, "curated").startswith(base.rstrip("/") + "/caixa/")
    a, b = fresh_work_dir(spark, "x"), fresh_work_dir(spark, "x")
    assert a != b and a.startswith(base.rstrip("/"))
