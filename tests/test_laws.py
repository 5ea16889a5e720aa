"""Laws the quality and maintenance jobs promise."""

import os

from pyspark.sql import functions as F

from caixa.operators.merge import merge_by_key
from caixa.plans import curation, quality
from caixa.sources.tables import read_table, read_tables


def test_every_row_is_accepted_or_quarantined_once(spark, sf001, scratch):
    t = read_tables(spark, sf001)
    entries = quality.validate_raw_tables(spark, t, scratch)
    for name in ("transacoes", "propostas_credito", "contas"):
        accepted = quality.accepted_rows(spark, scratch, name)
        stored = spark.read.parquet(os.path.join(scratch, f"{name}_validado"))
        quarantined = stored.where(F.col("situacao") == "quarentena")
        assert accepted.count() + quarantined.count() == t[name].count()
        assert accepted.columns == t[name].columns
        assert accepted.exceptAll(t[name]).count() == 0
        key = t[name].columns[0]
        bad = entries.where(F.col("table_name") == name).select(F.col("record_id").alias(key)).distinct()
        assert accepted.join(bad, key).count() == 0
        assert quarantined.where(F.size("motivos") == 0).count() == 0


def test_deduplication_is_idempotent(spark, sf001):
    t = read_table(spark, sf001, "transacoes")
    once = quality.deduplicate_transactions(t)
    twice = quality.deduplicate_transactions(once)
    assert once.count() == once.select("cod_transacao").distinct().count() == t.select("cod_transacao").distinct().count()
    # Compared on collected rows: Spark 4.1 fails to plan exceptAll over two
    # stacked dropDuplicates with a column subset.
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    c = read_table(spark, sf001, "clientes")
    assert quality.deduplicate_customers(c).count() == c.select("cod_cliente").distinct().count()


def test_merge_applied_twice_changes_nothing(spark, sf001):
    base = curation.account_cleanup(read_table(spark, sf001, "contas"))
    batch = base.where("num_conta % 10 = 3").withColumn("saldo_disponivel", F.col("saldo_disponivel") + 1)
    once = merge_by_key(base, batch, "num_conta")
    twice = merge_by_key(once, batch, "num_conta")
    assert once.count() == base.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_identity_group_members_share_group_and_size(spark, sf001):
    g = quality.customer_identity_groups(read_table(spark, sf001, "clientes"))
    per_group = g.groupBy("grupo").agg(F.count(F.lit(1)).alias("n"), F.min("cod_cliente").alias("m"),
                                       F.countDistinct("tamanho_grupo").alias("k"), F.max("tamanho_grupo").alias("s"))
    assert per_group.where("n != s or m != grupo or k != 1").count() == 0


def test_command_line_lists_every_job(capsys):
    from caixa.__main__ import available_jobs, main
    jobs = available_jobs()
    assert {"branch_kpis", "transaction_features", "customer_identity_groups", "stream_monthly_totals"} <= set(jobs)
    main(["list"])
    assert "branch_kpis" in capsys.readouterr().out
