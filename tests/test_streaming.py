"""Streaming jobs: restarted runs over split deliveries equal the batch results."""

import os

import pyarrow.parquet as pq

from caixa.plans import proposals, quality, transactions
from caixa.plans.curation import monthly_totals, parsed_transactions
from caixa.sources.tables import read_table
from caixa.streaming import jobs
from tests.compare import rows_of, same_rows


def _deliveries(src_file: str, folder: str, parts: int) -> list[str]:
    """Split a table into ``parts`` delivery files, in row order."""
    table = pq.read_table(src_file)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = os.path.join(folder, f"entrega_{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), p)
        paths.append(p)
    return paths


def _same(got, want):
    cols = want.columns
    msg = same_rows(rows_of(got.select(*cols).toPandas(), cols), rows_of(want.toPandas(), cols))
    assert msg is None, msg


def _two_phase(tmp, src_file, run):
    """Deliver half the files, drain; deliver the rest, drain with the same state."""
    staged = os.path.join(tmp, "staged")
    landing = os.path.join(tmp, "landing")
    os.makedirs(landing)
    paths = _deliveries(src_file, staged, 6)
    for p in paths[:3]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    run(landing)
    for p in paths[3:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    return run(landing)


def test_monthly_totals_survive_restart(spark, sf001, scratch):
    out = os.path.join(scratch, "out")
    got = _two_phase(scratch, os.path.join(sf001, "transacoes.parquet"),
                     lambda src: jobs.run_monthly_totals(spark, src, out, max_files_per_trigger=2))
    want = transactions.monthly_transaction_totals(read_table(spark, sf001, "transacoes"))
    _same(got, want)


def test_account_activity_survives_restart(spark, sf001, scratch):
    out = os.path.join(scratch, "out")
    got = _two_phase(scratch, os.path.join(sf001, "transacoes.parquet"),
                     lambda src: jobs.run_account_activity(spark, src, out, max_files_per_trigger=2))
    t = read_table(spark, sf001, "transacoes")
    from pyspark.sql import functions as F
    from caixa.functions import sum_or_zero
    want = (parsed_transactions(t).where(F.col("num_conta").isNotNull()).groupBy("num_conta")
            .agg(F.count(F.lit(1)).alias("freq_transacoes"), sum_or_zero("valor_bruto").alias("valor_total"),
                 F.max("data_transacao").alias("ultima_transacao")))
    _same(got, want)


def test_branch_volume_and_alerts(spark, sf001, scratch):
    contas = read_table(spark, sf001, "contas")
    t = read_table(spark, sf001, "transacoes")
    got = _two_phase(os.path.join(scratch, "a"), os.path.join(sf001, "transacoes.parquet"),
                     lambda src: jobs.run_branch_volume(spark, src, contas, os.path.join(scratch, "bv")))
    from pyspark.sql import functions as F
    from caixa.functions import sum_or_zero
    want = (t.join(contas.where(F.col("cod_agencia").isNotNull()).select("num_conta", "cod_agencia"), "num_conta")
            .groupBy("cod_agencia").agg(F.count(F.lit(1)).alias("num_transacoes"),
                                        sum_or_zero("valor_transacao").alias("volume_transacoes")))
    _same(got, want)
    alerts = _two_phase(os.path.join(scratch, "b"), os.path.join(sf001, "transacoes.parquet"),
                        lambda src: jobs.run_liquidity_alerts(spark, src, contas, os.path.join(scratch, "al")))
    _same(alerts, transactions.liquidity_risk_transactions(t, contas))


def test_dedup_remembers_ids_across_restart(spark, sf001, scratch):
    got = _two_phase(scratch, os.path.join(sf001, "transacoes.parquet"),
                     lambda src: jobs.run_dedup(spark, src, os.path.join(scratch, "dd")))
    _same(got, quality.deduplicate_transactions(read_table(spark, sf001, "transacoes")))


def test_employee_approval_stream(spark, sf001, scratch):
    got = _two_phase(scratch, os.path.join(sf001, "propostas_credito.parquet"),
                     lambda src: jobs.run_employee_approval(spark, src, os.path.join(scratch, "ea")))
    _same(got, proposals.employee_approval_rates(read_table(spark, sf001, "propostas_credito")))


def test_replayed_batch_is_not_written_twice(spark, sf001, scratch):
    out = os.path.join(scratch, "out")
    src = os.path.join(scratch, "landing")
    _deliveries(os.path.join(sf001, "transacoes.parquet"), src, 3)
    first = spark.createDataFrame(jobs.run_monthly_totals(spark, src, out).toPandas())
    again = jobs.run_monthly_totals(spark, src, out)
    _same(again, first)
    want = monthly_totals(parsed_transactions(read_table(spark, sf001, "transacoes")))
    _same(first.withColumnRenamed("valor_transacao", "valor_transacao_evolucao"), want)


def test_compacted_changelog_reads_the_same(spark, sf001, scratch):
    from caixa.streaming.sinks import compact_changelog, current_state
    out = os.path.join(scratch, "out")
    landing = os.path.join(scratch, "landing")
    paths = _deliveries(os.path.join(sf001, "transacoes.parquet"), os.path.join(scratch, "staged"), 4)
    os.makedirs(landing)
    for p in paths[:2]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    jobs.run_account_activity(spark, landing, out, max_files_per_trigger=1)
    before = current_state(spark, out, ["num_conta"])
    compact_changelog(spark, out, ["num_conta"])
    _same(current_state(spark, out, ["num_conta"]), before)
    for p in paths[2:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    got = jobs.run_account_activity(spark, landing, out, max_files_per_trigger=1)
    t = read_table(spark, sf001, "transacoes")
    from pyspark.sql import functions as F
    from caixa.functions import sum_or_zero
    want = (parsed_transactions(t).where(F.col("num_conta").isNotNull()).groupBy("num_conta")
            .agg(F.count(F.lit(1)).alias("freq_transacoes"), sum_or_zero("valor_bruto").alias("valor_total"),
                 F.max("data_transacao").alias("ultima_transacao")))
    _same(got, want)


def test_daily_volume_finalises_days_and_drops_late_rows(spark, scratch):
    import datetime as dt

    import pandas as pd
    import pyarrow as pa

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up transactions: four per day over five days, delivered one file per
    # day in time order; the last file also carries a row for day one.
    start = dt.datetime(2024, 3, 1)
    expected = {}
    ident = 0
    for day in range(5):
        rows = []
        for h in (1, 7, 13, 19):
            ident += 1
            ts = start + dt.timedelta(days=day, hours=h)
            rows.append((ident, 1, ts.strftime("%Y-%m-%d %H:%M:%S"), float(ident)))
            expected[(start + dt.timedelta(days=day)).date()] = expected.get(
                (start + dt.timedelta(days=day)).date(), 0.0) + float(ident)
        if day == 0:
            rows.append((998, 1, "9999-01-01 00:00:00", 5.0))  # a wrong date must not finish any other day
        if day == 4:
            rows.append((999, 1, "2024-03-01 12:00:00", 1000.0))
        pdf = pd.DataFrame(rows, columns=["cod_transacao", "num_conta", "data_transacao", "valor_transacao"])
        pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), os.path.join(landing, f"d{day}.parquet"))
    got = jobs.run_daily_volume(spark, landing, os.path.join(scratch, "out"), lateness="1 hour",
                                max_files_per_trigger=1).toPandas()
    got = {r.dia: (r.num_transacoes, r.volume_transacoes) for r in got.itertuples()}
    assert set(got) <= set(expected) and len(got) >= 3
    for day, (n, v) in got.items():
        assert n == 4 and v == expected[day]
    aside = spark.read.parquet(os.path.join(scratch, "out", "misdated", "data")).collect()
    assert [r["cod_transacao"] for r in aside] == [998]
