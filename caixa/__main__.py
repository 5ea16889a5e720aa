"""Command line: run a job over a folder of raw tables.

    python -m caixa list
    python -m caixa run branch_kpis --data /data/raw --out /data/reports/branch_kpis
    python -m caixa etl --data /data/raw --out /data/curated [--as-of "2025-01-01 00:00:00"]
    python -m caixa export-csv --data /data/raw --out /data/exports
    python -m caixa batch --landing /data/landing --out /data/nightly \
        --csv agencias.csv contas.csv ... --workbook clientes.xlsx

``run`` writes the job's result as Parquet to ``--out`` (or prints the first
rows when ``--out`` is omitted).  Spark settings come from ``spark-submit``
or the environment as usual.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from caixa.session import build_session

JOB_MODULES = ("curation", "transactions", "branches", "proposals", "people", "quality",
               "sketches", "models", "balances", "credit")


def available_jobs() -> dict:
    """Every ``<name>_job(spark, data_dir)`` function of the plan modules."""
    jobs = {}
    for mod_name in JOB_MODULES:
        mod = importlib.import_module(f"caixa.plans.{mod_name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == mod.__name__:
                jobs[name[: -len("_job")]] = fn
    streams = importlib.import_module("caixa.streaming.jobs")
    for name, fn in inspect.getmembers(streams, inspect.isfunction):
        if name.endswith("_job"):
            jobs[name[: -len("_job")]] = fn
    return dict(sorted(jobs.items()))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="caixa", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--out")
    for cmd in ("etl", "export-csv"):
        p = sub.add_parser(cmd)
        p.add_argument("--data", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--as-of")
    batch = sub.add_parser("batch", help="landing files in; staged, curated and exported tables out")
    batch.add_argument("--landing", required=True)
    batch.add_argument("--out", required=True)
    batch.add_argument("--csv", nargs="+", required=True)
    batch.add_argument("--workbook", nargs="*", default=[])
    batch.add_argument("--as-of")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in available_jobs().items():
            mod = importlib.import_module(fn.__module__)
            target = getattr(mod, name, None) or getattr(mod, name.removeprefix("stream_") + "_stream", None) or fn
            doc = (inspect.getdoc(target) or inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    spark = build_session(app_name=f"caixa-{args.command}")
    from caixa.plans import etl
    if args.command == "run":
        df = available_jobs()[args.job](spark, args.data)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(20, truncate=False)
    elif args.command == "etl":
        etl.full_etl_job(spark, args.data, args.out, args.as_of).show(truncate=False)
    elif args.command == "batch":
        etl.run_batch(spark, args.landing, args.out, args.csv, args.workbook, args.as_of).show(truncate=False)
    else:
        etl.load_curated_csv_job(spark, args.data, args.out, args.as_of).show(truncate=False)


if __name__ == "__main__":
    main()
