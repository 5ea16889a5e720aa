"""Reference SQL of the jobs, for checking them against another engine.

Each ``<job>.sql`` file beside the plan and streaming modules states, in DuckDB's dialect
over the raw tables registered as views under their own names, what the job
of the same name returns.
"""

from __future__ import annotations

from importlib import resources


PACKAGES = ("caixa.plans", "caixa.streaming")


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None if it has none."""
    return all_reference_sql().get(name)


def all_reference_sql(packages: tuple[str, ...] = PACKAGES) -> dict[str, str]:
    """Every job that has reference SQL, with its text."""
    out = {}
    for pkg in packages:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
