"""Column layout helpers: optional steps, placing and replacing columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame


def if_columns(*required: str) -> Callable[[Callable[[DataFrame], DataFrame]], Callable[[DataFrame], DataFrame]]:
    """Decorate a ``DataFrame -> DataFrame`` step so it is skipped (the input
    returned as is) when any of ``required`` is absent."""
    def wrap(step: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
        def run(df: DataFrame, *args, **kwargs) -> DataFrame:
            if any(c not in df.columns for c in required):
                return df
            return step(df, *args, **kwargs)
        run.__name__ = getattr(step, "__name__", "step")
        run.__doc__ = step.__doc__
        return run
    return wrap


def replace_columns(df: DataFrame, replacements: dict[str, Column]) -> DataFrame:
    """Replace existing columns in place, keeping the column order."""
    return df.select(*[replacements[c].alias(c) if c in replacements else df[c] for c in df.columns])


def insert_column(df: DataFrame, name: str, value: Column, position: int,
                  drop: tuple[str, ...] = ()) -> DataFrame:
    """Drop ``drop`` and insert ``value`` as column ``name`` at ``position``."""
    kept = [c for c in df.columns if c not in drop and c != name]
    cols = [df[c] for c in kept]
    cols.insert(position, value.alias(name))
    return df.select(*cols)
