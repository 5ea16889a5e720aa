"""Money arithmetic on transaction amounts and balances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLIP_BOUND = 1_000_000
ZERO_BALANCE_STANDIN = 1e-6
RISK_LEVEL = 1.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip_amount(c: Column | str, low: float = -CLIP_BOUND, high: float = CLIP_BOUND) -> Column:
    """Cap an amount to ``[low, high]``; null stays null.

    ``greatest``/``least`` would turn a null into a bound, hence ``when``.
    """
    col = _col(c)
    return F.when(col > high, F.lit(high).cast("double")).when(
        col < low, F.lit(low).cast("double")).otherwise(col)


def is_clipped(c: Column | str, low: float = -CLIP_BOUND, high: float = CLIP_BOUND) -> Column:
    """True when a non-null amount lies outside ``[low, high]``."""
    col = _col(c)
    return (col > high) | (col < low)


def amount_to_balance(amount: Column | str, balance: Column | str) -> Column:
    """``|amount| / balance`` with a zero balance replaced by ``1e-6``.

    Negative for a negative balance; null when either side is null.
    """
    b = _col(balance)
    return F.abs(_col(amount)) / F.when(b == 0, F.lit(ZERO_BALANCE_STANDIN)).otherwise(b)


def sum_or_zero(c: Column | str) -> Column:
    """Aggregate sum that gives 0 (not null) when every input is null."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))
