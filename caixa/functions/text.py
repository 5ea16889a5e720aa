"""Text expressions: dictionary recoding, full names and state extraction."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from caixa.functions.codes import STATE_NAMES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(c: Column | str, mapping: Mapping[str, str | None] | Callable[[], Mapping]) -> Column:
    """Replace values through ``mapping``, exactly and case-sensitively.

    A value equal to a key becomes the mapped value.  Values that are not keys,
    keys mapped to ``None`` and nulls keep their original value.  An empty
    mapping returns the column unchanged.  ``mapping`` may also be a
    zero-argument callable returning the mapping; it is called once, on the
    driver, while the plan is built.
    """
    if callable(mapping) and not isinstance(mapping, Mapping):
        mapping = mapping()
    if not isinstance(mapping, Mapping):
        raise TypeError(f"mapping must be a Mapping, got {type(mapping).__name__}")
    pairs = {k: v for k, v in mapping.items() if k is not None and v is not None}
    col = _col(c)
    if not pairs:
        return col
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs.items()))
    return F.coalesce(F.try_element_at(lookup, col), col)


def state_name(c: Column | str) -> Column:
    """Expand the 27 two-letter state codes to full names; keep anything else."""
    return recode(c, STATE_NAMES)


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last`` without trimming; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


# Patterns that locate a state code in a free-text address, tried in order;
# the first that matches anywhere wins.  (?U) makes \b, \s and \d Unicode-aware
# (so "SEÇÃO" is one word) and (?d) makes $ honour only "\n" line ends.
STATE_PATTERNS: tuple[str, ...] = (
    r"(?Ud)/\s*([A-Z]{2})\b",                 # "... / RS"
    r"(?Ud)\b([A-Z]{2})\s*\d{5}-?\d{3}$",     # "... RS 90000-000" or "RS90000000"
    r"(?Ud)\b([A-Z]{2})\s*$",                 # "... - RS"
)


def extract_state(address: Column | str) -> Column:
    """The state code found in an address by :data:`STATE_PATTERNS`, or null.

    The code is not validated against the state list: ``"/ ZZ"`` gives ``ZZ``.
    """
    col = _col(address)
    found = [F.nullif(F.regexp_extract(col, p, 1), F.lit("")) for p in STATE_PATTERNS]
    return F.coalesce(*found)


def normalized_email(c: Column | str) -> Column:
    """E-mail compared up to case and surrounding blanks; empty becomes null."""
    e = F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
    return F.nullif(e, F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """Null for null, empty or whitespace-only text; the text otherwise."""
    col = _col(c)
    return F.when(col.rlike(r"^\s*$"), F.lit(None).cast("string")).otherwise(col)
