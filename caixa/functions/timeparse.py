"""Date and time parsing that does not depend on the session time zone.

Raw extracts carry dates and times as text.  Three shapes occur:

* ISO-like instants: ``yyyy-MM-dd``, optionally ``T`` or one blank and
  ``HH:mm:ss`` with an optional fraction, optionally ``Z`` or ``+hh:mm``.
* Day-first dates ``d/M/yyyy`` with one- or two-digit day and month.
* Fixed formats such as ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``.

Every parser returns null for text that does not match or names a day or time
that is not on the calendar; nothing raises under ANSI mode.  Each parser
checks the exact shape with one regular expression and then uses Spark's
native (code-generated) cast.  Instants get an explicit zone before the cast,
and month and day labels are derived from epoch seconds, so results are the
same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_LIKE = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2}):(\d{2}(?:\.\d{1,9})?))?"
    r"(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?\z"
)
# \z is the absolute end of the text ($ would also accept a final newline).
DAY_FIRST_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})\z"
ISO_DATE_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"

SECONDS_PER_DAY = 86400
MICROS_PER_DAY = 86_400_000_000

DEFAULT_AS_OF = "2025-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_ZONED = r"(Z|[+-]\d{2}:\d{2})\z"


def _has_zone(col: Column) -> Column:
    """For text already shaped as :data:`ISO_LIKE`: does it end in a zone?

    Two character tests instead of a second regular expression.
    """
    return col.endswith("Z") | (F.substring(col, -6, 1).isin("+", "-") & (F.substring(col, -3, 1) == ":"))


def parse_instant(c: Column | str) -> Column:
    """ISO-like text as an instant (``TIMESTAMP``).

    An offset or ``Z`` is honoured (also directly after a date, meaning
    midnight there) and zoneless text is taken as UTC.  Other text, empty
    text and null give null.  The strict shape is checked with
    one regular expression; the text, with an explicit zone added where it
    has none, is then converted by Spark's native ISO-8601 cast, which
    rejects days and times that are not on the calendar.
    """
    col = _col(c)
    date_then_zone = F.substring(col, 11, 1).isin("Z", "+", "-")
    text = (F.when(date_then_zone, F.concat(F.substring(col, 1, 10), F.lit("T00:00:00"), F.substring(col, 11, 6)))
            .when(_has_zone(col), col)
            .when(F.length(col) == 10, F.concat(col, F.lit("T00:00:00Z")))
            .otherwise(F.concat(col, F.lit("Z"))))
    return F.when(col.rlike(ISO_LIKE), text.try_cast("timestamp"))


def parse_wall_clock(c: Column | str) -> Column:
    """ISO-like text as a wall-clock ``TIMESTAMP_NTZ``; any offset is dropped."""
    col = _col(c)
    local = F.regexp_replace(col, _ZONED, "")
    return F.when(col.rlike(ISO_LIKE), local.try_cast("timestamp_ntz"))


def parse_day_first_date(c: Column | str) -> Column:
    """``d/M/yyyy`` text (one- or two-digit day and month) as a ``DATE``."""
    col = _col(c)
    iso = F.regexp_replace(col, DAY_FIRST_DATE, "$3-$2-$1")
    return F.when(col.rlike(DAY_FIRST_DATE), iso.try_cast("date"))


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a ``DATE``."""
    col = _col(c)
    return F.when(col.rlike(ISO_DATE), col.try_cast("date"))


def parse_date_time(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a wall-clock ``TIMESTAMP_NTZ``."""
    col = _col(c)
    return F.when(col.rlike(ISO_DATE_TIME), col.try_cast("timestamp_ntz"))


def utc_date(instant: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    secs = F.unix_seconds(_col(instant))
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def month_of(date: Column) -> Column:
    """The month ``yyyy-MM`` of a date; years beyond 9999 have five digits."""
    return F.substring_index(F.translate(date.cast("string"), "+", ""), "-", 2)


def utc_month(instant: Column | str) -> Column:
    """The UTC month ``yyyy-MM`` of an instant, null for null."""
    return month_of(utc_date(instant))


def month_label(instant: Column | str) -> Column:
    """``mes_ano``: the UTC month of an instant, or the text ``NaT`` for null.

    Unparseable times thereby share one label and one monthly total.
    """
    return F.coalesce(utc_month(instant), F.lit("NaT"))


def wall_month(ts: Column | str) -> Column:
    """The ``yyyy-MM`` month of a wall-clock ``TIMESTAMP_NTZ``."""
    return F.substring(F.to_date(_col(ts)).cast("string"), 1, 7)


def as_of_literal(as_of: str | _dt.datetime | None = None) -> Column:
    """The instant ages and tenures are measured at, as a ``TIMESTAMP_NTZ`` literal."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def whole_days_between(start: Column | str, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (wall clocks), floored."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), end)
    return F.floor(micros / MICROS_PER_DAY)


def age_years(birth_date: Column | str, as_of: str | _dt.datetime | None = None) -> Column:
    """Whole days from birth to ``as_of`` over 365, floored (``BIGINT``)."""
    end = F.to_date(as_of_literal(as_of))
    return F.floor(F.datediff(end, _col(birth_date)) / 365).cast("bigint")


def tenure_months(since: Column | str, as_of: str | _dt.datetime | None = None) -> Column:
    """Whole days from ``since`` to ``as_of`` over 30, rounded half to even."""
    days = whole_days_between(since, as_of_literal(as_of))
    return F.bround(days / 30, 0).cast("bigint")
