"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.schemas import STORED_TS_FORMAT

# Shapes of strict text fields: an optional minus and ASCII digits for whole
# numbers, at most two decimals for money, and the stored date-time format.
# "\z" is the very end; "$" would also match before a last line end.
INTEGER_TEXT = r"^-?[0-9]+\z"
MONEY_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(text: Column | str) -> Column:
    """Whole number text to bigint; null when the text is not a number in range."""
    t = _c(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def strict_money(text: Column | str) -> Column:
    """Money text with at most two decimals to decimal(18,2); null otherwise."""
    t = _c(text)
    return F.when(t.rlike(MONEY_TEXT), t.try_cast("decimal(18,2)"))


def strict_timestamp(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real date and time, else null.

    Zone-free (timestamp_ntz), so the result does not depend on the session
    time zone, and malformed text never fails the job.
    """
    t = _c(text)
    return F.when(t.rlike(DATETIME_TEXT), t.try_cast("timestamp_ntz"))


def stored_text(ts: Column | str) -> Column:
    """Timestamp to the text form stored in the keyed table (null stays null)."""
    return F.date_format(_c(ts), STORED_TS_FORMAT)


def month_of_year(ts: Column | str) -> Column:
    """Month number 1-12, ignoring the year; null for a null timestamp."""
    return F.month(_c(ts))


def city_bucket(city: Column | str, buckets: int) -> Column:
    """Stable hash bucket in [0, buckets) of a city; null cities share one bucket."""
    return F.pmod(F.xxhash64(_c(city)), F.lit(buckets)).cast("int")


def length_prefixed(value: Column | str) -> Column:
    """Injective text encoding of one key part: ``<length>:<text>``, ``-`` for null.

    Plain concatenation would let ``("ab", "c")`` and ``("a", "bc")`` collide,
    and ``concat_ws`` skips nulls; the length prefix rules both out.
    """
    v = _c(value).cast("string")
    return F.when(v.isNull(), F.lit("-")).otherwise(F.concat(F.length(v).cast("string"), F.lit(":"), v))


def null_safe_equal(left: list[Column], right: list[Column]) -> Column:
    """Conjunction of ``<=>`` comparisons (null equals null)."""
    cond = None
    for a, b in zip(left, right):
        term = a.eqNullSafe(b)
        cond = term if cond is None else cond & term
    return cond


def strip_trailing_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(_c(line), "\r\\z", "")


def strip_bom(line: Column | str) -> Column:
    """Remove a leading byte-order mark."""
    return F.regexp_replace(_c(line), "\\A\ufeff", "")


def event_time(ts_ntz: Column | str) -> Column:
    """A zone-free timestamp as the instant with the same UTC wall-clock time.

    Streaming watermarks need zone-aware timestamps; this conversion does
    not depend on the session time zone.
    """
    return F.timestamp_seconds(F.unix_timestamp(_c(ts_ntz)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC (independent of the session zone)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / F.lit(86400)).cast("int"))
