"""Column expressions that read the loosely typed payload values.

Payload leaves are read as text (numbers arrive bare or quoted), so every
measure goes through one of these helpers.  All of them are built-in Spark
expressions: they stay inside whole-stage code generation and never call
Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# An integer as text: digits with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# ISO 8601 date-time: date, then T or one space and a time, optional fraction and zone.
ISO_DATETIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?))?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?$"
)
# RFC 2822 date: optional weekday, day, month abbreviation, four-digit year, optional time and zone.
RFC2822_PATTERN = (
    r"^([A-Za-z]{3},\s*)?([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})"
    r"(\s+[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?(\s+([+-][0-9]{4}|[A-Za-z]{1,5}))?$"
)


# White space as Unicode has it.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def utrim(c) -> Column:
    """Trim white space of any kind at both ends."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE))


def utc_literal(instant: dt.datetime) -> Column:
    """A constant instant; one without a zone is read as UTC, whatever the zone of the machine."""
    return F.lit(instant if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_empty(c) -> Column:
    """NULL or the empty text."""
    c = _col(c).cast("string")
    return c.isNull() | (c == F.lit(""))


def is_decimal(c) -> Column:
    """True when the text (after trimming) is a decimal number; most texts need no trimming."""
    return F.coalesce(_col(c).cast("string").rlike(DECIMAL_PATTERN) | utrim(c).rlike(DECIMAL_PATTERN), F.lit(False))


def is_integer(c) -> Column:
    """True when the text (after trimming) is an integer."""
    return F.coalesce(utrim(c).rlike(INTEGER_PATTERN), F.lit(False))


def _decimal_as(c: Column, kind: str) -> Column:
    """The number in a decimal text; trimming costs more than the rest, so it is left to texts that need it."""
    return F.when(is_decimal(c), F.coalesce(c.cast("string").try_cast(kind), utrim(c).try_cast(kind)))


def lenient_double(c) -> Column:
    """The value as a double when it is a decimal number, else 0.0."""
    return F.coalesce(_decimal_as(_col(c), "double"), F.lit(0.0))


def lenient_long(c) -> Column:
    """The value as an integer (fractions truncated) when it is a number, else 0."""
    return F.coalesce(_decimal_as(_col(c), "decimal(38,6)").try_cast("bigint"), F.lit(0).cast("bigint"))


def strict_number_bad(c) -> Column:
    """True when a strictly numeric value is present, non-empty and not a number."""
    c = _col(c)
    return ~is_empty(c) & ~is_decimal(c)


def strict_integer_bad(c) -> Column:
    """True when a strictly integral Variant value is present, non-empty and neither a number nor an integer as text.

    A fraction of a number is cut off later, but a text with one is junk.
    """
    c = _col(c)
    number = F.schema_of_variant(c).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return ~is_empty(c) & ~number & ~((F.schema_of_variant(c) == "STRING") & is_integer(c))


def first_present(*cols) -> Column:
    """First value that is non-NULL and non-empty, else NULL."""
    return F.coalesce(*[F.when(~is_empty(c), _col(c)) for c in cols])


def first_nonzero_long(*cols) -> Column:
    """First value that is non-NULL, non-empty and not zero, read as an integer; else 0."""
    picks = []
    for c in cols:
        v = lenient_long(c)
        picks.append(F.when(~is_empty(c) & (v != 0), v))
    return F.coalesce(*picks, F.lit(0).cast("bigint"))


def written_date(c) -> Column:
    """Calendar date as written in a text, ignoring any zone offset.

    After trimming: empty gives NULL; eight digits are yyyyMMdd; an RFC 2822
    date gives its day; otherwise the first ten characters must be a valid
    yyyy-MM-dd (which covers ISO 8601 date-times with any offset, so
    ``2024-01-31T23:30:00-03:00`` stays in January).
    """
    t = utrim(c)
    rfc = F.regexp_extract(t, RFC2822_PATTERN, 0)
    rfc_date = F.try_to_date(
        F.concat_ws(" ", F.regexp_extract(t, RFC2822_PATTERN, 2), F.initcap(F.regexp_extract(t, RFC2822_PATTERN, 3)),
                    F.regexp_extract(t, RFC2822_PATTERN, 4)),
        "d MMM yyyy",
    )
    day, head, iso = F.substring(_col(c).cast("string"), 1, 10), F.substring(t, 1, 10), r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
    return (
        F.when(day.rlike(iso), F.try_to_date(day, "yyyy-MM-dd"))  # nearly all texts, so it is tried first
        .when(t == "", F.lit(None).cast("date"))
        .when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))
        .when(rfc != "", rfc_date)
        .when(head.rlike(iso), F.try_to_date(head, "yyyy-MM-dd"))
    )


def written_date_readable(c) -> Column:
    """True when ``written_date`` reads the text; '' reads as NULL and counts as readable, white space alone doesn't."""
    return is_empty(c) | written_date(c).isNotNull()


def utc_instant(c) -> Column:
    """UTC instant of an ISO 8601 text; NULL for anything else.

    A zone of Z, +0000 or +hh:mm is honoured; a text without zone is taken as
    UTC and a bare date as midnight UTC.  Epoch seconds and other texts give
    NULL.  The result does not depend on the session time zone.
    """
    t = utrim(c)
    date = F.regexp_extract(t, ISO_DATETIME_PATTERN, 1)
    time = F.regexp_extract(t, ISO_DATETIME_PATTERN, 3)
    zone = F.regexp_extract(t, ISO_DATETIME_PATTERN, 6)
    text = F.concat(
        date, F.lit("T"), F.when(time == "", F.lit("00:00:00")).when(F.length(time) == 5, F.concat(time, F.lit(":00"))).otherwise(time),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(t.rlike(ISO_DATETIME_PATTERN), F.try_to_timestamp(text))


def period_month(c) -> Column:
    """First day of the month of a yyyyMM period text; NULL when not a period."""
    t = _col(c)
    return F.when(t.rlike(r"^[0-9]{6,}$"), F.try_to_date(F.substring(t, 1, 6), "yyyyMM"))
