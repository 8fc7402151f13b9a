"""Scalar column expressions.

All of these compile to JVM expressions, so they stay inside whole-stage
codegen and are evaluated column-wise by Tungsten.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, as written in full in the sales export's dates.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

# Whole text: full month name (any case), one space, a one- or two-digit day,
# a comma, one space and a four-digit year.
LONG_DATE_PATTERN = "(?i)^(" + "|".join(MONTH_NAMES) + ") [0-9]{1,2}, [0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """``a / b`` in double precision; NULL when either is NULL or ``b`` is 0."""
    return F.try_divide(_col(a).cast("double"), F.nullif(_col(b).cast("double"), F.lit(0.0)))


def percent(a: str | Column, b: str | Column) -> Column:
    """``a / b * 100``, dividing first; NULL when either is NULL or ``b`` is 0."""
    return safe_divide(a, b) * F.lit(100.0)


def parse_long_date(c: str | Column) -> Column:
    """Parse text like ``March 7, 2015`` into a DATE; anything else gives NULL.

    The shape is checked with a regular expression first, because the date
    parser alone would also accept a three-digit day; the parser then rejects
    impossible calendar days such as February 30.
    """
    text = _col(c)
    return F.when(text.rlike(LONG_DATE_PATTERN), F.try_to_date(text, "MMMM d, yyyy"))


def before_first(c: str | Column, sep: str = ",") -> Column:
    """Text before the first ``sep``; the whole text if there is none."""
    return F.substring_index(_col(c), sep, 1)


def after_last(c: str | Column, sep: str = ",") -> Column:
    """Text after the last ``sep``; the whole text if there is none."""
    return F.substring_index(_col(c), sep, -1)


def field_or_last(c: str | Column, n: int, sep: str = ",") -> Column:
    """The ``n``-th ``sep``-separated field, or the last field if there are fewer."""
    return F.substring_index(F.substring_index(_col(c), sep, n), sep, -1)


def recode_yes_no(c: str | Column) -> Column:
    """``Y``/``y`` to ``Yes`` and ``N``/``n`` to ``No``; everything else unchanged."""
    v = _col(c)
    return (F.when(F.upper(v) == F.lit("Y"), F.lit("Yes"))
            .when(F.upper(v) == F.lit("N"), F.lit("No"))
            .otherwise(v))


def fail_if_longer(c: str | Column, limit: int, what: str) -> Column:
    """Pass ``c`` through, failing the query if a value exceeds ``limit`` characters."""
    v = _col(c)
    return F.when(F.length(v) > limit,
                  F.raise_error(F.concat(F.lit(f"{what} is longer than {limit} characters: "), v))
                  ).otherwise(v)


def whole_seconds(c: str | Column) -> Column:
    """Truncate a timestamp_ntz to whole seconds, keeping the type."""
    return F.date_trunc("second", _col(c)).cast("timestamp_ntz")


def statement_time() -> Column:
    """The current time in whole seconds, without a time zone; one value for the
    whole query, as a statement's clock reading is."""
    return F.date_trunc("second", F.current_timestamp()).cast("timestamp_ntz")
