"""Column expressions that turn sheet text into typed values.

Every parser is a plain Spark expression, so it runs inside whole-stage
codegen. A parser gives the typed value or NULL; ``failed`` then tells a
non-blank cell that could not be read from a blank one. Callers compute the
values in one projection and the checks in the next, so each cell is parsed
once. Blank means NULL or the empty string; text is never trimmed, so
``' 2024-05-06'`` fails.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted forms of a number: optional minus, digits, optional fraction.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Accepted date forms: year-month-day and month/day/year.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_DATE_FORMAT = "yyyy-M-d"
US_DATE_FORMAT = "M/d/yyyy"
# Flag words, compared case-insensitively.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL or the empty string (never for spaces)."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """The text as typed, with the empty string turned into NULL."""
    return F.nullif(_col(c), F.lit(""))


def all_blank(cols: list[str]) -> Column:
    """True when every listed cell is blank."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_blank(c)
    return cond


def date_value(c: Column | str) -> Column:
    """``yyyy-M-d`` or ``M/d/yyyy`` text naming a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, ISO_DATE_FORMAT)).when(
        c.rlike(US_DATE_PATTERN), F.try_to_date(c, US_DATE_FORMAT)
    )


def rounded_decimal(c: Column | str, scale: int) -> Column:
    """Plain decimal text rounded half up (away from zero) to ``scale``, else NULL.

    Rounding half up depends only on the first dropped digit, so the fraction
    is cut to ``scale + 1`` digits before the exact decimal cast; this keeps
    long fractions such as ``1.0049999999`` from being rounded twice. Text of
    any other form (``$1,200``, ``2h``, ``1.``) gives NULL.
    """
    c = _col(c)
    kept = F.regexp_extract(c, r"^-?[0-9]+(\.[0-9]{0,%d})?" % (scale + 1), 0)
    return F.when(c.rlike(NUMBER_PATTERN), F.round(kept.try_cast(T.DecimalType(38, scale + 1)), scale))


def within(rounded: Column | str, limit: int | Decimal, out_type: T.DataType) -> Column:
    """The rounded value as ``out_type`` when its magnitude is below ``limit``, else NULL."""
    r = _col(rounded)
    # The limit stays a narrow literal: against a decimal(38,0) the comparison
    # would widen both sides to scale 0 and round 99.99 up to 100.
    return F.when(F.abs(r) < F.lit(Decimal(limit)), r.cast(out_type))


def flag_value(c: Column | str) -> Column:
    """A yes/no cell: blank reads as false; unknown words give NULL."""
    c = _col(c)
    word = F.lower(c)
    return (
        F.when(is_blank(c), F.lit(False))
        .when(word.isin(TRUE_WORDS), F.lit(True))
        .when(word.isin(FALSE_WORDS), F.lit(False))
    )


def failed(raw: Column | str, value: Column | str) -> Column:
    """True when a non-blank cell gave no value."""
    return ~is_blank(raw) & _col(value).isNull()


def longer_than(c: Column | str, n: int) -> Column:
    """True when the text has more than ``n`` characters (not bytes)."""
    return F.coalesce(F.length(_col(c)) > F.lit(n), F.lit(False))
