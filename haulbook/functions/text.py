"""Column expressions for keys, labels, buckets and rounding."""

from __future__ import annotations

import sys
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that links a fuel or expense row to its load: "<yyyy-MM-dd> to <dropoff>".
TRIP_KEY_DATE_FORMAT = "yyyy-MM-dd"
TRIP_KEY_SEPARATOR = " to "
# Stand-in for a missing dropoff inside a trip key.
MISSING_DROPOFF = "None"


def trip_key(load_date: Column | str, dropoff: Column | str) -> Column:
    """Trip key of a load: its date, ``' to '`` and the dropoff exactly as typed."""
    d = F.col(load_date) if isinstance(load_date, str) else load_date
    p = F.col(dropoff) if isinstance(dropoff, str) else dropoff
    return F.concat(
        F.date_format(d, TRIP_KEY_DATE_FORMAT),
        F.lit(TRIP_KEY_SEPARATOR),
        F.coalesce(p, F.lit(MISSING_DROPOFF)),
    )


def month_of(d: Column | str) -> Column:
    """Calendar month bucket ``yyyy-MM`` of a date."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "yyyy-MM")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double quotient; NULL when the denominator is zero or NULL."""
    return F.try_divide(numerator.cast(T.DoubleType()), denominator.cast(T.DoubleType()))


def round2_half_even(x: Column) -> Column:
    """Round a double to two places, halves to even (0.125 -> 0.12)."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def money(x: Column) -> Column:
    """A sum of money as ``decimal(38,2)``."""
    return x.cast(T.DecimalType(38, 2))


def money_text(x: Column) -> Column:
    """Money as plain text with two decimals and no thousands separator."""
    return x.cast(T.DecimalType(38, 2)).cast(T.StringType())


@cache
def _case_folding() -> tuple[dict[str, str], dict[str, str]]:
    """Unicode's full case folding, from Python's own: letters that fold to one letter, and to several."""
    folds = {c: c.casefold() for c in map(chr, range(sys.maxunicode + 1)) if c.casefold() != c}
    return {c: f for c, f in folds.items() if len(f) == 1}, {c: f for c, f in folds.items() if len(f) > 1}


def fold_case(c: Column | str) -> Column:
    """Text without case, by full Unicode folding: ``Maß`` equals ``MASS``, and both forms of a Greek sigma are one."""
    c = F.col(c) if isinstance(c, str) else c
    single, longer = _case_folding()
    folded = F.translate(c, "".join(single), "".join(single.values()))
    spelled_out = reduce(lambda text, fold: F.replace(text, F.lit(fold[0]), F.lit(fold[1])), longer.items(), folded)
    return F.when(c.rlike(f"[{''.join(longer)}]"), spelled_out).otherwise(folded)


def fold_case_trim(c: Column | str) -> Column:
    """Text without white space at both ends and without case."""
    c = F.col(c) if isinstance(c, str) else c
    return fold_case(F.regexp_replace(c, r"(?U)^\s+|\s+\z", ""))
