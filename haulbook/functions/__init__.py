"""Column expressions used across the operators."""

from haulbook.functions.parse import (
    all_blank,
    blank_to_null,
    is_blank,
    longer_than,
    date_value,
    failed,
    flag_value,
    rounded_decimal,
    within,
)
from haulbook.functions.text import (
    fold_case_trim,
    money,
    money_text,
    month_of,
    ratio,
    round2_half_even,
    trip_key,
)

__all__ = [
    "all_blank",
    "blank_to_null",
    "fold_case_trim",
    "is_blank",
    "longer_than",
    "money",
    "money_text",
    "month_of",
    "date_value",
    "failed",
    "flag_value",
    "rounded_decimal",
    "within",
    "ratio",
    "round2_half_even",
    "trip_key",
]
