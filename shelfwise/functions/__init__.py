"""Column-level helpers shared by the operators."""

from shelfwise.functions.keys import normalize_key, trim_blanks
from shelfwise.functions.numeric import (
    decimal_half_even_ratio,
    half_even,
    money,
    safe_divide,
    strict_min,
    sum_or_zero,
)
from shelfwise.functions.labels import label_name

__all__ = [
    "normalize_key",
    "trim_blanks",
    "decimal_half_even_ratio",
    "half_even",
    "money",
    "safe_divide",
    "strict_min",
    "sum_or_zero",
    "label_name",
]
