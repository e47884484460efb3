"""Column expressions shared by all operators."""

from tallyloom.functions.numbers import parse_grouped_int
from tallyloom.functions.text import (
    case_fold,
    collapse_space,
    nfc,
    normalize_name,
    strip_space,
)
from tallyloom.functions.keys import all_not_null, any_null, col_of, null_safe_equal

__all__ = [
    "parse_grouped_int",
    "case_fold",
    "collapse_space",
    "nfc",
    "normalize_name",
    "strip_space",
    "all_not_null",
    "any_null",
    "col_of",
    "null_safe_equal",
]
