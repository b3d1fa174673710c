"""Column expressions shared by the jobs (all JVM-side, codegen-friendly)."""

from pitforge.functions.numeric import cap, div, half_even, nan_to_null
from pitforge.functions.text import (
    clean_text, parse_accounting_amount, parse_plain_number, parse_roc_date, roc_period_quarter,
    roc_period_year, trim_all,
)

__all__ = [
    "cap", "div", "half_even", "nan_to_null", "clean_text", "parse_accounting_amount",
    "parse_plain_number", "parse_roc_date", "roc_period_quarter", "roc_period_year", "trim_all",
]
