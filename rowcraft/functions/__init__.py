"""Column expressions built from Spark's built-in functions (no Python UDFs)."""

from rowcraft.functions.scalar import (
    after_last,
    before_first,
    fail_if_longer,
    field_or_last,
    parse_long_date,
    percent,
    recode_yes_no,
    safe_divide,
    statement_time,
    whole_seconds,
)

__all__ = [
    "after_last", "before_first", "fail_if_longer", "field_or_last", "parse_long_date",
    "percent", "recode_yes_no", "safe_divide", "statement_time", "whole_seconds",
]
