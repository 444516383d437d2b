"""Column expressions: surrogate keys, calendar arithmetic and exact money.

Every function returns a ``Column`` built from Spark built-ins, so they stay
inside whole-stage code generation and are constant-folded where possible.
"""

from starhouse.functions.keys import surrogate_key, key_text, timestamp_key_text, date_key_text
from starhouse.functions.dates import (
    date_key, event_date, month_start, date_parts, date_names, days_between,
    previous_day, ts_lit, date_lit, hours_between, whole_days_between,
)
from starhouse.functions.values import (
    full_name, safe_ratio, exact_decimal, convert_amount, default_if_null, typed,
    audit_columns, MONEY,
)

__all__ = [
    "surrogate_key", "key_text", "timestamp_key_text", "date_key_text",
    "date_key", "event_date", "month_start", "date_parts", "date_names", "days_between",
    "previous_day", "ts_lit", "date_lit", "hours_between", "whole_days_between",
    "full_name", "safe_ratio", "exact_decimal", "convert_amount", "default_if_null", "typed",
    "audit_columns", "MONEY",
]
