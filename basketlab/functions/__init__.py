"""Column expressions used across the operators."""

from basketlab.functions.dates import (
    is_valid_day_text,
    is_valid_time_text,
    load_day,
    month_number,
    parse_day_id,
    parse_invoice_day,
    weekday_name,
)
from basketlab.functions.stores import short_store_id
from basketlab.functions.text import items_to_text, split_items, tie_key

__all__ = [
    "is_valid_day_text",
    "is_valid_time_text",
    "items_to_text",
    "load_day",
    "month_number",
    "parse_day_id",
    "parse_invoice_day",
    "short_store_id",
    "split_items",
    "tie_key",
    "weekday_name",
]
