"""Column expressions: every one is a built-in Spark expression, no Python UDF."""

from orderstar.functions.dates import day_diff, month_period, order_year, parse_date_lenient, parse_date_strict
from orderstar.functions.ids import clean_id, id_order, id_text
from orderstar.functions.numbers import (
    decimal_or_zero, delivered_flag, line_revenue, money_text, number_or_zero, status_label,
)
from orderstar.functions.text import full_name, normalize_text, squeeze_alnum, title_case, trim_ws

__all__ = [
    "clean_id", "day_diff", "decimal_or_zero", "delivered_flag", "full_name", "id_order", "id_text",
    "line_revenue", "money_text", "month_period", "normalize_text", "number_or_zero",
    "order_year", "parse_date_lenient", "parse_date_strict", "squeeze_alnum", "status_label", "title_case", "trim_ws",
]
