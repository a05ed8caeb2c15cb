"""Column expressions shared by the operators."""

from tillroll.functions.columns import (
    is_blank,
    line_revenue,
    month_end,
    month_start,
    month_text,
    parse_decimal_text,
    parse_invoice_ts,
    parse_whole_number,
    revenue,
    strip_space,
    whole_days_between,
)
