"""Column expressions: revenue, calendar keys and tolerant text parsers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and apply no session time zone: invoice times are zone-less
(``timestamp_ntz``) and stay so.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header names of the invoice-line exports, in their usual column order.
EXPORT_HEADERS = [
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
]

# Timestamp layouts accepted in text exports: ISO ``yyyy-MM-dd HH:mm:ss`` and
# US ``M/d/yyyy H:mm`` with optional seconds.
_ISO_TS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_US_TS = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"
_WHOLE = r"^[+-]?[0-9]+(\.0)?$"
_DECIMAL3 = r"^[+-]?([0-9]+(\.[0-9]{0,3})?|\.[0-9]{1,3})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def revenue(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Line revenue, quantity times unit price, kept exact as a decimal."""
    return _col(quantity) * _col(price)


def line_revenue(df) -> Column:
    """Revenue of each line of ``df``: its supplied ``revenue`` column when
    it has one, else quantity times price."""
    return F.col("revenue") if "revenue" in df.columns else revenue()


def month_text(ts: str | Column) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM`` text, read from the
    zone-less fields (no session time zone is applied)."""
    c = _col(ts)
    return F.when(c.isNotNull(), F.format_string("%04d-%02d", F.year(c), F.month(c)))


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_end(ts: str | Column) -> Column:
    """Last day of the timestamp's calendar month, as a date."""
    return F.last_day(F.to_date(_col(ts)))


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line ends)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_blank(c: str | Column) -> Column:
    """True when the text is null or only white space."""
    return _col(c).isNull() | (strip_space(c) == "")


def parse_whole_number(c: str | Column) -> Column:
    """Integer text, optionally written with a trailing ``.0``; else null."""
    s = strip_space(c)
    return F.when(s.rlike(_WHOLE), F.regexp_replace(s, r"\.0$", "").try_cast("bigint"))


def parse_decimal_text(c: str | Column, precision: int = 12, scale: int = 3) -> Column:
    """Decimal text with at most ``scale`` decimals; else null."""
    s = strip_space(c)
    pattern = _DECIMAL3 if scale == 3 else rf"^[+-]?([0-9]+(\.[0-9]{{0,{scale}}})?|\.[0-9]{{1,{scale}}})$"
    return F.when(s.rlike(pattern), s.try_cast(f"decimal({precision},{scale})"))


def parse_invoice_ts(c: str | Column) -> Column:
    """Zone-less invoice time from ISO or US text; impossible dates give null."""
    s = strip_space(c)

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(s, pattern, idx).try_cast("int")

    iso = F.try_make_timestamp_ntz(
        part(_ISO_TS, 1), part(_ISO_TS, 2), part(_ISO_TS, 3),
        part(_ISO_TS, 4), part(_ISO_TS, 5), part(_ISO_TS, 6),
    )
    us_seconds = F.coalesce(part(_US_TS, 7), F.lit(0))
    us = F.try_make_timestamp_ntz(
        part(_US_TS, 3), part(_US_TS, 1), part(_US_TS, 2),
        part(_US_TS, 4), part(_US_TS, 5), us_seconds,
    )
    return F.when(s.rlike(_ISO_TS), iso).when(s.rlike(_US_TS), us)


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` (elapsed time over 24 hours,
    rounded down for non-negative spans), from the zone-less difference."""
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("int")
