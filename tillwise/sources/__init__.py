"""Readers for the invoice-line feed, raw CSV exports and the world territory table."""

from tillwise.sources.order_lines import (
    LINE_COLUMNS,
    batch_sales,
    dedup_lines,
    lines,
    read_order_lines,
    sales,
    typed_lines,
)

__all__ = [
    "LINE_COLUMNS",
    "batch_sales",
    "dedup_lines",
    "lines",
    "read_order_lines",
    "sales",
    "typed_lines",
]
