"""Column expressions: date parsing, calendar parts, value bands and lookups."""

from tillwise.functions.dates import (
    calendar_days,
    elapsed_days,
    month_key,
    parse_invoice_time,
)
from tillwise.functions.labels import (
    canonical_country,
    high_value_flag,
    positive_score,
    quantity_band,
    region_of,
    revenue_band,
    transaction_type,
)

__all__ = [
    "calendar_days",
    "canonical_country",
    "elapsed_days",
    "high_value_flag",
    "month_key",
    "parse_invoice_time",
    "positive_score",
    "quantity_band",
    "region_of",
    "revenue_band",
    "transaction_type",
]
