"""Date and time expressions.

Invoice times arrive as text in three layouts. Parsing goes through
``try_make_timestamp_ntz`` on fixed-width digit fields so the result never
depends on the session time zone and impossible dates (31 February, hour 24)
become null instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss and yyyy-MM-ddTHH:mm:ss share field positions.
ISO_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
# dd/MM/yyyy HH:mm
DAY_FIRST_LAYOUT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).try_cast("int")


def parse_invoice_time(c: str | Column) -> Column:
    """Invoice time text to ``timestamp_ntz``; other text or impossible dates give null."""
    c = _col(c)
    iso = F.try_make_timestamp_ntz(
        _digits(c, 1, 4), _digits(c, 6, 2), _digits(c, 9, 2),
        _digits(c, 12, 2), _digits(c, 15, 2), _digits(c, 18, 2),
    )
    day_first = F.try_make_timestamp_ntz(
        _digits(c, 7, 4), _digits(c, 4, 2), _digits(c, 1, 2),
        _digits(c, 12, 2), _digits(c, 15, 2), F.lit(0),
    )
    return F.when(c.rlike(ISO_LAYOUT), iso).when(c.rlike(DAY_FIRST_LAYOUT), day_first)


def month_key(c: str | Column) -> Column:
    """``yyyy-MM`` text of a timestamp; null stays null."""
    return F.date_format(_col(c), "yyyy-MM")


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (truncated)."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Midnights crossed from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))
