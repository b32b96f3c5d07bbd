"""Value bands, region and territory lookups, and line flags as Column expressions.

Lookups are literal expressions (``when`` chains and ``create_map``), so they
are evaluated inside whole-stage codegen with no join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Region of a country name as the shop records it; anything else is OTHER_REGION.
REGIONS = {
    "UK and Ireland": ["United Kingdom", "EIRE"],
    "Europe": [
        "Germany", "France", "Spain", "Netherlands", "Belgium", "Switzerland",
        "Portugal", "Norway", "Italy", "Finland", "Sweden", "Austria", "Denmark",
        "Poland", "Greece", "Czech Republic",
    ],
    "North America": ["USA", "Canada"],
}
OTHER_REGION = "Other markets"

# Shop country names that the world map spells differently; other names map to themselves.
TERRITORY_ALIASES = {
    "EIRE": "Ireland",
    "Channel Islands": "United Kingdom",
    "USA": "United States of America",
    "Czech Republic": "Czechia",
    "RSA": "South Africa",
    "European Community": "France",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def region_of(country: str | Column) -> Column:
    """Sales region of a country name; unknown and null names are other markets."""
    lookup = {name: region for region, names in REGIONS.items() for name in names}
    return F.coalesce(F.try_element_at(_literal_map(lookup), _col(country)), F.lit(OTHER_REGION))


def canonical_country(country: str | Column) -> Column:
    """Territory name of a shop country name; names without an alias pass through."""
    c = _col(country)
    return F.coalesce(F.try_element_at(_literal_map(TERRITORY_ALIASES), c), c)


def revenue_band(revenue: str | Column) -> Column:
    """< 0 return, [0, 50) small, [50, 150) medium, >= 150 large; null stays null."""
    r = _col(revenue)
    return (F.when(r < 0, "return").when(r < 50, "small")
            .when(r < 150, "medium").when(r >= 150, "large"))


def quantity_band(quantity: str | Column) -> Column:
    """< 0 return, 0-5 low, 6-20 normal, >= 21 high; null stays null."""
    q = _col(quantity)
    return (F.when(q < 0, "return").when(q <= 5, "low")
            .when(q <= 20, "normal").when(q >= 21, "high"))


def transaction_type(quantity: str | Column) -> Column:
    """'Return' for a negative or missing quantity, else 'Sale'."""
    q = _col(quantity)
    return F.when(q.isNull() | (q < 0), "Return").otherwise("Sale")


def high_value_flag(revenue: str | Column, threshold: float = 150.0) -> Column:
    """'Yes' when revenue reaches the threshold, 'No' otherwise or when missing."""
    return F.when(F.coalesce(_col(revenue) >= threshold, F.lit(False)), "Yes").otherwise("No")


def positive_score(*cols: str | Column) -> Column:
    """How many of the given values are positive (nulls count as not positive)."""
    terms = [F.coalesce((_col(c) > 0).cast("int"), F.lit(0)) for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total
