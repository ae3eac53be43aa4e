"""Regulator codes: tariffs, provinces and rejection reasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reference SQL of the tariff codes, for checking the mapping.
REGULATOR_TARIFF_CODES_SQL = """
SELECT tariff_id, name, CASE name WHEN '2.0A' THEN '1' WHEN '2.1A' THEN '1T' WHEN '2.0DHA' THEN '2'
  WHEN '2.0DHS' THEN '2S' WHEN '2.1DHA' THEN '2T' WHEN '2.1DHS' THEN '2V' WHEN '3.0A' THEN '3'
  WHEN '3.1A' THEN '4' WHEN '3.1A LB' THEN '4' WHEN '6.1A' THEN '5' WHEN '6.1B' THEN '5T'
  WHEN '6.2' THEN '6' WHEN '6.3' THEN '7' WHEN '6.4' THEN '8' WHEN '6.5' THEN '9' END AS code
FROM tariffs
"""

# The regulator's tariff codes, by exact tariff name (master table v4.1).
TARIFF_CODES = {
    "2.0A": "1",
    "2.1A": "1T",
    "2.0DHA": "2",
    "2.0DHS": "2S",
    "2.1DHA": "2T",
    "2.1DHS": "2V",
    "3.0A": "3",
    "3.1A": "4",
    "3.1A LB": "4",
    "6.1A": "5",
    "6.1B": "5T",
    "6.2": "6",
    "6.3": "7",
    "6.4": "8",
    "6.5": "9",
}


def tariff_code(name) -> Column:
    """Regulator tariff code of an exact tariff name; null for any other name."""
    mapping = F.create_map(*[F.lit(x) for kv in TARIFF_CODES.items() for x in kv])
    return F.element_at(mapping, F.col(name) if isinstance(name, str) else name)


def province_code(code) -> Column:
    """Regulator province code: the two-digit province code followed by '000'."""
    return F.concat(F.col(code) if isinstance(code, str) else code, F.lit("000"))


def reason_code(code) -> Column:
    """Rejection reason code without leading zeros ('03' -> '3')."""
    return F.regexp_replace(F.col(code) if isinstance(code, str) else code, "^0+", "")
