"""Salary range text to ``struct<min_amount, max_amount, currency>``.

Rules, on text that is already stripped:

1. Null or empty text gives null.
2. Split on the ASCII hyphen and strip each part; fewer than two parts gives
   null, parts after the second are ignored.
3. Each amount is the first run of ASCII digits and commas in its part, with
   the commas removed.  No run, a run of commas only, or a value beyond the
   bigint range makes the whole struct null.  Minimum may exceed maximum.
4. Currency comes from the first character of the first part.

Decimals, ``K`` suffixes and pay periods are not interpreted, so
``€50.000`` gives 50; ``pay_period`` reads the period separately.

The whole rule is built from native column expressions, so it runs inside
whole-stage codegen with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.text import ustrip

# Currency symbols the parser knows; any other first character means USD.
CURRENCY_SYMBOLS = {"$": "USD", "€": "EUR", "£": "GBP", "₹": "INR"}
DEFAULT_CURRENCY = "USD"


def _amount(part: Column) -> Column:
    run = F.regexp_extract(part, r"[0-9,]+", 0)
    return F.regexp_replace(run, ",", "").try_cast("bigint")


def parse_salary(text: Column) -> Column:
    """Parse a salary column; see the module docstring for the rules."""
    parts = F.split(text, "-")
    first = ustrip(F.get(parts, 0))
    second = ustrip(F.get(parts, 1))
    lo = _amount(first)
    hi = _amount(second)
    symbols = F.create_map(*[F.lit(x) for kv in CURRENCY_SYMBOLS.items() for x in kv])
    currency = F.coalesce(
        F.try_element_at(symbols, F.substring(first, 1, 1)), F.lit(DEFAULT_CURRENCY)
    )
    ok = (
        text.isNotNull() & (text != F.lit(""))
        & (F.size(parts) >= 2) & lo.isNotNull() & hi.isNotNull()
    )
    return F.when(
        ok,
        F.struct(lo.alias("min_amount"), hi.alias("max_amount"), currency.alias("currency")),
    )
