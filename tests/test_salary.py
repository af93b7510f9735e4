"""Salary text rules, on the worked cases and on odd inputs."""

import random

import pytest
from pyspark.sql import functions as F

from jobtide.functions.salary import parse_salary

CASES = [
    ("$80,000 - $120,000", (80000, 120000, "USD")),
    ("Not a salary", None),
    ("", None),
    (None, None),
    ("$126,000.00/yr - $180,000.00/yr", (126000, 180000, "USD")),
    ("₹5,00,000 - ₹8,00,000", (500000, 800000, "INR")),
    ("€50.000 - €70.000", (50, 70, "EUR")),
    ("£30,000 - £40,000", (30000, 40000, "GBP")),
    ("$80K - $120K", (80, 120, "USD")),
    ("CA$90,000 - CA$110,000", (90000, 110000, "USD")),
    ("$5 - $3 - $9", (5, 3, "USD")),
    ("$1 – $2", None),
    ("-5 - 10", None),
    ("a, b - 5", None),
    (",, - $5,000", None),
    ("$99999999999999999999 - $1", None),
    ("$١٢٣ - $5", None),
    (" $10 - $20　", (10, 20, "USD")),
    ("$10", None),
    ("$10 -", None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_rules(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_salary(F.col("t")).alias("s")).first()["s"]
    assert (None if got is None else tuple(got)) == expected


def test_stays_native(spark):
    df = spark.createDataFrame([("$1 - $2",)], "t string").select(parse_salary(F.col("t")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_ranges_written_from_known_amounts(spark):
    """Texts are composed from amounts and symbols, so the parsed range is known."""
    rng = random.Random(5)
    symbols = {"$": "USD", "€": "EUR", "£": "GBP", "₹": "INR", "CA$": "USD", "": "USD"}
    texts = {}
    for _ in range(600):
        low, high = rng.randrange(10 ** rng.randint(1, 12)), rng.randrange(10 ** rng.randint(1, 12))
        sign, unit = rng.choice(list(symbols)), rng.choice(["", "/yr", " a year", "K"])
        gap = rng.choice(["-", " - ", "\n-  "])
        texts[f"{sign}{low:,}{unit}{gap}{sign}{high:,}{unit}"] = (low, high, symbols[sign])
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: tuple(r.s) for r in df.select("t", parse_salary(F.col("t")).alias("s")).collect()}
    assert got == texts
