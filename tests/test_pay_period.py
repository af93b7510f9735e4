"""Yearly pay from stated periods, on salary texts made up for the test."""

import pytest
from pyspark.sql import functions as F

from jobtide.plans.analytics import amount_value, pay_period

CASES = [
    ("$20/hr - $30/hr", "hour", 20.0, 30.0),
    ("$25.50 per hour - $30 per hour", "hour", 25.5, 30.0),
    ("€3.000/mo - €4.000/mo", "month", 3000.0, 4000.0),
    ("£2,500 monthly - £3,000", "month", 2500.0, 3000.0),
    ("$80K - $120K", "year", 80000.0, 120000.0),
    ("$126,000.00/yr - $180,000.00/yr", "year", 126000.0, 180000.0),
    ("₹5,00,000 - ₹8,00,000", "year", 500000.0, 800000.0),
    ("€50.000,00 - €60.500,50", "year", 50000.0, 60500.5),
    ("$20 an hour - $25 an hour", "hour", 20.0, 25.0),
    ("£3,000 a month - £3,500. a month", "month", 3000.0, 3500.0),
]


@pytest.mark.parametrize("text,period,lo,hi", CASES)
def test_period_and_amounts(spark, text, period, lo, hi):
    df = spark.createDataFrame([(text,)], "t string")
    parts = F.split(F.col("t"), "-")
    row = df.select(
        pay_period(F.col("t")).alias("p"),
        amount_value(F.get(parts, 0)).alias("lo"),
        amount_value(F.get(parts, 1)).alias("hi"),
    ).first()
    assert (row.p, row.lo, row.hi) == (period, lo, hi)


def test_yearly_amounts_on_the_cards(spark, tables_dir):
    import re

    from jobtide.plans import listings
    from jobtide.plans.analytics import HOURS_PER_YEAR, pay_period_annualize

    rows = pay_period_annualize(spark, tables_dir).collect()
    paid = listings.provenance_tag(spark, tables_dir).filter("salary IS NOT NULL").count()
    assert len(rows) == paid
    plain = re.compile(r"^\$([0-9,]+) - \$([0-9,]+)$")
    hourly = re.compile(r"^\$([0-9]+)/hr - \$([0-9]+)/hr$")
    checked = 0
    for r in rows:
        m = plain.match(r.salary_text)
        if m:
            assert (r.period, r.yearly_min, r.yearly_max) == (
                "year", float(m.group(1).replace(",", "")), float(m.group(2).replace(",", "")))
            checked += 1
        m = hourly.match(r.salary_text)
        if m:
            assert (r.period, r.yearly_min) == ("hour", float(m.group(1)) * HOURS_PER_YEAR)
            checked += 1
    assert checked > 0
