"""Helpers shared by the tests: the data folder and row comparison."""

import datetime as dt
import decimal
import os

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def normalize(value):
    """Plain, comparable Python values from Spark rows or DuckDB tuples."""
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    return value


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def same_rows(left, right):
    a = sorted((normalize(r) for r in left), key=sort_key)
    b = sorted((normalize(r) for r in right), key=sort_key)
    return a, b


def duckdb_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')"
            )
    return con.execute(sql).fetchall()


# Times and job cards made up for the tests.

def at(hour):
    return dt.datetime(2026, 4, 9, hour, tzinfo=dt.timezone.utc)


def card(title, company, city, pay, url, date):
    heading = "" if title is None else f'<h3 class="base-search-card__title">{title}</h3>'
    salary = "" if pay is None else f'<span class="job-search-card__salary-info">{pay}</span>'
    day = "" if date is None else f'<time class="job-search-card__listdate" datetime="{date}"></time>'
    return (f'<div class="job-search-card"><a class="base-card__full-link" href="{url}"></a>{heading}'
            f'<h4 class="base-search-card__subtitle">{company}</h4>'
            f'<span class="job-search-card__location">{city}</span>{salary}{day}</div>')
