"""Each job with a reference statement returns exactly the rows it states."""

import os

import pytest

from jobtide.plans import analytics, details, listings, merge, progress, sinks, units
from jobtide.plans import reference_names, reference_sql

from helpers import data_root, duckdb_rows, same_rows

MODULES = [analytics, details, listings, merge, progress, sinks, units]


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == m.__name__:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    got = job(name)(spark, data_dir).collect()
    want = duckdb_rows(data_dir, reference_sql(name))
    a, b = same_rows(got, want)
    assert len(a) == len(b), f"{name}: {len(a)} rows, reference has {len(b)}"
    assert a == b
