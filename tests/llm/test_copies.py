"""Exact duplicates against plain Python; all texts are made up for the test."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from jobtide.llm import copies

LONG = "a long beginning that many texts share " * 60
ROWS = [
    (5, "one  two\tthree"), (2, "one two three"), (9, "one two threX"), (1, " one two three"), (7, None), (8, ""),
    (3, LONG + "x"), (4, LONG + "y"), (6, LONG + "x"), (11, "\n"), (12, "\t \n"), (13, "one two three"),
    (None, "one two three"), (None, "nameless"), (None, "nameless"), (20, "twice"), (20, "twice"), (21, "Twice"),
]


def spaced(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


def expected(rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(spaced(text), []).append(key)
    return groups


@pytest.mark.parametrize("extra", [[], [(100 + i, "hot text") for i in range(500)]])
def test_groups_of_equal_texts(spark, extra):
    rows = ROWS + extra
    # Columns named like the operator's own must not disturb it.
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id bigint, text string, _row int, _whole string")
    digest = F.sha2(copies.one_spaced(docs["text"]), 256)
    found = copies.find_copies(docs, carry={"digest": digest}).collect()
    groups = expected(rows)
    by_digest = {hashlib.sha256(text.encode()).hexdigest(): keys for text, keys in groups.items()}
    assert len(found) == len(rows)
    for row in found:
        keys = by_digest[row.digest]
        named = [key for key in keys if key is not None]
        assert row.group_size == len(keys) and row.keep_id == (min(named) if named else None)
        assert not row.kept or row.doc_id == row.keep_id
    assert sum(row.kept for row in found) == len(groups)


def test_empty_table(spark):
    assert copies.find_copies(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_only_shared_beginnings_are_read_whole(spark):
    docs = spark.createDataFrame([(LONG + "x", 1), (LONG + "y", 1), ("alone", 1), ("alonf", 1), ("z", 1)], "text string, n int")
    measured = docs.select(F.length("text").alias("_size"), F.xxhash64(F.substring("text", 1, 256)).alias("_start"))
    assert [row._size for row in copies.shared_starts(measured).collect()] == [len(LONG) + 1]
