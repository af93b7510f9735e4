"""Hard negatives against a comparison of all pairs; all vectors are made up for the test."""

import math

import numpy as np
import pytest

from jobtide.llm import negatives

FIELDS = "vec_id bigint, embedding array<double>, label int, id string, score double"


def all_pairs(rows, k=10, positives=5):
    """The result by multiplying every anchor with every row."""
    kept = {}
    for key, vector, label, *_ in rows:
        sound = vector is not None and all(x is not None and math.isfinite(x) for x in vector)
        if key is None or label is None or not sound:
            continue
        value = (label, [math.floor(256 * x) for x in vector])
        kept[key] = min(kept.get(key, value), value)
    width = max((len(v) for _, v in kept.values()), default=0)
    filled = {key: (label, vector + [0] * (width - len(vector))) for key, (label, vector) in kept.items()}
    out = []
    for anchor, (label, vector) in filled.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), key) for key, (_, other) in filled.items())
        same = [(s, key) for s, key in scored if filled[key][0] == label and key != anchor][:positives]
        for s, positive in same:
            fits = [(t, key) for t, key in scored if filled[key][0] != label and -30 * s <= -100 * t <= -90 * s][:k]
            out += [(anchor, positive, i, key, -s, -t) for i, (t, key) in enumerate(fits, 1)]
    return sorted(out)


def invented():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 24))
    rows = [(i, (centres[i % 4] + rng.normal(size=24)).tolist(), int(rng.integers(3)), "x", 0.5) for i in range(300)]
    # Ties, repeated rows and keys, short vectors, and rows that take no part.
    rows += [(400 + i, rows[7][1], i % 3, "x", 0.5) for i in range(40)] + [rows[10], (20, rows[3][1], 0, "x", 0.5)]
    rows += [(500, rows[8][1][:5], 1, None, None), (501, [], 1, None, None), (502, None, 1, None, None)]
    rows += [(510, rows[8][1], None, None, None), (None, rows[8][1], 1, None, None)]
    return rows + [(520, [float("nan")] * 24, 1, None, None), (530, [None] * 24, 1, None, None)]


@pytest.mark.parametrize("block", [50, 8192])
def test_negatives_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", block // 5)
    rows = invented()
    table = spark.createDataFrame(rows, FIELDS)
    found = negatives.mine(table, table["vec_id"] % 10 == 0)
    assert sorted(tuple(row) for row in found.collect()) == all_pairs(rows)


def test_scores_beyond_the_range_of_floating_point(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=9) * 2**20).round(3).tolist(), i % 2, "x", 0.5) for i in range(60)]
    table = spark.createDataFrame(rows, FIELDS)
    assert sorted(tuple(row) for row in negatives.mine(table, table["vec_id"] % 10 == 0).collect()) == all_pairs(rows)


def test_bounds_enclose_scores():
    rng = np.random.default_rng(9)
    values = rng.integers(-200, 200, (60, 37)).astype(float)
    scores, parts = values @ values.T, negatives.summaries(values)
    for level in range(len(negatives.SEGMENTS)):
        means, spreads = (parts[:, c] for c in negatives.level_columns(level))
        middle, reach = means @ means.T, spreads @ spreads.T + 1e-6
        assert ((middle - reach <= scores) & (scores <= middle + reach)).all()


def test_empty_table(spark):
    table = spark.createDataFrame([], FIELDS)
    assert negatives.mine(table, table["vec_id"] % 10 == 0).collect() == []
