"""Collocations against a plain count of all phrases; all texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from jobtide.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(rows, least, best, covered):
    """The result from counts of every phrase of up to five words."""
    places, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                places[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in places.items():
        phrases = [p for p, n in f.items() if len(p) > 1 and n >= least]
        inside = {
            p[i:j] for p in phrases for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * f[p] >= covered * f[p[i:j]]
        }
        rows = []
        for p in phrases:
            if p not in inside:
                score, cut = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, rank, text.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, text, left, right) in enumerate(sorted(rows)[:best], 1)]
    return sorted(out)


def invented():
    rng = random.Random(3)
    words = "Ka lo mi ru té sa ne um".split()
    fixed = ["red hot iron bar", "ka red hot", "très bien fait", "one two one two one two"]
    rows = []
    for i in range(150):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randint(0, 60))]
        text = "".join(part + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for part in parts)
        rows.append((text, ["aa", "bb", None][i % 3]))
    return rows + [(None, "aa"), ("", None), (" \n.", "cc"), (" ".join(["long"] * 30000), "bb"), rows[0], rows[0]]


@pytest.mark.parametrize("least,best,covered", [(5, 40, 100), (3, 2000, 80)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, least, best, covered):
    monkeypatch.setattr(collocations, "WAVE_FACTOR", 16)
    monkeypatch.setattr(collocations, "PART_WORDS", 5000)
    rows = invented()
    docs = spark.createDataFrame([(*row, 1, "k") for row in rows], "text string, lang string, n int, key string")
    found = collocations.best_phrases(docs, least=least, best=best, covered=covered)
    assert sorted(tuple(row) for row in found.collect()) == counted(rows, least, best, covered)


def test_rare_phrases_never_become_rows(spark):
    texts = [(f"red hot x{i} y{i}", "aa") for i in range(50)]
    docs = spark.createDataFrame(texts, "text string, lang string").select("lang", "text")
    every_key = np.full((1 << collocations.FILTER_BITS) // 8, 255, np.uint8)
    counted = collocations.count_phrases(docs, 2, every_key, least=50, parts=3)
    assert [row.f for row in counted.collect()] == [50]


def test_counts_beyond_64_bits(spark):
    phrases = spark.createDataFrame(
        [("aa", 1, "a b", 3 * 10**9, 7 * 10**12, [4 * 10**9, 3 * 10**9], [5, 2])],
        "lang string, key bigint, text string, f bigint, n bigint, lefts array<bigint>, words array<bigint>",
    )
    row = collocations.scored(phrases, spark.createDataFrame([(2, 5 * 10**9)], "key bigint, f bigint")).first()
    assert row.score == 1000 * 3 * 10**9 * 7 * 10**12 // (4 * 10**9 * 5 * 10**9)


def test_no_phrase_and_no_text(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert collocations.best_phrases(empty).collect() == []
    assert collocations.best_phrases(spark.createDataFrame([("a b", "aa")], empty.schema)).collect() == []
