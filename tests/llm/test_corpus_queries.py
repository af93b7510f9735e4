"""Corpus operators on small invented rows against plain Python.

All texts are made up for the tests; the rows include nulls, empty texts,
copies, ties, repeated rows and a text much longer than the others.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from jobtide.llm import (decontaminate, language, licenses, maxent, mixing, passages, sharding, simhash, tokens,
                         vectors)
from jobtide.llm.words import slices

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
FIELDS = "doc_id bigint, text string, lang string, source string, row string, size string"


def words(text, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


def invented(seed, n, syllables="ka lo mi ru te sa né".split()):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    texts = [invented(i, 30 + 7 * i) for i in range(24)]
    texts += [texts[3], texts[3], texts[5].replace("ka", "ru", 1), None, "", "  \n", "4 + 4", invented(99, 9000)]
    texts += ["Fine " + invented(50, 70) + ".", "Other " + invented(51, 40) + " " + invented(50, 70)]
    sources = ["a", "b", None, "a", "a"]
    out = [(i, text, "xy" if i % 3 else None, sources[i % 5], "r", "s") for i, text in enumerate(texts)]
    return out + [out[2]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, FIELDS)


@pytest.mark.parametrize("block_windows", [1_000_000, 9])
def test_benchmark_windows(spark, docs, rows, block_windows):
    items = [("7", " ".join(words(rows[4][1])[5:30])), ("12", "KA-lo"), ("3", None), ("8", " ".join(words(rows[4][1])[8:18]))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = {r["row"]["doc_id"]: r for r in decontaminate.find_passages(docs, bench, block_windows=block_windows).collect()}
    for doc_id, text, *_ in rows:
        said, hit, found = words(text), set(), set()
        for item, item_text in items:
            parts = words(item_text)
            n = min(10, len(parts))
            windows = {tuple(parts[i:i + n]) for i in range(len(parts) - n + 1)} if n else set()
            for i in range(len(said) - n + 1):
                if n and tuple(said[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(item)
        row = got[doc_id]
        assert (row["n_words"], row["items"]) == (len(said), sorted(found))
        assert {i for s in row["spans"] for i in range(s["first"], s["last"] + 1)} == hit
    clean = decontaminate.without_contaminated(docs, bench)
    assert clean.columns == docs.columns and 4 not in {r["doc_id"] for r in clean.collect()}


def fingerprint(text):
    said = words(text, r"[^\x20\x09-\x0D]+")
    runs = [said[i:i + 4] for i in range(len(said) - 3)] or ([said] if said else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, rows):
    prints = [fingerprint(text) for _, text, *_ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(rows))]
    want = sorted((rows[i][0], prints[i], rows[group[i]][0]) for i in range(len(rows)))
    got = simhash.near_duplicate_groups(docs).collect()
    assert sorted((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got) == want
    kept = simhash.one_per_group(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({component for *_, component in want})


def test_close_fingerprints_are_all_linked(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)]
    prints += [value ^ sum(1 << bit for bit in rng.sample(range(64), 4)) for value in prints]
    signed = [(value - 2**64 if value >> 63 else value,) for value in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint bigint"), 4).collect()
    pairs = {frozenset((r["a"] % 2**64, r["b"] % 2**64)) for r in links}
    assert all(frozenset((prints[i], prints[i + 60])) in pairs for i in range(60))
    assert all(len(pair) == 2 for pair in pairs)


def test_language(spark):
    train = [(i, invented(i, 60, "the ing ton ly".split()), "aa") for i in range(20)]
    train += [(i, invented(i, 60, "der ung sch ein".split()), "bb") for i in range(20, 40)]
    model = language.fit(spark.createDataFrame(train, "doc_id int, text string, lang string"))
    asked = [(0, invented(70, 9, "the ing ton ly".split())), (1, "Schung einder"), (2, None), (3, "12 !"), (4, "")]
    got = language.predict(spark.createDataFrame(asked, "doc_id int, text string"), model).collect()
    assert [r["lang_pred"] for r in sorted(got, key=lambda r: r["row"]["doc_id"])] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in got)


def test_languages_equal_a_plain_naive_bayes(spark, docs, rows):
    def grams(text):
        data = np.frombuffer((text or "").encode(), np.uint8)
        found = language.ngrams(data, np.array([0, len(data)]))[0].ravel().tolist()
        return [bucket for bucket in found if bucket < language.BUCKETS]

    labelled = [(i, text, "pqr"[i % 3]) for i, text, *_ in rows]
    counts = {name: Counter() for name in "pqr"}
    for _, text, name in labelled:
        counts[name].update(grams(text))
    sizes = {name: sum(found.values()) for name, found in counts.items()}
    model = language.fit(spark.createDataFrame(labelled, "doc_id bigint, text string, lang string"))
    got = {r["row"]["doc_id"]: r for r in language.predict(docs, model).collect()}
    for i, text, *_ in rows:
        if not any(char.isalpha() for char in text or ""):
            assert (got[i]["lang_pred"], got[i]["score"]) == ("und", 0)
            continue
        total = {
            name: math.log((sizes[name] + 1) / (sum(sizes.values()) + 3)) + sum(
                math.log((counts[name][bucket] + 0.5) / (sizes[name] + 0.5 * language.BUCKETS)) for bucket in grams(text))
            for name in "pqr"
        }
        best = max(total, key=total.get)
        assert got[i]["lang_pred"] == best
        chance = 1 / sum(math.exp(value - total[best]) for value in total.values())
        assert got[i]["score"] == pytest.approx(chance, abs=0.01)


def test_many_languages_are_added_up_in_pieces(monkeypatch):
    rng = np.random.default_rng(1)
    texts = pa.array(["", "ab", invented(1, 400), None, invented(2, 30), "7"])
    names = [str(i) for i in range(500)]
    model = language.LanguageModel(names, np.log(rng.random((language.BUCKETS, 500))), np.log(rng.random(500)))
    (_, data, offsets), = slices(texts)
    buckets, cuts, _ = language.ngrams(data, offsets)
    table = np.vstack([model.log_probs, np.zeros(500)]).astype(float)
    want = [table[buckets[a:b]].sum(axis=(0, 1)) + model.priors for a, b in zip(cuts[:-1], cuts[1:])]
    for cells in (100, 7000, language.CELLS):
        monkeypatch.setattr(language, "CELLS", cells)
        assert np.allclose(model.totals(buckets, cuts), want, rtol=1e-5)


def test_mixing(spark):
    docs = spark.createDataFrame(
        [(i, "w " * (1 + i % 7), "abc"[i % 3] if i % 10 else None) for i in range(900)] + [(900, None, "a")],
        "doc_id bigint, text string, source string")
    rows, plan = mixing.mix(docs, [5, 2, 1], 1.5)
    rows, plan = rows.collect(), {r["source"]: r for r in plan.collect()}
    total = sum(r["size"] for r in rows)
    assert math.isclose(sum(r["target"] for r in plan.values()), 1.5 * total)
    for source, part in plan.items():
        taken = sum(r["taken"] for r in rows if r["source"] == source)
        assert part["target"] <= 2 * part["source_size"] and abs(taken - part["target"]) <= 14
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    again = mixing.mixed(docs, [5, 2, 1], 1.5)
    assert Counter(r["doc_id"] for r in again.collect()) == Counter({r["key"]: r["copies"] for r in rows if r["copies"]})


def test_shards(docs, rows):
    got = sharding.assign_shards(docs.filter("doc_id <> 31"), 4).collect()
    sizes = Counter()
    for shard in range(4):
        own = [r for r in got if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        sizes[shard] = sum(r["size"] for r in own)
    largest = max(r["size"] for r in got)
    assert len(got) == len(rows) - 1 and max(sizes.values()) - min(sizes.values()) <= 2 * largest
    laid = sharding.sharded(docs, 4)
    assert laid.columns == [*docs.columns, "shard", "slot"] and laid.count() == len(rows)


def test_curve_visits_neighbours():
    positions, states = sharding.curve_table()
    cells = {}
    for cell in np.ndindex(8, 8, 8):
        index = state = 0
        for level in (2, 1, 0):
            at = 8 * state + sum((value >> level & 1) << i for i, value in enumerate(cell))
            index, state = 8 * index + positions[at], states[at]
        cells[index] = np.array(cell)
    assert all(np.abs(cells[i] - cells[i + 1]).sum() == 1 for i in range(511))


def test_token_counts(docs, rows):
    sentencepiece = pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = tokens.add_token_counts(docs, tokens.read_vocabulary(path)).collect()
    want = sorted((i, len((text or "").encode()), len(model.encode(text or ""))) for i, text, *_ in rows)
    assert sorted((r["row"]["doc_id"], r["n_bytes"], r["n_tokens"]) for r in got) == want


def test_tokens_of_unusual_texts():
    sentencepiece = pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(8)
    texts = ["".join(map(chr, range(0x3400, 0xD000))) + "".join(map(chr, range(0x20000, 0x23000)))]  # 50,000 characters
    texts += ["the" * 333_333, "".join(rng.choices("etaoin", k=50_000)), " " * 700, None, "a", "one two " * 9000]
    transducer = tokens.Transducer(tokens.read_vocabulary(path))
    found = []
    for _, data, offsets in slices(pa.array(texts)):
        found += tokens.count_tokens(transducer, data, offsets).tolist()
    assert found == [len(model.encode(text or "")) for text in texts]


def test_near_duplicates_leave_columns_alone(spark):
    docs = spark.createDataFrame([(1, "a b c", 700, "x"), (2, "a b c", 800, "y")], "doc_id bigint, text string, _row int, _Rank string")
    assert [tuple(row) for row in simhash.one_per_group(docs).collect()] == [(1, "a b c", 700, "x")]


def test_language_model(docs, rows):
    got = maxent.score(docs, docs).collect()
    said = [words(text, r"[^\x20\x09-\x0D]+") + [None] for _, text, *_ in rows]
    counts = Counter(word for text in said for word in text)
    total = sum(counts.values())
    base = sorted((rows[i][0], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in text))
                  for i, text in enumerate(said))
    found = sorted((r["row"]["doc_id"], r["base_score"]) for r in got)
    assert all(a[0] == b[0] and math.isclose(a[1], b[1], rel_tol=1e-9) for a, b in zip(found, base))
    assert all(r["score"] <= 0 and r["n_known"] == r["n_tokens"] and r["train_tokens"] == total for r in got)


def test_language_model_equals_a_plain_softmax(spark, docs, rows):
    # Small blocks, so that frequent words are spread and large blocks are scored in pieces.
    model = maxent.Model(maxent.count_words(docs, "text").cache(), block_tokens=700)
    weights = {
        r["block"]: np.frombuffer(r["weights"], np.float16).astype(float).reshape(-1, maxent.CLASSES)
        for r in maxent.train(model, spark.sparkContext.broadcast(model), docs, "text").collect()
    }
    assert len(weights) > 10
    said = {i: re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER)) + ["\n"] for i, text, *_ in rows}
    counts = Counter(word for i, *_ in rows for word in said[i])
    got = {r["row"]["doc_id"]: r["score"] for r in maxent.score(docs, docs, block_tokens=700).collect()}
    for i, text, *_ in rows:
        data = np.frombuffer((text or "").encode(), np.uint8)
        tokens, endings, cuts = maxent.tokens_of(data, np.array([0, len(data)]))
        kinds = model.classes(tokens, endings)
        n = np.array([counts[word] for word in said[i]])
        places, blocks, entries = maxent.contexts(model, tokens, cuts, n, kinds)
        used = {p: (b, three) for p, b, three in zip(places, blocks, maxent.features(entries)[0])}
        want = 0.0
        for place, kind in enumerate(kinds):
            logits = model.prior.astype(float)
            if place in used:
                block, three = used[place]
                logits = logits + sum(weights[block][row] for row in three)
            want += math.log10(math.exp(logits[kind]) / sum(map(math.exp, logits)))
            if kind > maxent.OWN_CLASS:
                want += math.log10((n[place] + 1) / model.within[kind])
        assert got[i] == pytest.approx(want, rel=1e-4, abs=1e-3)


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    heads = rng.standard_normal((12, 24))
    data = np.concatenate([heads, heads + 0.08 * rng.standard_normal(heads.shape), heads[:4], heads[:1]]).astype("f4")
    labels = [i % 3 for i in range(12)] * 2 + [0, 1, 2, 0, 1]
    rows = [(i, row.tolist(), label) for i, (row, label) in enumerate(zip(data, labels))]
    rows += [(90, None, 1), (91, [0.0] * 24, 1), (92, [float("nan")] * 24, 1), (93, data[0].tolist(), None)]
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    assert {r["vec_id"]: r["n_links"] for r in got} == {
        **{i: int(n) - 1 for i, n in enumerate(near.sum(axis=1))}, 90: 0, 91: 0, 92: 0, 93: 0}


def test_components_of_near_vectors_equal_a_plain_search(spark):
    # Chains whose neighbours are 10 degrees apart: direct links reach one step, components the whole chain.
    rng = np.random.default_rng(4)
    data, labels = [], []
    for chain in range(6):
        a, b = np.linalg.qr(rng.standard_normal((16, 2)))[0].T
        for turn in rng.permutation(5 + chain):
            angle = np.radians(10 * turn)
            data.append((1 + chain) * (np.cos(angle) * a + np.sin(angle) * b))
            labels.append(chain % 2)
    data.append(data[3] * 2)
    labels.append(labels[3])
    ids = [int(i) for i in rng.permutation(len(data)) * 3]
    table = spark.createDataFrame(
        [(i, row.tolist(), label) for i, row, label in zip(ids, data, labels)], "vec_id bigint, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_vectors(table).collect()}
    unit = np.array(data) / np.linalg.norm(data, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    want = {}
    for start in range(len(ids)):
        reached, edge = {start}, [start]
        while edge:
            found = set(np.flatnonzero(near[edge.pop()]).tolist()) - reached
            reached |= found
            edge += found
        want[ids[start]] = (int(near[start].sum()) - 1, min(ids[i] for i in reached))
    assert got == want


def test_licenses(spark):
    texts = ["x Licensed under the Apache License, Version 2.0. All rights reserved", None, "acc by all rights", "CC-BY cc by"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    phrases = {"cc by": "cc-by", "all rights reserved": "reserved"}
    got = sorted(licenses.find_licenses(docs, phrases).collect())
    assert [[(p["first"], p["label"]) for p in r["places"]] for r in got] == [
        [(9, "reserved")], [], [], [(0, "cc-by"), (2, "cc-by")]]
    assert [hit["label"] for hit in got[0]["hits"]] == ["apache-2.0", "reserved"]
    assert [r["n_words"] for r in got] == [len(words(text)) for text in texts]


def test_shared_passages(docs, rows):
    runs = {}
    for doc_id, text, *_ in rows:
        said = words(text)
        for i in range(len(said) - 49):
            runs.setdefault(hashlib.sha1(" ".join(said[i:i + 50]).encode()).digest(), set()).add(doc_id)
    want = {doc_id for found in runs.values() if len(found) > 1 for doc_id in found}
    got = passages.shared_passages(docs).collect()
    assert {33, 32, 3, 24, 25} <= want == {r["doc_id"] for r in got} | {r["source"] for r in got}
    assert all(r["similarity"] >= 0.8 and r["last_word"] - r["first_word"] >= 49 for r in got)


def test_empty_tables(docs):
    none = docs.filter("false")
    assert simhash.near_duplicate_groups(none).count() == 0
    assert sharding.assign_shards(none, 8).count() == 0
    assert mixing.mixed(none, [1], 1.0).count() == 0
    assert language.predict(docs, language.fit(none)).filter("lang_pred <> 'und'").count() == 0
    assert maxent.score(none, none).count() == passages.shared_passages(none).count() == 0
    assert decontaminate.without_contaminated(docs, none.selectExpr("doc_id item_id", "text")).count() == docs.count()


def test_passages_whose_shingles_have_other_owners(spark):
    # Every five words of the passage also stand in an earlier text, in other surroundings.
    said = invented(70, 55).split()
    texts = [" ".join([invented(100 + i, 60), *said[i:i + 5], invented(200 + i, 60)]) for i in range(51)]
    texts += [" ".join([invented(300 + i, 60), *said, invented(400 + i, 60)]) for i in range(2)]
    # The first text holds one shingle of each of its passages twice, and the passage at the second place.
    twice = invented(71, 55).split()
    pieces = [" ".join([*twice[i:i + 5], invented(500 + i, 60)]) for i in range(51)]
    texts += [" ".join([*pieces, *twice]), " ".join([invented(600, 60), *twice, invented(601, 60)])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = passages.shared_passages(docs).collect()
    assert {(r["doc_id"], r["source"], r["first_word"], r["last_word"]) for r in got} == {
        (52, 51, 60, 114), (54, 53, 60, 114)}


@pytest.mark.parametrize("n", [50, 60])
def test_one_changed_word_anywhere_in_a_passage(n):
    for at in range(n):
        said = np.arange(n)
        said[at] = -1
        own, other = (np.lib.stride_tricks.sliding_window_view(np.concatenate([before, text, after]), 5) @ 1000 ** np.arange(5)
                      for before, text, after in ((np.arange(100, 180), said, np.arange(200, 280)),
                                                  (np.arange(300, 380), np.arange(n), np.arange(400, 480))))
        (first, last, share), = passages.similar_runs(own, other, 46, 0.8)
        shared = np.flatnonzero(np.isin(own, other))
        assert first <= shared[0] and last >= shared[-1] and last - first >= 45 and share >= 0.8


def test_windows_of_one_signature_meet_their_matches():
    """Like a comparison with every row before, for groups of windows around one common shingle."""
    rng, least = np.random.default_rng(4), 10
    for case in range(60):
        size, kinds = int(rng.integers(1, 40)), 30 if case % 3 == 0 else 10**6
        group, doc = np.sort(rng.integers(0, 2, size)), rng.integers(0, size, size)
        doc, open_ = doc[np.lexsort((doc, group))], rng.random(size) < 0.7
        base, near = np.array([rng.choice(kinds, 2 * least - 1, replace=False) for _ in range(1 + size // 3)]) + 10, []
        for _ in range(size):
            row = np.where(rng.random(2 * least - 1) < 0.1, rng.integers(10**6, 10**9, 2 * least - 1), base[rng.integers(len(base))])
            row[least - 1] = 5
            near.append(row[rng.integers(0, least) : len(row) - rng.integers(0, least)])
        cuts = np.concatenate([[0], np.cumsum([len(row) for row in near])])
        want = []
        for row in range(size):
            earlier = (i for i in range(row) if open_[row] and group[i] == group[row] and doc[i] != doc[row])
            want += [(row, i) for i in earlier if passages.similar_runs(near[row], near[i], least, 0.8)][:1]
        got = passages.earlier_matches(group, doc, open_, np.concatenate(near), cuts, least, 0.8)
        assert sorted(got) == want


def test_similar_runs_are_the_longest():
    rng = np.random.default_rng(3)
    for _ in range(200):
        own = np.where(rng.random(90) < rng.uniform(0.6, 0.9), 1, 0)
        lengths = [b - a for a in range(90) for b in range(a + 20, 91) if own[a:b].sum() * 5 >= 4 * (b - a) and own[a] and own[b - 1]]
        got = passages.similar_runs(own, np.ones(1), 20, 0.8)
        assert not lengths or max(b - a + 1 for a, b, _ in got) == max(lengths)
        assert all(b - a >= 19 and share >= 0.8 for a, b, share in got)
        assert all(x[1] < y[0] for x, y in zip(got, got[1:]))


def test_few_similar_passages_share_no_signature():
    # Pairs of 46 shingles with 41 in common, a similarity of 0.8.
    rng = np.random.default_rng(8)
    n = 5000
    one = rng.integers(1, 2**63, (n, 46), dtype=np.uint64)
    two = np.concatenate([one[:, :41], rng.integers(1, 2**63, (n, 5), dtype=np.uint64)], 1)
    met = np.zeros(n, bool)
    for seed in passages._SEEDS:
        first, second = (passages.mix(side.ravel() ^ seed) for side in (one, two))
        cuts = np.arange(n + 1) * 46
        met |= first[passages.compact_windows(first, cuts, 46)[2]] == second[passages.compact_windows(second, cuts, 46)[2]]
    assert (~met).sum() <= n / 300


def test_short_names_identifiers_and_license_texts(spark):
    lines = {
        "AGPLv3": "agpl-3.0", "the AGPL": "agpl-3.0", "LGPL-2.1": "lgpl-2.1", "GNU LGPL v3": "lgpl-3.0", "LGPL": "lgpl",
        "GNU GPL v2": "gpl-2.0", "GPLv3": "gpl-3.0", "the GPL": "gpl", "Apache 2.0": "apache-2.0", "MPL-2.0": "mpl-2.0",
        "MPL 1.1": "mpl-1.1", "EPL-2.0": "epl-2.0", "EPL 1.0": "epl-1.0", "CDDL": "cddl", "WTFPL": "wtfpl",
        "MIT licensed": "mit", "Apache licensed": "apache", "BSD-licensed": "bsd", "ISC licensed": "isc",
        "licensed under MIT": "mit", "released under the MIT.": "mit", "distributed under BSD": "bsd",
        "available under Apache": "apache", "licensed under ISC": "isc", "released under the terms of zlib": "zlib",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy": "boost",
        'provided "as is", without warranty of any kind, express or implied, including but not limited to the '
        "warranties of merchantability": "mit",
        'is provided by the copyright holders and contributors "as is"': "bsd",
        "Neither the name of the company nor the names of its contributors may be used to endorse or promote products":
            "bsd-3-clause",
        "The author disclaims all warranties with regard to this software": "isc",
        "not use this file except in compliance with the License": "apache-2.0",
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND': "apache-2.0",
        "Everyone is permitted to copy and distribute verbatim copies of this license document": "gpl",
        "This is free and unencumbered software released into the public domain": "unlicense",
        "be held liable for any damages arising from the use of this software": "zlib",
        "This notice may not be removed or altered from any source distribution": "zlib",
        "published under the MIT Press imprint": None, "a simple example": None,
    }
    identifiers = {
        "Apache-2.0": "apache-2.0", "GPL-2.0-or-later": "gpl-2.0", "GPL-3.0-only": "gpl-3.0", "LGPL-2.1": "lgpl-2.1",
        "LGPL-3.0": "lgpl-3.0", "AGPL-3.0": "agpl-3.0", "MPL-2.0": "mpl-2.0", "EPL-2.0": "epl-2.0", "MIT": "mit",
        "Apache-1.1": "apache-1.1", "BSD-2-Clause": "bsd-2-clause", "BSD-3-Clause": "bsd-3-clause",
        "BSD-4-Clause": "bsd-4-clause", "0BSD": "0bsd", "ISC": "isc", "Zlib": "zlib", "BSL-1.0": "boost",
        "Artistic-2.0": "artistic-2.0", "Artistic-1.0": "artistic", "Unlicense": "unlicense", "EUPL-1.2": "eupl",
        "ODbL-1.0": "odbl", "OFL-1.1": "ofl", "GFDL-1.3-only": "gfdl", "CC0-1.0": "cc0", "CC-BY-NC-ND-4.0": "cc-by-nc-nd",
        "CC-BY-NC-SA-4.0": "cc-by-nc-sa", "CC-BY-NC-4.0": "cc-by-nc", "CC-BY-ND-4.0": "cc-by-nd",
        "CC-BY-SA-4.0": "cc-by-sa", "CC-BY-4.0": "cc-by",
    }
    lines |= {f"SPDX-License-Identifier: {name}": label for name, label in identifiers.items()}
    docs = spark.createDataFrame([(text, text) for text in lines], "doc_id string, text string")
    got = {r["doc_id"]: [hit["label"] for hit in r["hits"]] for r in licenses.find_licenses(docs, {"no such": "x"}).collect()}
    assert got == {text: [label] if label else [] for text, label in lines.items()}
    both = spark.createDataFrame([(1, "SPDX-License-Identifier: Apache-2.0 OR MIT")], "doc_id int, text string")
    assert [hit["label"] for hit in licenses.find_licenses(both, {"no such": "x"}).first()["hits"]] == ["apache-2.0", "mit"]


def test_without_labels_only_texts_without_letters_go(docs, rows):
    model = language.fit(docs.withColumn("lang", F.lit(None).cast("string")))
    got = language.without_unknown(docs, model)
    want = [row[0] for row in rows if any(char.isalpha() for char in row[1] or "")]
    assert sorted(r["doc_id"] for r in got.collect()) == sorted(want) and got.columns == docs.columns


def test_one_per_group_tells_rows_apart_without_keys(spark):
    one, two, three = (invented(seed, 80) for seed in (80, 81, 82))
    rows = [(1, one), (1, two), (None, three), (None, three), (None, two), (2, one)]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in kept)) == sorted([(1, one), (1, two), (0, three)])


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    texts = {i: invented(200 + i, 60 + 5 * i) for i in range(20)}
    unwanted = {30: None, 31: "", 32: "4 + 4", 33: invented(300, 20) + " " + " ".join(texts[7].split()[5:25])}
    rows = [(i, text, "xy", "a", i * 10) for i, text in (texts | {40: texts[3], 41: texts[3]} | unwanted).items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, _row bigint").write.parquet(
        f"{tmp_path}/documents.parquet")
    item = " ".join(texts[7].split()[8:22])
    spark.createDataFrame([("1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = Counter(row["doc_id"] for row in got)
    # Only the document that the item comes from and the one that quotes it are lost, and two of three copies.
    assert len(kept) == 19 and set(kept) - {3, 40, 41} == set(texts) - {3, 7}
    # One source holds half as many words again as there are, so every document comes once or twice.
    assert set(kept.values()) == {1, 2}
    assert all(row["_row"] == row["doc_id"] * 10 and 0 <= row["shard"] < 8 for row in got)
