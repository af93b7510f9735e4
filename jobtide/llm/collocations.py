"""Phrases whose words stand together far more often than chance, per language.

A phrase can only be frequent if the phrases one word shorter at both its ends
are.  So phrases are counted length by length, each time only where both shorter
ones were frequent; a bitmap of bounded size tells the tasks where that is.

Scoring then grows phrases from their first word, best words first.  A phrase
occurs no more often than what follows its first word, hence ``1000 * n / f(first
word)`` bounds the score of everything that starts with it.  Words are taken in
waves of falling bound until a language has enough phrases and no word left
could still reach the last of them.

Words and phrases are told apart by 64-bit hashes.  Among ten million frequent
phrases two share one with a probability of 1 in 400,000.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.words import LOWER, find_words, mix, slices
from jobtide.session import materialize, ship_package

LONGEST = 5
FILTER_BITS = 27
WAVE_FACTOR = 256
SLICE_BYTES = 4 << 20
# Words in the texts for each range of phrase keys that a task counts at once.
PART_WORDS = 1 << 20

_BREAKS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\x0b\x0c\r"])
_WORDS = ~(_BREAKS | np.isin(np.arange(256), [32, 9]))
_PART_BITS = 32768
_TURN = 21


def texts_by_language(batch: pa.RecordBatch):
    """``(language number, languages, data, offsets)`` for slices of the texts of a batch."""
    coded = batch.column(0).dictionary_encode()
    codes, names = coded.indices.to_numpy(), coded.dictionary
    keys = np.array([xxhash.xxh64_intdigest(name.as_py()) for name in names], np.uint64)
    for first, data, offsets in slices(batch.column(1), SLICE_BYTES):
        yield codes[first : first + len(offsets) - 1], names, keys, data, offsets


def turned(keys: np.ndarray) -> np.ndarray:
    return keys << np.uint64(_TURN) | keys >> np.uint64(64 - _TURN)


class Slice:
    """Words of consecutive texts, hashed with their language, and the phrases they form."""

    def __init__(self, codes, keys, data, offsets):
        self.words = find_words(data, offsets, _WORDS)
        text = np.repeat(np.arange(len(codes)), self.words.counts)
        self.code = codes[text]
        self.hashes = mix(self.words.hashes() ^ keys[self.code]) if len(keys) else self.words.hashes()
        piece = np.cumsum(_BREAKS[data])[self.words.starts]
        joined = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
        # How many words follow in the same piece.
        ends = np.append(np.flatnonzero(~joined), len(text) - 1)
        self.room = ends[np.searchsorted(ends, np.arange(len(text)))] - np.arange(len(text)) if len(text) else text

    def phrases(self, at: np.ndarray, size: int) -> np.ndarray:
        """The key of the ``size`` words from each place ``at``.

        Each word turns the key of those before it and is combined with it, which
        columns can do as well (``phrase_key``).
        """
        keys = self.hashes[at]
        for step in range(1, size):
            keys = turned(keys) ^ self.hashes[at + step]
        return keys

    def frequent(self, size: int, bits: np.ndarray) -> np.ndarray:
        """Places of phrases of ``size`` words whose two shorter phrases may be frequent."""
        at = np.flatnonzero(self.room >= size - 2)
        maybe = np.zeros(len(self.hashes) + 1, bool)
        maybe[at] = in_bitmap(self.phrases(at, size - 1), bits)
        return np.flatnonzero(maybe[:-1] & maybe[1:] & (self.room >= size - 1))


def phrase_key(head: Column, last: Column) -> Column:
    """The key of a phrase from the key of all its words but the last and that of the last."""
    return F.shiftleft(head, _TURN).bitwiseOR(F.shiftrightunsigned(head, 64 - _TURN)).bitwiseXOR(last)


def by_slice(docs: DataFrame, fields: str, rows) -> DataFrame:
    """``fields`` computed by ``rows(part, languages, data)`` from each slice of the texts of ``docs``."""
    names = [field.split()[0] for field in fields.split(", ")]

    def run(batches):
        for batch in batches:
            for codes, languages, keys, data, offsets in texts_by_language(batch):
                part = Slice(codes, keys, data, offsets)
                yield pa.RecordBatch.from_arrays(rows(part, languages, data), names=names)

    return docs.mapInArrow(run, fields)


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, key, text, f`` of every word."""
    def rows(part, languages, data):
        found, at, n = grouped(part.hashes)
        low = LOWER[data].tobytes()
        said = [low[a:b] for a, b in zip(part.words.starts[at], part.words.ends[at])]
        return [languages.take(pa.array(part.code[at])), pa.array(found.astype(np.int64)),
                pa.array(said, pa.binary()).cast(pa.string()), pa.array(n)]

    counted = by_slice(docs, "lang string, key bigint, text string, n bigint", rows)
    return counted.groupBy("lang", "key", "text").agg(F.sum("n").alias("f"))


def grouped(keys: np.ndarray, least: int = 1, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ``keys`` in order, where each is found, and its count: its number or the sum of its ``n``.

    Keys with a count below ``least`` are left out.
    """
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    counts = np.diff(np.append(first, len(keys))) if n is None else np.add.reduceat(n[order], first) if len(n) else n
    first = first[counts >= least]
    return keys[first], order[first], counts[counts >= least]


def packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary value of ``values[cuts[i]:cuts[i + 1]]`` for each i."""
    places = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.ChunkedArray, kind) -> np.ndarray:
    """All values of a column made by ``packed``, one after another."""
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(value.as_buffer(), kind) for value in column)])


def count_phrases(docs: DataFrame, size: int, frequent: np.ndarray, least: int, parts: int) -> DataFrame:
    """``head, last, f`` of phrases of ``size`` words found ``least`` times or more.

    ``head`` and ``last`` are the keys of all words but the last, and of the last.
    The keys of a slice are sorted and travel as arrays, one for each of ``parts``
    ranges of keys; most phrases are rare and never become rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    width = (1 << 64) // parts + 1

    def rows(part, languages, data):
        places = part.frequent(size, shared.value)
        keys, first, n = grouped(part.phrases(places, size))
        edges = np.array([width * i for i in range(1, parts)], np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
        columns = [packed(values, cuts) for values in (keys, part.phrases(places[first], size - 1), n.astype(np.uint32))]
        return [pa.array(np.arange(parts, dtype=np.int32)), *columns]

    def summed(table: pa.Table) -> pa.Table:
        keys, heads = unpacked(table["keys"], np.uint64), unpacked(table["heads"], np.uint64)
        found, at, f = grouped(keys, least, unpacked(table["n"], np.uint32).astype(np.int64))
        heads = heads[at]
        last = found ^ turned(heads)
        return pa.table({"head": heads.view(np.int64), "last": last.view(np.int64), "f": f})

    counted = by_slice(docs, "part int, keys binary, heads binary, n binary", rows)
    return counted.groupBy("part").applyInArrow(summed, "head bigint, last bigint, f bigint")


def key_bits(keys: DataFrame) -> np.ndarray:
    """The bitmap of the hashes in ``key``: 16 MB, however many there are."""
    slot = F.col("key").bitwiseAND((1 << FILTER_BITS) - 1)
    parts = keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 15).cast("int").alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot") % _PART_BITS).alias("bits")
    )
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part, held in parts.collect():
        bits[part * _PART_BITS // 8 : (part + 1) * _PART_BITS // 8] = np.frombuffer(held, np.uint8)
    return bits


def in_bitmap(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def frequent_phrases(docs: DataFrame, least: int) -> list[DataFrame]:
    """Words and phrases found ``least`` times or more, one table per number of words.

    Each row has its ``lang`` with ``n`` words in all, its ``key``, ``text`` and
    count ``f``, the keys of its ``words`` and ``lefts``, the counts of its
    beginnings up to itself.
    """
    everything = materialize(count_words(docs), "words")
    total = everything.groupBy("lang").agg(F.sum("f").alias("n"))
    words = everything.filter(F.col("f") >= least).join(total, "lang").select(
        "lang", "n", "key", "text", "f", F.array("key").alias("words"), F.array("f").alias("lefts")
    )
    found = [materialize(words, "frequent-words")]
    parts = 1 + (total.agg(F.sum("n")).first()[0] or 0) // PART_WORDS
    last = found[0].select(F.col("key").alias("last"), F.col("text").alias("_word"))
    for size in range(2, LONGEST + 1):
        counted = count_phrases(docs, size, key_bits(found[-1]), least, parts)
        shorter = found[-1].withColumnRenamed("key", "head").withColumnRenamed("f", "_of_head")
        found.append(materialize(
            counted.join(shorter, "head").join(last, "last").select(
                "lang", "n", phrase_key(F.col("head"), F.col("last")).alias("key"),
                F.concat_ws(" ", "text", "_word").alias("text"), "f",
                F.concat("words", F.array("last")).alias("words"), F.concat("lefts", F.array("f")).alias("lefts"),
            ),
            "frequent-phrases",
        ))
    return found


def without_first(count: Column) -> Column:
    """The key of a phrase's words after the first ``count``."""
    rest = F.slice("words", count + 1, F.size("words") - count)
    return F.aggregate(rest, F.lit(0).cast("bigint"), phrase_key)


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with ``score`` and the counts ``l`` and ``r`` of their weakest cut."""
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    cuts = phrases.withColumn("cut", cut).select(
        "key", "f", "n", "cut", F.get("lefts", F.col("cut") - 1).cast("decimal(19,0)").alias("l"),
        without_first(F.col("cut")).alias("rest"),
    ).join(counts.select(F.col("key").alias("rest"), F.col("f").cast("decimal(19,0)").alias("r")), "rest")
    # Products of three counts need more than 64 bits; the score is at most 1000 * n.
    score = F.expr("(1000bd * f * n) div (l * r)").alias("score")
    weakest = cuts.select("key", score, "cut", "l", "r").groupBy("key").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("_cut")
    )
    return phrases.join(weakest, "key").select(
        "lang", "text", "f", "n", "key", "_cut.score", F.col("_cut.l").cast("bigint").alias("l"),
        F.col("_cut.r").cast("bigint").alias("r"),
    )


def best_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, best: int = 2000,
                 covered: int = 100) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of the ``best`` phrases per language.

    Texts are lower-cased (A-Z) and split into pieces at ``. , ; : ! ?`` and line
    breaks, and into words at spaces and tabs.  ``a`` counts the places of a
    phrase of two to five words, ``n`` all words of the language.  Cut in two,
    its parts occur ``l`` and ``r`` times; the cut with the smallest ``floor(1000 *
    a * n / (l * r))`` gives the score, of equal ones the first.  Phrases with
    fewer than ``least`` places do not count, and neither do those found inside a
    longer phrase in ``covered`` percent of their places or more.  Equal scores
    are ordered by ``a``, then by phrase.

    A null text counts as empty and a null language as ``und``.  Repeated rows
    count as often as they occur.  An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(docs[lang].cast("string"), F.lit("und")).alias("lang"), docs[text].alias("text"))
    found = frequent_phrases(texts, least)
    counts = reduce(DataFrame.unionByName, found).select("key", "f")
    phrases = reduce(DataFrame.unionByName, found[1:])
    # A phrase inside a longer one is also inside one that is longer by one word.
    inside = reduce(DataFrame.unionByName, found[2:]).select(
        F.explode(F.array(F.aggregate(F.slice("words", F.lit(1), F.size("words") - 1), F.lit(0).cast("bigint"), phrase_key),
                          without_first(F.lit(1)))).alias("key"), "f",
    )
    hidden = materialize(
        inside.groupBy("key").agg(F.max("f").alias("_longer")).join(counts, "key")
        .filter(F.col("_longer") * 100 >= F.col("f") * covered).select("key"),
        "hidden",
    )

    first = F.get("lefts", F.lit(0))
    wave = F.floor(F.log(first / least) / float(np.log(WAVE_FACTOR))).cast("int")
    frontier = phrases.withColumn("wave", wave).withColumn("bound", F.expr("1000 * n div lefts[0]"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "text")
    top = None
    for turn in range(1 + (frontier.agg(F.max("wave")).first()[0] or 0)):
        turned = frontier.filter(F.col("wave") == turn)
        if top is not None:
            # A language is settled for words that cannot reach its last phrase.
            settled = top.filter(F.col("rank") == best).select("lang", F.col("score").alias("_last"))
            turned = turned.join(settled, "lang", "left").filter("_last is null or bound >= _last")
        grown = scored(turned.join(hidden, "key", "left_anti"), counts)
        grown = grown.select("lang", "text", "f", "l", "r", "n", "score")
        every = grown if top is None else grown.unionByName(top.drop("rank"))
        top = materialize(
            every.withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= best),
            "best-phrases",
        )
    return top.select("lang", "rank", F.col("text").alias("phrase"), F.col("f").alias("a"), "l", "r", "n", "score")
