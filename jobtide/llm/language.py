"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of every labelled text; the counts are summed by
Spark, and only the finished table (languages by buckets) reaches the driver.
Scoring broadcasts the log-probability matrix and adds up one row per distinct
n-gram of a text, times its count, a bounded number of rows at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.rows import per_text
from jobtide.llm.words import slices, sums_by_text
from jobtide.session import ship_package

UNKNOWN = "und"
SIZES = (2, 3)
BUCKETS = 1 << 15
# The matrix holds one row per bucket and one column per language.
MAX_LANGUAGES = 500
# Numbers in one piece of the rows that scoring adds up.
CELLS = 1 << 22
_LAST = 0x110000
_tables = {}


def letters_table() -> np.ndarray:
    """Of every code point its lower-case form if it is a letter, else 32."""
    if not _tables:
        plain = np.full(_LAST, 32, np.uint32)
        for code in range(_LAST):
            char = chr(code)
            if char.isalpha():
                low = char.lower()
                plain[code] = ord(low) if len(low) == 1 else code
        _tables["plain"] = plain
    return _tables["plain"]


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(buckets, cuts, letters)``: hashed n-grams of each text and its number of letters.

    Runs of characters that are no letters count as one space; an n-gram never
    spans two texts.
    """
    plain = letters_table()
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    heads = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=heads[1:])
    ends = heads[offsets]
    chars = plain[codes]
    keep = chars != 32
    letters = sums_by_text(keep.astype(np.int64), ends)
    keep[1:] |= chars[:-1] != 32
    keep[ends[:-1][ends[:-1] < len(codes)]] = True
    at = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(keep, out=at[1:])
    chars, cuts = chars[keep], at[ends]
    end_of_text = np.repeat(cuts[1:], np.diff(cuts))
    buckets = np.full((len(chars), len(SIZES)), BUCKETS, np.int32)
    value = np.zeros(len(chars), np.uint32)
    for size in range(1, max(SIZES) + 1):
        n = len(chars) - size + 1
        if n <= 0:
            break
        value = value[:n] * np.uint32(0x01000193) + chars[size - 1 :]
        if size in SIZES:
            whole = np.arange(n) + size <= end_of_text[:n]
            spread = (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * size)
            buckets[:n, SIZES.index(size)] = np.where(whole, spread >> np.uint32(17), BUCKETS)
    return buckets, cuts, letters


class LanguageModel:
    """Languages and the log probability of each n-gram bucket in each of them."""

    def __init__(self, languages: list[str], log_probs: np.ndarray, priors: np.ndarray):
        self.languages, self.priors = languages, priors
        self.log_probs = log_probs.astype(np.float32)

    def totals(self, buckets: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Log probability of each text, whose n-grams are ``buckets[cuts[i]:cuts[i + 1]]``, in each language."""
        text = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        pairs = (text[:, None] * (BUCKETS + 1) + buckets).ravel()
        pairs, counts = np.unique(pairs[pairs % (BUCKETS + 1) < BUCKETS], return_counts=True)
        text, bucket = np.divmod(pairs, BUCKETS + 1)
        out = np.tile(self.priors, (len(cuts) - 1, 1))
        step = max(1, CELLS // len(self.languages))
        for at in range(0, len(pairs), step):
            mine = text[at : at + step]
            heads = np.flatnonzero(np.append(True, mine[1:] != mine[:-1]))
            rows = self.log_probs[bucket[at : at + step]] * counts[at : at + step, None]
            out[mine[heads]] += np.add.reduceat(rows, heads, axis=0)
        return out


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the n-grams of all rows with a language; rows without one are left out."""
    ship_package(labelled.sparkSession)

    def count(batches):
        totals = {}
        for batch in batches:
            labels = batch.column(0).dictionary_encode()
            codes = labels.indices.to_numpy(zero_copy_only=False)
            names = labels.dictionary.to_pylist()
            for first, data, offsets in slices(batch.column(1)):
                buckets, cuts, _ = ngrams(data, offsets)
                code = np.repeat(codes[first : first + len(offsets) - 1], np.diff(cuts))
                cell = (code[:, None] * (BUCKETS + 1) + buckets).ravel()
                table = np.bincount(cell, minlength=len(names) * (BUCKETS + 1)).reshape(len(names), -1)
                for i in np.unique(codes[first : first + len(offsets) - 1]).tolist():
                    totals[names[i]] = totals.get(names[i], 0) + table[i, :BUCKETS]
        for name, table in totals.items():
            some = np.flatnonzero(table)
            some = some if len(some) else np.zeros(1, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(some)), pa.array(some), pa.array(table[some])], names=["lang", "bucket", "n"]
            )

    rows = labelled.filter(F.col(lang).isNotNull()).select(F.col(lang).cast("string"), F.col(text))
    sums = rows.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")
    ).groupBy("lang").agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("counts"))
    found = sums.limit(MAX_LANGUAGES + 1).toArrow().sort_by("lang")
    if found.num_rows > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages: is this a column of language codes?")
    counts = np.zeros((BUCKETS, found.num_rows))
    for i in range(found.num_rows):
        counts[found["buckets"][i].values.to_numpy(), i] = found["counts"][i].values.to_numpy()
    smooth = counts + 0.5
    totals = counts.sum(axis=0) + 1
    return LanguageModel(
        found["lang"].to_pylist(), np.log(smooth / smooth.sum(axis=0)), np.log(totals / totals.sum())
    )


def predict(docs: DataFrame, model: LanguageModel, text: str = "text", keep=("doc_id",)) -> DataFrame:
    """``row`` (a struct of the ``keep`` columns), ``lang_pred`` and ``score``, its probability.

    A text that is null or has no letter gets ``und`` and score 0, as does
    every text when the model knows no language.  Of equally likely languages
    the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)

        def score(texts):
            best = np.full(len(texts), len(names) - 1)
            score = np.zeros(len(texts))
            for first, data, offsets in slices(texts) if model.languages else ():
                buckets, cuts, letters = ngrams(data, offsets)
                total = model.totals(buckets, cuts)
                chance = np.exp(total - total.max(axis=1, keepdims=True))
                rows = np.flatnonzero(letters > 0)
                best[first + rows] = chance[rows].argmax(axis=1)
                score[first + rows] = 1 / chance[rows].sum(axis=1)
            return pa.array(names[best], pa.string()), pa.array(score)

        return score

    return per_text(docs, text, keep, "lang_pred string, score double", prepare)


def without_unknown(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in a language the model can name, with all their columns.

    A model that knows no language cannot tell texts apart, so all with a letter stay.
    """
    if not model.languages:
        return docs.filter(docs[text].rlike(r"\p{L}"))
    return predict(docs, model, text, docs.columns).filter(F.col("lang_pred") != UNKNOWN).select("row.*")
