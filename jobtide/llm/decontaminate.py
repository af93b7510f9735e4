"""Find and remove benchmark passages in training documents.

Every window of ``window_words`` consecutive words of a benchmark item is
hashed; an item with fewer words is one window.  The sorted hashes are
broadcast and every window of every document is looked up.  A hit is verified
word by word, so a hash collision marks nothing.

The broadcast is bounded: a benchmark with more than ``BLOCK_WINDOWS`` pairs
of window and item is cut into blocks, and the documents are scanned once per
block.  What a scan finds is written before the next one, so only one block is
in memory at a time.

Words are runs of ASCII letters, digits and non-ASCII characters with A-Z
lower-cased.  A null or empty text has no words: such a document is clean and
such an item matches nothing.  Repeated documents are judged one by one; items
that share a window are all reported; an empty benchmark leaves every document
clean.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtide.llm.words import LETTERS_DIGITS, Words, find_words, run_hashes, slices
from jobtide.session import discard, materialize, ship_package

BLOCK_WINDOWS = 1_000_000
# A bitmap over the leading 24 bits of the hashes turns most document windows
# away before the search in the sorted hashes.
_GATE_SHIFT = np.uint64(40)


def windows_of(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``length`` words inside one text."""
    last_of_text = np.repeat(words.cuts[1:], words.counts)
    first = np.flatnonzero(np.arange(len(hashes)) + length <= last_of_text)
    return first, run_hashes(hashes, first, first + length)


def benchmark_windows(items: DataFrame, item: str, text: str, window_words: int) -> DataFrame:
    """``length, hash, words, items``: each distinct window with the items that hold it."""
    ship_package(items.sparkSession)
    names = ["item", "length", "hash", "words"]

    def run(batches):
        for batch in batches:
            for first_row, data, offsets in slices(batch.column(1)):
                words = find_words(data, offsets, LETTERS_DIGITS)
                hashes, lengths = words.hashes(), np.minimum(words.counts, window_words)
                for length in np.unique(lengths[lengths > 0]).tolist():
                    first, found = windows_of(words, hashes, length)
                    row = np.searchsorted(words.cuts, first, "right") - 1
                    own = lengths[row] == length
                    first, found, row = first[own], found[own], row[own]
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(row + first_row)),
                        pa.array(np.full(len(first), length, np.int32)),
                        pa.array(found.view(np.int64)),
                        pa.array([words.text(i, i + length) for i in first], pa.binary()),
                    ], names=names)

    rows = items.select(F.col(item).cast("string"), F.col(text).alias("_text"))
    found = rows.mapInArrow(run, "item string, length int, hash bigint, words binary")
    return found.groupBy("length", "hash", "words").agg(F.collect_set("item").alias("items"))


class WindowSet:
    """Windows of one length, searchable by hash."""

    def __init__(self, table: pa.Table):
        hashes = table.column("hash").to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.words = table.column("words").combine_chunks().take(pa.array(order))
        self.items = table.column("items").combine_chunks().take(pa.array(order))

    def hits(self, words: Words, hashes: np.ndarray, length: int, gate: np.ndarray):
        """``(first word, items)`` of every window of ``words`` that is in the set."""
        first, found = windows_of(words, hashes, length)
        passed = gate[found >> _GATE_SHIFT]
        first, found = first[passed], found[passed]
        low = np.searchsorted(self.hashes, found, "left")
        high = np.searchsorted(self.hashes, found, "right")
        for i in np.flatnonzero(high > low).tolist():
            said = words.text(first[i], first[i] + length)
            for row in range(low[i], high[i]):
                if self.words[row].as_py() == said:
                    yield int(first[i]), self.items[row].as_py()

    def gate(self) -> np.ndarray:
        out = np.zeros(1 << 24, bool)
        out[self.hashes >> _GATE_SHIFT] = True
        return out


def find_passages(docs: DataFrame, benchmark: DataFrame, keep=("doc_id",), text: str = "text",
                  item: str = "item_id", item_text: str = "text", window_words: int = 10,
                  block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """``row, n_words, spans, items`` for every row of ``docs``.

    ``row`` is a struct of the ``keep`` columns.  ``spans`` are the merged
    ranges of words (``first`` to ``last``, both included, from 0) covered by
    benchmark windows; ``items`` are the ids, as strings, of the items whose
    windows occur, sorted.
    """
    spark = docs.sparkSession
    windows = materialize(benchmark_windows(benchmark, item, item_text, window_words), "windows")
    total = windows.agg(F.sum(F.size("items") + 1)).first()[0] or 0
    blocks = max(1, -(-total // block_windows))
    found = docs.select(
        F.struct(*[docs[name] for name in keep]).alias("row"), F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<struct<first:int,last:int>>").alias("spans"),
        F.array().cast("array<string>").alias("items"), docs[text].alias("text"),
    )
    for block in range(blocks):
        part = windows.filter(F.pmod(F.xxhash64("hash"), F.lit(blocks)) == block).toArrow()
        sets = {
            n: WindowSet(part.filter(pc.equal(part.column("length"), n)))
            for n in part.column("length").unique().to_pylist()
        }
        # The last scan has no further use for the texts.
        last = block + 1 == blocks
        fields = found.schema.fields[:-1] if last else found.schema.fields
        shared = spark.sparkContext.broadcast(sets)
        scanned = found.mapInArrow(_scanner(shared, [f.name for f in fields]), StructType(fields))
        if last:
            return scanned
        before, found = found, materialize(scanned, "scanned")
        shared.unpersist()
        if block:
            discard(before)


def _scanner(shared, names: list[str]):
    """A function over Arrow batches that adds the hits of one block of windows."""
    span = pa.struct([("first", pa.int32()), ("last", pa.int32())])

    def run(batches):
        sets = shared.value
        gates = {length: known.gate() for length, known in sets.items()}
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            spans, items = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for first_row, data, offsets in slices(batch.column(4)):
                words = find_words(data, offsets, LETTERS_DIGITS)
                counts[first_row : first_row + len(offsets) - 1] = words.counts
                hashes, hits = words.hashes(), {}
                for length, known in sets.items():
                    for start, holders in known.hits(words, hashes, length, gates[length]):
                        row = int(np.searchsorted(words.cuts, start, "right")) - 1
                        hits.setdefault(row, []).append((start - int(words.cuts[row]), length, holders))
                for row, found in hits.items():
                    at = first_row + row
                    ranges = [(s["first"], s["last"]) for s in spans[at]]
                    spans[at] = merge_ranges(ranges + [(a, a + n - 1) for a, n, _ in found])
                    items[at] = sorted({*items[at], *(name for *_, holders in found for name in holders)})
            columns = [batch.column(0), pa.array(counts), pa.array(spans, pa.list_(span)),
                       pa.array(items, pa.list_(pa.string())), batch.column(4)]
            yield pa.RecordBatch.from_arrays(columns[: len(names)], names=names)

    return run


def merge_ranges(ranges: list[tuple[int, int]]) -> list[dict]:
    """Overlapping and adjacent ranges joined, in order."""
    out = []
    for first, last in sorted(ranges):
        if out and first <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], last)
        else:
            out.append({"first": first, "last": last})
    return out


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with all their columns."""
    found = find_passages(docs, benchmark, docs.columns, **options)
    return found.filter(F.size("spans") == 0).select("row.*")
