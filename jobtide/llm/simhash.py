"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds one bit per position of a 64-bit hash, set where more than
half of a text's word shingles have it set.  Fingerprints that differ in few
bits are linked, and linked documents form one group.

Finding links: a distance of at most ``max_bits`` leaves some blocks of the
fingerprint untouched, so each fingerprint is filed under every combination of
``agree`` of its ``blocks`` blocks, and only fingerprints of one file are
compared.  Inside a file a table of Hamming distances to fixed reference
fingerprints (pivots) does the work: two fingerprints whose distances to any
pivot differ by more than ``max_bits`` cannot be that close.  Rows are sorted
by the first pivot's distance, so a comparison stops as soon as that
difference is too large; the other pivots discard most of the rest, and the
survivors are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.components import connected
from jobtide.llm.groups import Forest, deal_pairs, whole_groups
from jobtide.llm.rows import per_text
from jobtide.llm.words import LOWER, NON_SPACE, find_words, slices
from jobtide.session import materialize

PIVOTS = np.random.default_rng(64).integers(0, 2**64, 12, dtype=np.uint64)
GROUP_ROWS = 4000


def majority_bits(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Per text, the bits set in more than half of its hashes ``[cuts[i]:cuts[i + 1]]``."""
    some = np.flatnonzero(np.diff(cuts) > 0)
    out = np.zeros(len(cuts) - 1, np.uint64)
    if not len(some):
        return out
    n = np.diff(cuts)[some]
    for bit in range(32):
        # Two bits at a time: each half of the word counts one of them.
        both = (hashes >> np.uint64(bit)) & np.uint64(0x0000000100000001)
        count = np.add.reduceat(both, cuts[some])
        for half in (0, 32):
            is_set = 2 * ((count >> np.uint64(half)) & np.uint64(0xFFFFFFFF)).astype(np.int64) > n
            out[some] |= is_set.astype(np.uint64) << np.uint64(bit + half)
    return out


def fingerprints_of(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> np.ndarray:
    """SimHash fingerprint of each text of a slice."""
    words = find_words(data, offsets, NON_SPACE)
    # Lower-cased copy in which exactly one space follows each word.
    keep = NON_SPACE[data]
    gaps = words.ends[words.ends < len(data)]
    keep[gaps] = True
    at = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=at[1:])
    plain = np.where(NON_SPACE[data], LOWER[data], 32).astype(np.uint8)[keep].tobytes()
    # A text with fewer words than a shingle is one shingle as a whole.
    n = np.diff(words.cuts)
    shingles = np.where(n > 0, np.maximum(n - shingle_words + 1, 1), 0)
    cuts = np.concatenate([[0], np.cumsum(shingles)])
    text = np.repeat(np.arange(len(n)), shingles)
    first = words.cuts[text] + np.arange(cuts[-1]) - cuts[text]
    last = np.minimum(first + shingle_words, words.cuts[text + 1]) - 1
    starts = at[words.starts[first]].tolist()
    ends = (at[words.ends[last] - 1] + 1).tolist()
    parts = [plain[a:b] for a, b in zip(starts, ends)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), np.uint64, len(parts))
    return majority_bits(hashes, cuts)


def add_fingerprints(docs: DataFrame, text: str, shingle_words: int, keep=("doc_id",)) -> DataFrame:
    """``row`` (a struct of the ``keep`` columns) and ``fingerprint``, a signed 64-bit integer."""

    def prepare():
        def compute(texts):
            out = np.zeros(len(texts), np.uint64)
            for first, data, offsets in slices(texts):
                out[first : first + len(offsets) - 1] = fingerprints_of(data, offsets, shingle_words)
            return (pa.array(out.view(np.int64)),)

        return compute

    return per_text(docs, text, keep, "fingerprint bigint", prepare)


def filing_keys(fingerprint: str, blocks: int, agree: int):
    """One key per combination of ``agree`` blocks of the fingerprint."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, agree)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(i), F.col(fingerprint).bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def close_pairs(prints: np.ndarray, group: np.ndarray, block: np.ndarray, alone: np.ndarray, max_bits: int):
    """Indices of rows of one group within ``max_bits``; rows sorted by group and first pivot."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    left = np.arange(len(prints))
    step = 0
    while len(left):
        step += 1
        left = left[left + step < len(prints)]
        right = left + step
        near = (group[left] == group[right]) & (table[right, 0] - table[left, 0] <= max_bits)
        left, right = left[near], right[near]
        ask = alone[left] | (block[left] != block[right])
        a, b = left[ask], right[ask]
        fits = np.abs(table[a] - table[b]).max(axis=1, initial=0) <= max_bits
        a, b = a[fits], b[fits]
        close = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        yield a[close], b[close]


def fingerprint_links(prints: DataFrame, max_bits: int, blocks: int = 6) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_bits``.

    ``prints`` holds each fingerprint once.  Of a connected set inside one
    file, only links to its smallest row are returned, so the output is linear
    in the input; connectivity is exactly that of all close pairs.
    """
    agree = blocks - max_bits
    if agree < 1:
        raise ValueError("blocks must exceed max_bits: otherwise every block of a close pair may differ")
    filed = prints.select("fingerprint", F.explode(filing_keys("fingerprint", blocks, agree)).alias("file"))
    pivot = int(PIVOTS[0].astype(np.int64))
    dealt = deal_pairs(filed, "file", "fingerprint", GROUP_ROWS).select(
        "pair_group", "block", "alone", "fingerprint",
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(pivot))).alias("_d"),
    ).repartition("pair_group").sortWithinPartitions("pair_group", "_d", "fingerprint")

    def run(batches):
        for table in whole_groups(batches, "pair_group"):
            group, block, alone, signed = (
                table.column(name).to_numpy() for name in ("pair_group", "block", "alone", "fingerprint")
            )
            forest = Forest(len(signed))
            for a, b in close_pairs(signed.view(np.uint64), group, block, alone, max_bits):
                forest.link(a, b)
            linked = np.flatnonzero(forest.root != np.arange(len(signed)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed[linked]), pa.array(signed[forest.root[linked]])], names=["a", "b"]
            )

    return dealt.mapInArrow(run, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``key, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links of at most
    ``max_bits`` differing bits, the row itself included.  Null and empty
    texts have fingerprint zero and are linked like any other; repeated rows
    stay repeated; a group whose keys are all null has a null id.
    """
    marked = materialize(
        add_fingerprints(docs, text, shingle_words, [key]).select("row.*", "fingerprint"), "fingerprints"
    )
    prints = marked.groupBy("fingerprint").agg(F.min(key).alias("_least"))
    found = connected(fingerprint_links(prints.select("fingerprint"), max_bits))
    sets = prints.join(found, prints.fingerprint == found.node, "left").select(
        "fingerprint", "_least", F.coalesce("component", "fingerprint").alias("_set")
    )
    least = sets.groupBy("_set").agg(F.min("_least").alias("component_id"))
    groups = sets.join(least, "_set").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(key, "fingerprint", "component_id")


def one_per_group(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest key stays.

    Rows are told apart by a number of their own, so unrelated texts with one
    key all stay, and copies without a key are copies like any other.  A row
    without a key only stays if its group has none with one.
    """
    taken = {name.lower() for name in docs.columns}
    row, rank = (next(name for name in (base + "_" * i for i in range(len(taken) + 1)) if name not in taken)
                 for base in ("_row", "_rank"))
    # Written, because the numbers would change if the rows were read again.
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    order = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.col(row).alias("row"))
    groups = near_duplicate_groups(numbered.withColumn(rank, order), rank, **options)
    stay = groups.filter(F.col(rank) == F.col("component_id")).select(F.col(f"{rank}.row").alias(row))
    return numbered.join(stay, row, "left_semi").select(*docs.columns)
