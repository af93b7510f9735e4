"""Hard negatives: rows of other labels that score high, yet well below a positive.

Scores are inner products of whole numbers.  Every vector is stored with the
mean and the deviation of its segments, first of few long segments, then of many
short ones.  For two vectors and one segment, the product of the means plus or
minus the product of the deviations encloses the segment's share of the score.
Sums of these bounds discard most rows; the finer segments discard most of the
rest, and only what is left is multiplied out exactly.

Anchors and rows are dealt into blocks.  Each pair of blocks is one task, which
holds two blocks and returns its best few rows per anchor; their union is then
ranked.  So every anchor meets every row once, and no task grows with the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.vectors import matrix
from jobtide.session import materialize, ship_package

SEGMENTS = (8, 32)
ANCHOR_ROWS, BLOCK_ROWS = 4096, 8192


def summaries(values: np.ndarray) -> np.ndarray:
    """Scaled mean and deviation of each vector's segments, level after level.

    Both are multiplied by the root of the segment's length, so that plain
    products of them add up to bounds of the score.
    """
    columns = []
    for count in SEGMENTS:
        for part in np.array_split(values, count, axis=1):
            root = np.sqrt(part.shape[1])
            mean = part.mean(axis=1) if part.shape[1] else np.zeros(len(part))
            columns += [mean * root, np.sqrt(((part - mean[:, None]) ** 2).sum(axis=1))]
    return np.stack(columns, axis=1)


def level_columns(level: int) -> tuple[slice, slice]:
    """Where ``summaries`` keeps the means and the deviations of one level."""
    first = 2 * sum(SEGMENTS[:level])
    last = first + 2 * SEGMENTS[level]
    return slice(first, last, 2), slice(first + 1, last, 2)


class Block:
    """Rows of one block: ids in ascending order, labels, values and summaries."""

    def __init__(self, table: pa.Table):
        order = np.argsort(table.column("id").to_numpy(), kind="stable")
        self.id, self.label = (table.column(name).to_numpy()[order] for name in ("id", "label"))
        self.values = matrix(table.column("values"))[order]
        parts = matrix(table.column("summary"))[order]
        self.levels = [tuple(np.ascontiguousarray(parts[:, c]) for c in level_columns(i)) for i in range(len(SEGMENTS))]
        self.norm = np.sqrt((self.values**2).sum(axis=1))
        self.longest = self.norm.max(initial=0)

    def bounds(self, rows, level: int, of: "Block", at: int) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of ``rows`` with row ``at`` of another block."""
        (means, spreads), (mean, spread) = self.levels[level], (part[at] for part in of.levels[level])
        middle, reach = means[rows] @ mean, spreads[rows] @ spread
        # Rounding in these sums is far below this share of the largest possible score.
        reach += 1e-9 * self.norm[rows] * of.norm[at] + 1e-6
        return middle - reach, middle + reach

    def may_rank(self, rows: np.ndarray, bounds, of: "Block", at: int, k: int, low: int, high: int) -> np.ndarray:
        """Those of ``rows`` that the bounds let be among the ``k`` best scores from ``low`` to ``high``.

        ``bounds`` are those of the first level, which all ranges of an anchor share.
        """
        for level in range(len(SEGMENTS)):
            if len(rows) <= k:
                break
            least, most = self.bounds(rows, level, of, at) if level else bounds
            sure = least[(least >= low) & (most <= high)]
            enough = np.partition(sure, len(sure) - k)[len(sure) - k] if len(sure) >= k else low
            rows = rows[(most >= max(low, enough)) & (least <= high)]
        return rows

    def best(self, rows: np.ndarray, of: "Block", at: int, k: int, ranges: list) -> list:
        """For each range the ``k`` best of ``rows``, ties by id, and their scores."""
        bounds, open_ = self.bounds(rows, 0, of, at), np.zeros(len(self.id), bool)
        for part in ranges:
            open_[self.may_rank(rows, bounds, of, at, k, part["low"], part["high"])] = True
        rows = np.flatnonzero(open_)
        # Floating point multiplies whole numbers exactly while every sum stays below 2**53.
        kind = float if self.longest * of.longest < 2**53 else np.int64
        scores = (self.values.astype(kind, copy=False)[rows] @ of.values[at].astype(kind)).astype(np.int64)
        out = []
        for part in ranges:
            fits = np.flatnonzero((scores >= part["low"]) & (scores <= part["high"]))
            if len(fits) > k:
                # Rows that tie with the last place stay until the ids decide.
                fits = fits[scores[fits] >= np.partition(scores[fits], len(fits) - k)[len(fits) - k]]
            fits = fits[np.argsort(-scores[fits], kind="stable")[:k]]
            out.append((rows[fits], scores[fits]))
        return out


def prepared(vectors: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """``id, label, values, summary`` of the rows that take part; one row per id."""
    ship_package(vectors.sparkSession)
    column = vectors[vector].cast("array<double>")
    whole = F.transform(column, lambda x: F.floor(x * scale))
    # Within this bound no sum of products can leave the range of 64 bits.
    power = F.aggregate(column, F.lit(0.0), lambda total, x: total + x * x * scale * scale)
    sound = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & (power < 2.0**61)
    rows = vectors.filter(vectors[key].isNotNull() & vectors[label].isNotNull() & sound).select(
        vectors[key].cast("bigint").alias("id"), F.struct(vectors[label].cast("bigint").alias("label"),
                                                         whole.alias("values")).alias("row")
    ).groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    width = rows.agg(F.coalesce(F.max(F.size("values")), F.lit(0))).first()[0]
    filled = F.concat("values", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("values")))

    def summarise(batches):
        for batch in batches:
            parts = summaries(matrix(batch.column(2)))
            offsets = np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1]
            lists = pa.ListArray.from_arrays(offsets, parts.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["id", "label", "values", "summary"])

    stored = rows.select("id", "label", filled.alias("values")).mapInArrow(
        summarise, "id bigint, label bigint, values array<bigint>, summary array<double>"
    )
    return materialize(stored, "summarised")


def search(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, positive_id, row_id, score``: each block's best rows for every anchor and score range.

    ``anchors`` carry ``ranges``, a list of ``(positive_id, low, high)``.  Rows
    of the anchor's own label are searched with ``same_label``, others without.
    """
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    groups = max(1, -(-anchors.count() // ANCHOR_ROWS))
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    turn = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups)).cast("int")
    dealt_rows = rows.select("*", own.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("turn"))
    # Anchors are rows of the same table; new columns tell the two apart.
    dealt_anchors = anchors.toDF(*anchors.columns).select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                   turn.alias("turn"))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [[], [], [], []]
        if asked.num_rows and held.num_rows:
            asking, block = Block(asked), Block(held)
            order = np.argsort(asked.column("id").to_numpy(), kind="stable")
            ranges = asked.column("ranges").to_pylist()
            for at, (anchor, label) in enumerate(zip(asking.id, asking.label)):
                fits = (block.label == label) == same_label
                others = np.flatnonzero(fits & (block.id != anchor))
                asked_for = ranges[order[at]]
                for part, (best, scores) in zip(asked_for, block.best(others, asking, at, k, asked_for)):
                    found[0].append(np.full(len(best), anchor))
                    found[1].append(np.full(len(best), part["positive_id"]))
                    found[2].append(block.id[best])
                    found[3].append(scores)
        columns = [np.concatenate([np.zeros(0, np.int64), *part]).astype(np.int64) for part in found]
        return pa.table(dict(zip(["anchor_id", "positive_id", "row_id", "score"], columns)))

    return dealt_anchors.groupBy("block", "turn").cogroup(dealt_rows.groupBy("block", "turn")).applyInArrow(
        compare, "anchor_id bigint, positive_id bigint, row_id bigint, score bigint"
    )


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows per anchor and positive over all blocks, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
         scale: int = 256, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90)) -> DataFrame:
    """The best ``negatives`` rows of other labels for every anchor and positive.

    Components are multiplied by ``scale`` and rounded down; a score is the
    inner product.  An anchor's positives are the ``positives`` best other rows
    of its label.  A negative scores from ``share[0]`` to ``share[1]`` hundredths
    of the positive.  Equal scores are ordered by the smaller key.

    Rows with a null key, label or vector, with a null or non-finite component,
    or so long that scores could leave 64 bits take no part.  A shorter vector
    counts as filled up with zeros.  Of rows with one key, the one with the
    smallest label and vector counts.  Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``; empty for an empty table.
    """
    rows = prepared(vectors, key, vector, label, scale)
    chosen = vectors.filter(is_anchor).select(vectors[key].cast("bigint").alias("id")).distinct()
    anchors = rows.join(chosen, "id", "left_semi")
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("positive_id"), F.lit(-2**62).alias("low"),
                             F.lit(2**62).alias("high")))
    best = materialize(ranked(search(anchors.withColumn("ranges", whole), rows, positives, True), positives), "positives")
    # Whole scores from ceil(low) to floor(high) are exactly those within the shares.
    low, high = (F.col("score").cast("decimal(38,0)") * edge for edge in share)
    ranges = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(
        F.col("row_id").alias("positive_id"), F.ceil(low / 100).cast("bigint").alias("low"),
        F.floor(high / 100).cast("bigint").alias("high"),
    )).alias("ranges"))
    found = ranked(search(anchors.join(ranges, "id"), rows, negatives, False), negatives)
    scores = best.select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("row_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
