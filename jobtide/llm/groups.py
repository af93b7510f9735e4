"""Compare rows that share a key without ever holding an unbounded group.

Rows reach Python sorted by key and are compared by array operations over
whole batches.  A group larger than a limit is dealt into blocks first, and
every pair of blocks becomes a group of its own: each pair of rows still meets
exactly once, in a task that holds at most two blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_pairs(rows: DataFrame, key: str, member: str, limit: int) -> DataFrame:
    """``rows`` with ``pair_group`` and ``block``, sorted by ``pair_group``.

    Two rows of one ``key`` meet in exactly one ``pair_group`` where their
    blocks are both present; rows of one block meet in the group marked
    ``alone``.  Groups of up to ``limit`` rows are one block.
    """
    large = (
        rows.groupBy(key).agg(F.count("*").alias("_n")).filter(F.col("_n") > limit)
        .select(key, F.ceil(F.col("_n") / limit).cast("int").alias("_blocks"))
    )
    blocks = F.coalesce("_blocks", F.lit(1))
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = rows.join(large, key, "left").withColumn(
        "block", F.pmod(F.xxhash64(F.col(member), F.lit(7)), blocks).cast("int")
    ).withColumn("_other", other)
    low, high = F.least("block", "_other"), F.greatest("block", "_other")
    return dealt.withColumn("alone", low == high).withColumn(
        "pair_group", F.when(F.col("_blocks").isNull(), F.col(key)).otherwise(F.xxhash64(key, low, high))
    ).drop("_blocks", "_other")


def whole_groups(batches, key: str):
    """Tables cut from sorted ``batches`` so that no group of ``key`` is split."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(values[1:] != values[:-1])
        if held and held[-1].column(held[-1].schema.get_field_index(key))[-1].as_py() != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        if len(changes):
            cut = int(changes[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


class Forest:
    """Connected groups of the rows of one batch, built link by link."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of ``a[i]`` and ``b[i]``; each group's root is its smallest row."""
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while True:
                up = self.root[self.root]
                if (up == self.root).all():
                    break
                self.root = up
