"""Near-duplicate embeddings: sign hashing in several tables, then exact cosines.

The signs of a vector's products with ``BITS`` random hyperplanes file it once
in each of ``TABLES`` tables, and only vectors of one file are compared.  Two
vectors at cosine 0.98 agree on one hyperplane with probability 0.936, so they
share a file in at least one table with probability 0.9997; closer pairs are
missed even less often.  A pair counts in the first table in which it meets,
so every link is counted once without listing links.

Equal vectors are compared once, with their number: copies cost nothing more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ShortType, StructField, StructType

from jobtide.llm.components import connected
from jobtide.llm.groups import Forest, deal_pairs, whole_groups
from jobtide.session import materialize, ship_package

BITS, TABLES = 14, 16
GROUP_ROWS = 2000
STEP_ROWS = 4096


def matrix(vectors) -> np.ndarray:
    """Rows of a list column in double precision, padded with zeros to one length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    n = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(n), int(n.max(initial=0))))
    out[np.arange(out.shape[1]) < n[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def unit_rows(vectors) -> np.ndarray:
    rows = matrix(vectors)
    # Scaling by the largest component first keeps the squares finite and above zero.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def table_keys(units: np.ndarray) -> np.ndarray:
    """One file number per table for each row."""
    planes = np.random.default_rng(98).standard_normal((units.shape[1], TABLES * BITS))
    signs = (units @ planes > 0).reshape(len(units), TABLES, BITS)
    return (signs @ (1 << np.arange(BITS))).astype(np.int16)


def links_in_groups(table: pa.Table, least: float) -> tuple[np.ndarray, Forest]:
    """Per row the weight of the rows linked to it here first, and the connected rows."""
    group, block, alone, turn, weight = (
        table.column(name).to_numpy() for name in ("pair_group", "block", "alone", "turn", "weight")
    )
    units, keys = unit_rows(table.column("vector")), matrix(table.column("keys")).astype(np.int16)
    links, forest = np.zeros(len(group), np.int64), Forest(len(group))
    earlier = np.arange(TABLES) < turn[:, None]
    left, step = np.arange(len(group)), 0
    while len(left):
        step += 1
        left = left[left + step < len(group)]
        left = left[group[left] == group[left + step]]
        for part in np.array_split(left, len(left) // STEP_ROWS + 1):
            a, b = part, part + step
            ask = alone[a] | (block[a] != block[b])
            a, b = a[ask], b[ask]
            first = ~((keys[a] == keys[b]) & earlier[a]).any(axis=1)
            a, b = a[first], b[first]
            near = np.einsum("ij,ij->i", units[a], units[b]) >= least
            a, b = a[near], b[near]
            links[a] += weight[b]
            links[b] += weight[a]
            forest.link(a, b)
    return links, forest


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 least: float = 0.98) -> DataFrame:
    """``key, n_links, component_id`` for every row of ``vectors``.

    Rows link when their labels are equal and their cosine is at least
    ``least``.  A row with a null label, or whose vector is null, empty, zero
    or holds a null or non-finite component, links with nothing; neither do
    vectors of different length.  ``component_id`` is the smallest key
    reachable by links, the row itself included.
    """
    ship_package(vectors.sparkSession)
    column = vectors[vector].cast("array<double>")
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    sound = F.coalesce(
        vectors[label].isNotNull() & finite & F.exists(column, lambda x: x != 0), F.lit(False)
    )
    # Equal vectors of one label share a pair of hashes.
    same = F.when(sound, F.struct(F.xxhash64(vectors[label], column), F.hash(column, vectors[label])))
    rows = materialize(vectors.select(
        vectors[key].alias("key"), vectors[label].alias("label"), vectors[vector].alias("vector"), same.alias("same")
    ), "vectors")
    distinct = rows.filter("same is not null").groupBy("same").agg(
        F.min("key").alias("member"), F.count("*").alias("weight"),
        F.first("vector").alias("vector"), F.first("label").alias("label"),
    )
    fields = distinct.select("member", "weight", "vector", F.xxhash64("label", F.size("vector")).alias("of"))

    with_keys = StructType([*fields.schema.fields, StructField("keys", ArrayType(ShortType()))])

    def file(batches):
        for batch in batches:
            keys = table_keys(unit_rows(batch.column(2))) if batch.num_rows else np.zeros((0, TABLES), np.int16)
            lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * TABLES, keys.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "keys"])

    filed = materialize(fields.mapInArrow(file, with_keys), "files")
    tables = filed.select("*", F.posexplode("keys").alias("turn", "_file")).withColumn(
        "file", F.xxhash64("of", "turn", "_file")
    )
    dealt = deal_pairs(tables, "file", "member", GROUP_ROWS).select(
        "pair_group", "block", "alone", "turn", "weight", "member", "vector", "keys"
    ).repartition("pair_group").sortWithinPartitions("pair_group")

    def compare(batches):
        for table in whole_groups(batches, "pair_group"):
            links, forest = links_in_groups(table, least)
            linked = np.flatnonzero(links)
            member = table.column("member").combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [member.take(pa.array(linked)), member.take(pa.array(forest.root[linked])), pa.array(links[linked])],
                names=["a", "b", "links"],
            )

    kind = fields.schema["member"].dataType.simpleString()
    found = materialize(dealt.mapInArrow(compare, f"a {kind}, b {kind}, links bigint"), "near-vectors")
    counted = found.groupBy(F.col("a").alias("member")).agg(F.sum("links").alias("links"))
    sets = connected(found.select("a", "b")).withColumnRenamed("node", "member")
    members = (
        distinct.select("same", "member", "weight").join(counted, "member", "left").join(sets, "member", "left")
        .select("same", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "member").alias("component_id"))
    )
    return rows.join(members, "same", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
    )
