"""Cut a table into equal shards along a Hilbert curve over its metadata.

The curve visits the cells of a grid over source, language and text size so
that neighbours on the curve are neighbours in every dimension.  Documents in
curve order are cut into runs of equal bytes: each shard then spans a narrow
range of all three, and a reader that filters on any of them skips most files.

Copies of one text lie together, at the cell of their smallest source and
language.  A cut falls between two texts, never among the copies of one,
unless the copies make up more than a hundredth of a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.running import totals_before
from jobtide.session import materialize

DIMENSIONS = 3
GRID_BITS = 5


def curve_table() -> tuple[list[int], list[int]]:
    """The Hilbert curve in three dimensions as an automaton.

    A state is the corner where the curve enters a cube and the direction in
    which it leaves.  For each state and octant (flattened), the first list
    has the octant's position on the curve, the second the state inside it.
    """
    n, full = DIMENSIONS, (1 << DIMENSIONS) - 1

    def rotate(value: int, by: int) -> int:
        by %= n
        return ((value << by) | (value >> (n - by))) & full

    def entry(i: int) -> int:
        before = 2 * ((i - 1) // 2)
        return 0 if i == 0 else before ^ (before >> 1)

    def direction(i: int) -> int:
        odd = i if i % 2 else i - 1
        return 0 if i == 0 else ((~odd & (odd + 1)).bit_length() - 1) % n

    positions, states = [], []
    for state in range(n << n):
        corner, way = state // n, state % n
        for octant in range(1 << n):
            gray = rotate(octant ^ corner, n - (way + 1) % n)
            position = gray ^ (gray >> 1) ^ (gray >> 2)
            positions.append(position)
            states.append((corner ^ rotate(entry(position), way + 1)) * n + (way + direction(position) + 1) % n)
    return positions, states


def curve_index(coordinates: list[Column], bits: int = GRID_BITS) -> Column:
    """Position on the Hilbert curve of the cell with these ``bits``-wide coordinates."""
    positions, states = (F.array(*map(F.lit, values)) for values in curve_table())

    def step(acc, level):
        octant = sum(
            (F.getbit(value, level).cast("int") * (1 << i) for i, value in enumerate(coordinates)), F.lit(0)
        )
        at = acc["state"] * (1 << DIMENSIONS) + octant
        return F.struct(
            (acc["index"] * (1 << DIMENSIONS) + F.get(positions, at)).alias("index"), F.get(states, at).alias("state")
        )

    start = F.struct(F.lit(0).alias("index"), F.lit(0).alias("state"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)), start, step, lambda acc: acc["index"])


def share_before(rows: DataFrame, column: str, name: str) -> DataFrame:
    """For each value of ``column``, its place in ``0 .. 2**GRID_BITS - 1`` by the bytes before it."""
    sizes = rows.groupBy(column).agg(F.sum("bytes").alias("_bytes"))
    before = Window.orderBy(F.col(column).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    part = F.coalesce(F.sum("_bytes").over(before), F.lit(0)) / F.sum("_bytes").over(Window.partitionBy())
    return sizes.select(F.col(column).alias(f"_{column}"), F.floor(part * (1 << GRID_BITS)).cast("int").alias(name))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                  dimensions: tuple[str, str] = ("source", "lang")) -> DataFrame:
    """``key, size, text_crc32, digest, curve, shard, slot`` for every row of ``docs``.

    ``digest`` is a hash of the text and ``size`` its bytes plus 1; a null text counts like an empty one.
    ``slot`` numbers a shard's rows from 0 along the curve.  Null metadata
    sorts before all other values; repeated rows take neighbouring slots; an
    empty table gives no rows.
    """
    body = F.coalesce(docs[text], F.lit(""))
    rows = materialize(docs.select(
        docs[key].alias("key"), docs[dimensions[0]].cast("string").alias("source"),
        docs[dimensions[1]].cast("string").alias("lang"), (F.octet_length(body) + 1).cast("bigint").alias("size"),
        F.crc32(body).alias("text_crc32"), F.xxhash64(body).alias("digest"),
    ), "sizes")
    copies = rows.groupBy("digest", "size", "text_crc32").agg(
        F.count("*").alias("n"), F.sum("size").alias("bytes"), F.min("source").alias("source"), F.min("lang").alias("lang")
    )
    copies = materialize(copies, "texts")
    grid = copies
    for column in ("source", "lang"):
        places = share_before(copies, column, f"{column}_at")
        grid = grid.join(places, F.col(column).eqNullSafe(F.col(f"_{column}")))
    # Two steps of the grid for every doubling of the text.
    width = F.least(F.floor(2 * F.log2("size")).cast("int"), F.lit((1 << GRID_BITS) - 1))
    curve = curve_index([F.col("source_at"), F.col("lang_at"), width])
    texts = grid.select("digest", "size", "text_crc32", "n", "bytes", curve.alias("curve"),
                        F.shiftright("digest", 56).alias("part"))
    texts = totals_before(texts, ["curve", "part"], ["digest", "size", "text_crc32"],
                          {"bytes_before": F.col("bytes"), "rows_before": F.col("n")})
    # Copies of one text differ only in their key, and take their places in any order by it.
    rows = totals_before(
        rows.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(1024))), ["digest", "size", "text_crc32", "part"],
        ["key"], {"nth": F.lit(1)}, group=["digest", "size", "text_crc32"],
    )
    total = copies.agg(F.sum("bytes")).first()[0] or 1
    placed = rows.join(texts, ["digest", "size", "text_crc32"])
    whole = F.col("bytes") * (100 * shards) <= total
    at = F.col("bytes_before") + F.when(whole, 0).otherwise(F.col("nth") * F.col("size"))
    placed = materialize(placed.select(
        "key", "size", "text_crc32", "digest", "curve", F.floor(at * shards / total).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("nth")).alias("rank"),
    ), "shards")
    first = placed.groupBy("shard").agg(F.min("rank").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("key").alias(key), "size", "text_crc32", "digest", "curve", "shard",
        (F.col("rank") - F.col("_first")).alias("slot"),
    )


def sharded(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The columns of ``docs`` with ``shard`` and ``slot``, laid out along the curve.

    Rows that share a key and a text get the places of their copies in any
    order.  A column of ``docs`` named like a new one is replaced.
    """
    # One hash stands for key and text: the numbering and the join share one
    # shuffle of the texts by it.
    copy = Window.partitionBy("_row").orderBy(F.lit(0))
    places = assign_shards(docs, shards, key, text, **options).select(
        F.xxhash64(F.col(key), F.col("digest")).alias("_row"), "shard", "slot"
    ).withColumn("_copy", F.row_number().over(copy))
    rows = docs.select(
        F.struct(*[docs[name] for name in docs.columns if name not in ("shard", "slot")]).alias("row"),
        F.xxhash64(docs[key], F.xxhash64(F.coalesce(docs[text], F.lit("")))).alias("_row"),
    ).withColumn("_copy", F.row_number().over(copy))
    same = (rows["_row"] == places["_row"]) & (rows["_copy"] - places["_copy"] == 0)
    return rows.join(places, same).select("row.*", "shard", "slot").repartitionByRange(
        "shard", "slot").sortWithinPartitions("shard", "slot")
