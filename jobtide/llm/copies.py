"""Exact duplicates by progressive refinement: length, then beginning, then whole text.

Texts count as equal when they are identical after every run of ASCII white
space became one space.  The first pass reads two numbers per text, its length
and a hash of its beginning.  A length that occurs once settles its text, and
so does a beginning that occurs once among the texts of its length.  Only texts
of the groups that are left are hashed whole, in a second pass.  That pass knows
them by a bitmap of bounded size, so no text is ever moved between machines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.operators import keyfilter
from jobtide.session import materialize

START_CHARACTERS = 256


def one_spaced(text: Column) -> Column:
    """``text`` with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def shared_starts(measured: DataFrame) -> DataFrame:
    """``_size, _start`` of every group of two or more texts.

    Equal texts are counted together before anything is moved.
    """
    starts = measured.groupBy("_size", "_start").agg(F.count("*").alias("_n"))
    starts = materialize(starts, "text-starts")
    lengths = starts.groupBy("_size").agg(F.sum("_n").alias("_of_size")).filter("_of_size > 1").select("_size")
    return starts.join(lengths, "_size", "left_semi").filter("_n > 1").select("_size", "_start")


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: dict[str, Column] | None = None
                ) -> DataFrame:
    """``key, keep_id, group_size, kept`` for every row of ``docs``, and the ``carry`` columns.

    ``keep_id`` is the smallest key of the rows with an equal text.  Exactly one
    row of each group has ``kept``; of repeated rows with that key, any one.  A
    null text counts as empty.  Rows without a key are kept only if no row of
    their group has one.  An empty table gives an empty result.
    """
    plain = one_spaced(docs[text])
    start = F.xxhash64(F.substring("_plain", 1, START_CHARACTERS))
    narrow = docs.select(
        docs[key].alias("_key"), plain.alias("_plain"),
        *[value.alias(f"_c{i}") for i, value in enumerate((carry or {}).values())],
    ).withColumn("_size", F.length("_plain")).withColumn("_start", start)
    shared = keyfilter.bitmap(shared_starts(narrow), F.col("_size"), F.col("_start"))
    whole = F.when(F.col("_open"), F.sha2("_plain", 256))
    rows = materialize(
        keyfilter.flag_possible(narrow, materialize(shared, "shared-starts"), "_open", F.col("_size"), F.col("_start"))
        .withColumn("_whole", whole).drop("_plain", "_size", "_start", "_open")
        .withColumn("_row", F.monotonically_increasing_id()),
        "copies",
    )
    carried = [F.col(f"_c{i}").alias(name) for i, name in enumerate(carry or {})]
    # Nulls last, so that a group is named by a key if it has one.
    order = F.struct(F.col("_key").isNull().alias("none"), F.col("_key").alias("key"), F.col("_row").alias("row"))
    # Written first, so that the join below has a stage of its own, where Spark splits hot groups.
    groups = materialize(
        rows.filter("_whole is not null").groupBy("_whole")
        .agg(F.min(order).alias("_first"), F.count("*").alias("_n")).filter("_n > 1"),
        "copy-groups",
    )
    # Settled rows stay out of the join, where they would all share the null key.
    alone = rows.filter("_whole is null").select(
        F.col("_key").alias(key), F.col("_key").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), *carried,
    )
    return rows.filter("_whole is not null").join(groups, "_whole", "left").select(
        F.col("_key").alias(key),
        F.when(F.col("_n").isNull(), F.col("_key")).otherwise(F.col("_first.key")).alias("keep_id"),
        F.coalesce("_n", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("_first.row") == F.col("_row"), F.lit(True)).alias("kept"), *carried,
    ).unionByName(alone)
