"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents.  A document's virtual
finish time is the number of words its source has sent up to its end, divided
by the source's target.  Taking documents in order of finish time until the
budget is spent serves all sources in proportion to their targets at every
moment, so the mix can be cut anywhere.  A target above a source's size is met
by further passes over its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.running import totals_before
from jobtide.session import materialize

# The shuffled order of each source and the finish times are cut into cells.
# Both are uniform by construction, so each cell holds an even share of rows.
CELL_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, source: str, weights: list[float], share: float, passes: int) -> DataFrame:
    """``source, source_size, target`` with one row per source.

    Sources in code point order, null last, take ``weights`` in turn and
    divide ``share`` of all words by them.  A target stops at ``passes`` times
    its source's size; what is left over goes to the others by weight.  Filling
    sources in order of the level at which they reach their limit finds the
    final level in one pass over the table of sources.
    """
    every = Window.orderBy(F.col(source).asc_nulls_last())
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(every) - 1) % len(weights))
    table = sized.groupBy(source).agg(F.sum("size").alias("source_size")).withColumn("_weight", turn)
    table = table.withColumn("_limit", F.col("source_size") * float(passes))
    by_level = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col(source).asc_nulls_last())
    full = F.coalesce(F.sum("_limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_ = F.sum("_weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(Window.partitionBy()) * float(share)
    level = table.withColumn("_level", (budget - full) / open_)
    # The first source that does not reach its limit sets the level for all after it.
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level"))
    found = level.withColumn("_final", F.first(fits, ignorenulls=True).over(
        by_level.rowsBetween(Window.unboundedPreceding, 0)))
    target = F.least("_limit", F.coalesce(F.col("_final") * F.col("_weight"), F.col("_limit")))
    return found.select(source, "source_size", target.alias("target"))


def place(key: Column, text: Column, seed: int) -> Column:
    """Where the shuffle puts a document; it depends on key, text and ``seed`` only, so reruns agree."""
    return F.xxhash64(key.cast("string"), text, F.lit(seed))


def mixing_plan(sized: DataFrame, weights: list[float], share: float, passes: int) -> DataFrame:
    """``source, source_size, target, cuts`` with one row per source.

    ``sized`` holds ``source, size, place`` of every document.  Pass ``i`` over
    a source takes its documents up to the place ``cuts[i]``; a pass that
    takes nothing has no entry.
    """
    targets = materialize(source_targets(sized, "source", weights, share, passes), "targets")
    queue = sized.filter("size > 0").withColumn("cell", F.shiftright("place", 64 - CELL_BITS))
    queue = totals_before(queue, ["source", "cell"], ["place"], {"before": F.col("size")}, group=["source"])
    known = targets.withColumnRenamed("source", "_of")
    sent = F.col("pass") * F.col("source_size") + F.col("before") + F.col("size")
    timed = (
        queue.join(known, F.col("source").eqNullSafe(F.col("_of")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
        .select("source", "size", "place", "pass", (sent / F.col("target")).alias("finish"))
    )
    # Times up to 1 fill the first half of the cells evenly, later ones the second half.
    spread = F.when(F.col("finish") <= 1, F.col("finish")).otherwise(2 - 1 / F.col("finish"))
    served = totals_before(
        timed.withColumn("cell", F.floor(spread * (1 << CELL_BITS))), ["cell"],
        ["finish", F.col("source").asc_nulls_last(), "place"], {"sent": F.col("size")},
    )
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    # The document on which the budget ends counts if most of it fits.
    taken = served.filter(F.col("sent") + F.col("size") / 2 <= budget)
    cuts = taken.groupBy(F.col("source").alias("_of"), "pass").agg(F.max("place").alias("cut")).groupBy("_of").agg(
        F.collect_list("cut").alias("cuts")
    )
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("_of")), "left").select(
        "source", "source_size", "target", F.coalesce("cuts", F.array().cast("array<bigint>")).alias("cuts")
    )


def mix(docs: DataFrame, weights: list[float], share: float, passes: int = 2, key: str = "doc_id",
        text: str = "text", source: str = "source", seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """What the mix takes of every document, and its plan by source.

    The first table has ``key, source, size, place, source_size, target,
    copies, taken``: how often the mix takes the row and how many words that
    makes.  Rows without a source form a source of their own; a row without
    words is never taken; equal rows share one decision.
    """
    sized = materialize(docs.select(
        docs[key].alias("key"), docs[source].alias("source"), word_count(docs[text]).alias("size"),
        place(docs[key], docs[text], seed).alias("place"),
    ), "sizes")
    plan = materialize(mixing_plan(sized, weights, share, passes), "mix")
    copies = F.when(F.col("size") > 0, F.size(F.filter("cuts", lambda cut: F.col("place") <= cut))).otherwise(0)
    rows = sized.join(plan.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
    return rows.select(
        "key", "source", "size", "place", "source_size", "target", copies.alias("copies"),
        (copies * F.col("size")).cast("bigint").alias("taken"),
    ), plan


def mixed(docs: DataFrame, weights: list[float], share: float, key: str = "doc_id", text: str = "text",
          source: str = "source", seed: int = 11, **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each repeated as often as it is taken."""
    _, plan = mix(docs, weights, share, key=key, text=text, source=source, seed=seed, **options)
    cuts = plan.select(F.col("source").alias("_of"), F.col("cuts").alias("_cuts"))
    held = docs.select(F.struct(*[docs[name] for name in docs.columns]).alias("row"))
    column = {name: F.col("row")[name] for name in (key, text, source)}
    some = column[text].rlike(r"[^\x20\x09-\x0D]")
    passes = F.filter("_cuts", lambda cut: place(column[key], column[text], seed) <= cut)
    return (
        held.filter(some).join(cuts, column[source].eqNullSafe(F.col("_of")))
        .select("row", F.explode(passes)).select("row.*")
    )
