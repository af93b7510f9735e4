"""Jobs over resume cursors, page chains and the ingest result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.functions.text import shard_name, unit_id
from jobtide.operators import cursors
from jobtide.operators.chain import by_key
from jobtide.operators.ingest import ListingPipeline
from jobtide.operators.pages import UNIT, is_usable
from jobtide.session import scratch_path
from jobtide.sources.tables import Catalog


def _pipeline(spark, data_dir, details=True, cursor=True) -> ListingPipeline:
    cat = Catalog(spark, data_dir)
    return ListingPipeline(
        cat.search_captures,
        cat.detail_captures if details else None,
        cat.cursor_events if cursor else None,
    )


def cursor_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last written offset per raw device id and unit; resets ignored."""
    return cursors.latest_writes(Catalog(spark, data_dir).cursor_events).select(
        "device_id", "unit_id", "next_start", "writes"
    )


def cursor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cursor per shard and unit after every write and reset."""
    return cursors.cursor_state(Catalog(spark, data_dir).cursor_events)


def reset_cursor(spark: SparkSession, events: DataFrame, log_dir: str, shard: str,
                 unit_id_value: str | None = None) -> DataFrame:
    """Append a reset of one unit (or a whole shard) to the cursor log at
    ``log_dir`` and return the cursor state over the base events and the log."""
    next_id = events.agg(F.max("event_id")).first()[0]
    next_id = 0 if next_id is None else next_id + 1
    row = spark.createDataFrame(
        [(next_id, shard, unit_id_value, "reset", None, dt.datetime.now(dt.timezone.utc))],
        schemas.CURSOR_EVENTS,
    )
    row.write.mode("append").parquet(log_dir)
    log = spark.read.schema(schemas.CURSOR_EVENTS).parquet(log_dir)
    return cursors.cursor_state(events.unionByName(log))


def cursor_reset(spark: SparkSession, data_dir: str, shard: str | None = None,
                 unit_id_value: str | None = None) -> DataFrame:
    """Forget a shard's (or one unit's) cursors; by default the shard of the
    earliest event, whole.  The reset is appended to a cursor log."""
    events = Catalog(spark, data_dir).cursor_events
    if shard is None:
        first = events.agg(F.min_by("device_id", "event_id").alias("d"))
        shard = first.select(shard_name(F.col("d"))).first()[0]
    state = reset_cursor(spark, events, scratch_path(spark, "cursor-log"), shard, unit_id_value)
    return state.select("shard", "unit_id", "next_start")


def cursor_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable requests still to process from each unit's saved cursor.

    A unit's cursor is the one its earliest usable capture's shard saved."""
    cat = Catalog(spark, data_dir)
    captures = cat.search_captures.filter(is_usable()).select(*UNIT, "start", "device_id", "fetched_at", "capture_id")
    usable = captures.select(*UNIT, "start").distinct()
    first_cap = captures.groupBy(*UNIT).agg(
        F.min_by("device_id", F.struct("fetched_at", "capture_id")).alias("_dev")
    )
    state = cursors.cursor_state(cat.cursor_events)
    units = first_cap.select(
        *UNIT, shard_name(F.col("_dev")).alias("shard"),
        unit_id(*[F.col(c) for c in UNIT]).alias("unit_id"),
    )
    cur = units.join(state, ["shard", "unit_id"], "left").select(
        *UNIT, F.coalesce("next_start", F.lit(0)).cast("bigint").alias("cursor")
    )
    return usable.join(cur, UNIT).filter(F.col("start") >= F.col("cursor")).select(
        *UNIT, "start", "cursor"
    )


def page_chain_tables(spark: SparkSession, data_dir: str):
    p = _pipeline(spark, data_dir, details=False, cursor=False)
    members, summary = p.chain(p.zero_roots)
    return p, members, summary


def chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable requests a unit's chain can never reach."""
    p, members, summary = page_chain_tables(spark, data_dir)
    usable = p.nodes.select(*UNIT, "start")
    unreachable = usable.join(by_key(members.select(*UNIT, "start")), UNIT + ["start"], "left_anti")
    return unreachable.join(by_key(summary), UNIT).filter(F.col("start") != F.col("final_start")).select(
        *UNIT, "start", "stop_reason"
    )


def cursor_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved cursors checked against the page chain of their unit."""
    _p, members, summary = page_chain_tables(spark, data_dir)
    state = cursors.cursor_state(Catalog(spark, data_dir).cursor_events)
    ids = summary.select(*UNIT, "final_start", unit_id(*[F.col(c) for c in UNIT]).alias("unit_id"))
    starts = members.select(unit_id(*[F.col(c) for c in UNIT]).alias("unit_id"),
                            F.col("start").alias("next_start"), F.lit(True).alias("_on"))
    return (
        state.join(by_key(ids), "unit_id")
        .join(by_key(starts), ["unit_id", "next_start"], "left")
        .select(
            "shard", "unit_id", "next_start", "final_start",
            F.when(F.col("_on") | (F.col("next_start") == F.col("final_start")), "ok")
            .otherwise("off_chain").alias("status"),
        )
    )


def search_capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched, per-unit deduplicated listings from each unit's cursor on."""
    return _pipeline(spark, data_dir).ingest()


def unit_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """How productive each captured search is, to plan the next sweep.

    Per unit: capture rows and failed ones, pages on the chain from offset 0,
    valid cards on those pages, distinct URLs among them and the share of
    cards that repeat a URL already seen in the unit.
    """
    p = _pipeline(spark, data_dir, details=False, cursor=False)
    members, summary = p.chain(p.zero_roots)
    on_chain = p.listings.join(by_key(members.select(*UNIT, "start")), UNIT + ["start"], "left_semi")
    urls = on_chain.groupBy(*UNIT).agg(F.count_distinct("job_url").alias("unique_urls"))
    caps = p.search_captures.groupBy(*UNIT).agg(
        F.count("*").alias("captures"),
        F.count_if(F.col("status") != 200).alias("failed_captures"),
    )
    return (
        summary.join(by_key(caps), UNIT).join(by_key(urls), UNIT, "left")
        .select(
            unit_id(*[F.col(c) for c in UNIT]).alias("unit_id"),
            "captures", "failed_captures", "pages", "valid_cards",
            F.coalesce("unique_urls", F.lit(0)).cast("bigint").alias("unique_urls"),
            F.when(F.col("valid_cards") > 0,
                   1 - F.coalesce("unique_urls", F.lit(0)) / F.col("valid_cards")).alias("repeat_share"),
            "stop_reason",
        )
    )
