"""Whole runs that write their results: a collect run and a merge run.

``run_collect`` is the batch form of a collection pass over captured pages:
it writes unusable captures and dropped cards to quarantine tables, appends
the enriched listings to one shard per sanitised device (JSON Lines and
CSV), and appends each unit's new cursor to the cursor log after its rows.
The next run starts where the log's cursors point.  Every output is
partitioned by ``run_id`` and overwritten per run, so re-running a run after
a stop repeats nothing and loses nothing.

``run_merge`` merges the current canonical version, the listing files and
the shards of the collect runs into a new published version, and reports the
files it skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.functions.text import unit_id
from jobtide.operators import merge as mg
from jobtide.operators.extract import drop_reason
from jobtide.operators.ingest import ListingPipeline
from jobtide.operators.pages import UNIT, quarantined
from jobtide.session import has_data, materialize
from jobtide.sources import files
from jobtide.sources.tables import Catalog


def _write_run(df: DataFrame, path: str, run_id: int, partition_by=("run_id",), fmt: str = "parquet") -> None:
    out = df.withColumn("run_id", F.lit(run_id))
    writer = (
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
    )
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    elif fmt == "csv":
        writer.options(**files.CSV_OPTIONS).csv(path)
    else:
        writer.parquet(path)


def logged_cursors(spark: SparkSession, log_dir: str, run_id: int) -> DataFrame:
    """Cursor events that runs before ``run_id`` wrote; none for a first run."""
    if not has_data(spark, log_dir):
        return spark.createDataFrame([], schemas.CURSOR_EVENTS)
    log = spark.read.parquet(log_dir).filter(F.col("run_id") < run_id)
    return log.select(*schemas.CURSOR_EVENTS.fieldNames())


def run_collect(spark: SparkSession, data_dir: str, out_dir: str, run_id: int,
                units: DataFrame | None = None) -> dict:
    """One collect run over the capture tables in ``data_dir``; returns counts.

    Run ids must increase.  ``units`` (country, category, keyword), for
    example the units a request plans, restricts the run to those searches.
    """
    cat = Catalog(spark, data_dir)
    captures = cat.search_captures
    if units is not None:
        captures = captures.join(units.select(*UNIT).distinct(), UNIT, "left_semi")
    out = out_dir.rstrip("/")
    events = cat.cursor_events.unionByName(logged_cursors(spark, f"{out}/cursor_log", run_id))
    pipe = ListingPipeline(captures, cat.detail_captures, events)

    _write_run(quarantined(captures), f"{out}/quarantine/captures", run_id)
    dropped = drop_reason(pipe.cards).filter(F.col("reason").isNotNull()).select("capture_id", "card_pos", "reason")
    _write_run(dropped, f"{out}/quarantine/cards", run_id)

    rows = materialize(pipe.ingest(), "collected")
    listing = rows.select(*schemas.LISTING_COLUMNS, *schemas.PLACE.fieldNames())
    _write_run(listing, f"{out}/shards/jsonl", run_id, ("run_id", "shard"), "json")
    _write_run(files.flat_salary(listing, keep=("shard",)), f"{out}/shards/csv", run_id, ("run_id", "shard"), "csv")

    # Cursors go to the log only after the rows they cover are written.
    last = events.agg(F.coalesce(F.max("event_id"), F.lit(0))).first()[0]
    moved = rows.groupBy(*UNIT).agg(F.min("shard").alias("device_id"), F.first("next_start").alias("next_start"))
    log = moved.select(
        (F.lit(last + 1) + F.monotonically_increasing_id()).alias("event_id"),
        "device_id", unit_id(*[F.col(c) for c in UNIT]).alias("unit_id"), F.lit("set").alias("kind"), "next_start",
        F.lit(dt.datetime.now(dt.timezone.utc)).alias("written_at"),
    )
    _write_run(log, f"{out}/cursor_log", run_id)
    return {"listings": rows.count(), "units": moved.count(), "dropped_cards": dropped.count()}


def run_merge(spark: SparkSession, data_dir: str, out_root: str,
              collected_dir: str | None = None) -> tuple[str, DataFrame]:
    """Publish a new canonical version; returns its id and the skipped files.

    Once a version is published under ``out_root`` it takes the place of the
    canonical file of ``data_dir``.  ``collected_dir`` is the output folder of
    collect runs; the listings of all its shards follow after the files.
    """
    lines = Catalog(spark, data_dir).shard_lines
    if files.current_version(spark, out_root) is not None:
        lines = lines.filter(F.col("file_name") != mg.CANONICAL_FILE).unionByName(
            files.read_published_lines(spark, out_root, mg.CANONICAL_FILE)
        )
    collected = None
    if collected_dir is not None and has_data(spark, f"{collected_dir}/shards/jsonl"):
        collected = files.read_collected(spark, f"{collected_dir}/shards/jsonl")
    health = mg.file_health(lines)
    merged = mg.merge(lines, fail_on_bad_canonical=True, collected=collected)
    version = files.publish_version(spark, merged, out_root)
    return version, health.filter("bad").select("file_name", "lines", "bad_lines")
