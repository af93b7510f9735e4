"""Incremental processing of a stream of search captures.

Captures arrive as files in a landing folder and are read with Structured
Streaming (``readStream``).  ``run_new_keys`` is a streaming query of its
own: Spark's deduplication state remembers every unit and URL it has let
through.  Listings and pay statistics depend on a unit's whole chain of
pages; for them every micro-batch goes through ``foreachBatch`` into
:class:`CaptureStreamJob`, which keeps its tables under the stream's
checkpoint folder:

``cards``     cards (and empty-page markers) of the capture used for each request
``requests``  requests of every capture seen, usable or not
``listings``  each unit's listings
``cursors``   each unit's cursor
``pay``       each unit's pay statistics

A batch computes the units it touches anew from their stored cards.  So a page
that arrives before its predecessor is used as soon as the gap fills, and when
the earliest capture of a request arrives last, the listings of the capture
used until then are withdrawn or replaced.

The tables hold current rows only, however many batches have passed.  They are
partitioned by a hash ``bucket`` of the unit, and every bucket has two slots.  A
batch writes the whole of each bucket it touches into the slot that is not in
use, and ``requests`` last, whose newest slot tells which one counts.  Spark
re-runs the last uncommitted batch after a stop with the same id and the same
files; it then finds the slot before it untouched, and the result is as if it
had run once.  A batch costs as much as the buckets it touches: give a stream
with many units more ``buckets``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.operators import cursors, details, pages
from jobtide.operators.dedup import keep_first
from jobtide.operators.extract import extract_cards, required_present
from jobtide.operators.ingest import INGEST_COLUMNS, ListingPipeline
from jobtide.session import discard, materialize, read_stored
from jobtide.streaming.state import state_on_disk

UNIT = pages.UNIT
BUCKETS = 64

# The stored tables.  Their schemas are declared because a stream may begin with
# captures that hold nothing to store, and an empty table has no files to read them from.
_UNIT = "country string, category string, keyword string"
_WRITTEN = "written bigint, bucket int, slot int"
STORED = {
    "requests": f"{_UNIT}, start bigint, {_WRITTEN}",
    "cards": (
        "capture_id bigint, card_pos int, job_title string, company_name string, location string, "
        "salary_text string, job_url string, posted_date string, has_link boolean, device_id string, "
        f"{_UNIT}, start bigint, fetched_at timestamp, {_WRITTEN}"
    ),
    "listings": (
        f"shard string, {_UNIT}, job_title string, company_name string, location string, "
        "salary struct<min_amount:bigint,max_amount:bigint,currency:string>, job_url string, posted_date string, "
        f"description string, start bigint, card_pos int, next_start bigint, {_WRITTEN}"
    ),
    "cursors": f"{_UNIT}, next_start bigint, {_WRITTEN}",
    "pay": f"{_UNIT}, currency string, listings bigint, low bigint, high bigint, {_WRITTEN}",
}
SLOT = ["bucket", "slot", "written"]


def unit_bucket(buckets: int = BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in UNIT]), F.lit(buckets)).cast("int")


def write_partitions(df: DataFrame, path: str, by=("bucket", "batch_id")) -> None:
    """Write ``df`` replacing only the partitions it holds (idempotent replay)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


class _StoredPipeline(ListingPipeline):
    """The listing pipeline over chosen cards and requests read from the store."""

    def __init__(self, cards: DataFrame, requests: DataFrame, detail: DataFrame | None, cursor_events):
        super().__init__(search_captures=None, detail_captures=detail, cursor_events=cursor_events)
        self._cards, self._requests = cards, requests

    @cached_property
    def chosen_cards(self):
        return self._cards

    @cached_property
    def requests(self):
        return self._requests

    @cached_property
    def detail(self):
        return self.detail_captures


class _Slots:
    """The buckets that one batch touches: their rows before the batch, and where its own go."""

    def __init__(self, job: CaptureStreamJob, buckets: list[int], batch_id: int):
        self.job, self.buckets = job, buckets
        # One row per touched bucket.
        used = job.slots_in_use(F.col("bucket").isin(buckets) & (F.col("written") < batch_id)).collect()
        other = {row.bucket: 1 - row.slot for row in used}
        kind = "bucket int, slot int, written bigint"
        self.used = job.spark.createDataFrame([(row.bucket, row.slot, row.written) for row in used], kind)
        self.free = job.spark.createDataFrame([(b, other.get(b, 0), batch_id) for b in buckets], kind)

    def before(self, name: str) -> DataFrame:
        rows = self.job.stored(name).filter(F.col("bucket").isin(self.buckets))
        return rows.join(F.broadcast(self.used), SLOT, "left_semi").drop("slot", "written")

    def write(self, name: str, rows: DataFrame) -> None:
        placed = rows.join(F.broadcast(self.free), "bucket").hint("rebalance", F.col("bucket"))
        write_partitions(placed, self.job.path(name), by=("bucket", "slot"))

    def replace(self, name: str, units: DataFrame, rows: DataFrame) -> None:
        """Write ``rows`` in place of all earlier rows of ``units``."""
        others = self.before(name).join(units, UNIT, "left_anti")
        self.write(name, others.unionByName(rows.withColumn("bucket", unit_bucket(self.job.buckets))))


class CaptureStreamJob:
    """State and per-batch logic of a capture stream (see the module docstring).

    ``views`` names the results kept up to date: ``"ingest"`` (enriched,
    per-unit deduplicated listings with cursors) and ``"pay"`` (pay
    statistics per currency over the first card of each unit and URL).

    ``state_dir`` belongs inside the stream's checkpoint folder (for example
    ``<checkpoint>/tables``), so the job's tables and Spark's progress are
    kept, and discarded, together.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        detail_captures: DataFrame | None = None,
        cursor_events: DataFrame | None = None,
        views=("ingest",),
        buckets: int = BUCKETS,
    ):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.views = set(views)
        self.buckets = buckets
        self.cursor_events = cursor_events
        self.detail = None
        if detail_captures is not None:
            self.detail = materialize(details.detail_listing(details.chosen_details(detail_captures)), "details")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stored(self, name: str) -> DataFrame:
        return read_stored(self.spark, self.path(name), STORED[name])

    # -- the stream ----------------------------------------------------------
    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        bucket = unit_bucket(self.buckets).alias("bucket")
        asked = materialize(batch.select(*pages.REQUEST).distinct().select("*", bucket), "batch-requests")
        touched = [row.bucket for row in asked.select("bucket").distinct().collect()]
        if not touched:
            return
        slots, units = _Slots(self, touched, batch_id), asked.select(*UNIT).distinct()

        # Of two deliveries of one capture the stored one stays.
        known = slots.before("cards").select("*", F.lit(0).alias("_new"), F.lit(0).cast("bigint").alias("_copy"))
        fresh = pages.page_cards(batch).select("*", bucket, F.lit(1).alias("_new"))
        cards = materialize(pages.choose_cards(known.unionByName(fresh), tie=("_new", "_copy")), "stored-cards")
        requests = materialize(slots.before("requests").unionByName(asked).distinct(), "stored-requests")
        slots.write("cards", cards)

        pipe = _StoredPipeline(*(rows.join(units, UNIT, "left_semi").drop("bucket") for rows in (cards, requests)),
                               self.detail, self.cursor_events)
        if "ingest" in self.views:
            self._write_listings(pipe, slots, units)
        if "pay" in self.views:
            slots.replace("pay", units, self._pay(pipe))
        # From here on the slots just written are the ones in use.
        slots.write("requests", requests)
        for done in (asked, cards, requests):
            discard(done)

    def slots_in_use(self, condition="true") -> DataFrame:
        """``bucket, slot, written``: where the current rows of every bucket are."""
        newest = F.max(F.struct("written", "slot")).alias("newest")
        return self.stored("requests").filter(condition).groupBy("bucket").agg(newest).select(
            "bucket", "newest.slot", "newest.written")

    # -- views ---------------------------------------------------------------
    def _write_listings(self, pipe: ListingPipeline, slots: _Slots, units: DataFrame) -> None:
        # Both the listings and the cursors read the chain; walk it once.
        members, summary = pipe.chain(pipe.cursor_roots)
        summary = materialize(summary, "chain-ends")
        slots.replace("listings", units, pipe.chain_listings(members, summary))
        slots.replace("cursors", units, summary.select(*UNIT, F.col("final_start").alias("next_start")))
        discard(summary)

    def _pay(self, pipe: ListingPipeline) -> DataFrame:
        paid = pipe.listings.filter(F.col("salary").isNotNull())
        first = keep_first(paid, UNIT + ["job_url"], ["start", "card_pos"])
        return first.groupBy(*UNIT, F.col("salary.currency").alias("currency")).agg(
            F.count("*").alias("listings"),
            F.min("salary.min_amount").alias("low"),
            F.max("salary.max_amount").alias("high"),
        )

    # -- results -------------------------------------------------------------
    def current(self, name: str) -> DataFrame:
        """The rows of a stored table that count."""
        return self.stored(name).join(F.broadcast(self.slots_in_use()), SLOT, "left_semi").drop(*SLOT)

    def ingest_result(self) -> DataFrame:
        return self.current("listings").select(*INGEST_COLUMNS)

    def pay_result(self) -> DataFrame:
        return self.current("pay").groupBy("currency").agg(
            F.sum("listings").cast("bigint").alias("listings"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )


def run_new_keys(stream: DataFrame, out_dir: str, checkpoint: str):
    """Append each unit and URL to ``out_dir`` when a valid card first shows it.

    Every usable capture counts, and nothing written is taken back.  The
    state has one entry per key and is kept on disk.
    """
    cards = extract_cards(stream.filter(pages.is_usable()), carry=tuple(UNIT))
    keys = required_present(cards).select(*UNIT, "job_url").dropDuplicates()
    writer = keys.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    with state_on_disk(stream.sparkSession):
        return writer.trigger(availableNow=True).start()


def capture_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Search captures arriving as Parquet files in ``landing_dir``, oldest first."""
    return (
        spark.readStream.schema(schemas.SEARCH_CAPTURES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
