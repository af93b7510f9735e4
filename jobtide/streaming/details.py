"""Listings brought up to date as detail pages arrive late.

Listings are written first from the search captures alone.  Detail captures
then stream in; every usable one is extracted and stored under
``details``, and the chosen page per URL is always the earliest fetched
among those seen, so a later capture never displaces an earlier one.  For
the URLs a batch touches, the affected listings are enriched again and the
new values are appended to ``updates``; the current listing is the first
write overlaid with its latest update, so no row is ever added or lost.
Everything is partitioned by a hash bucket of ``job_url`` so that a batch
reads only the buckets it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.operators import details
from jobtide.operators.dedup import keep_first
from jobtide.streaming.captures import write_partitions
from jobtide.session import read_stored

BUCKETS = 64
LISTING_COLUMNS = ["capture_id", "card_pos", "job_url", "description", "salary"]

_LISTING = (
    "capture_id bigint, card_pos int, job_url string, description string, "
    "salary struct<min_amount:bigint,max_amount:bigint,currency:string>, bucket int"
)
# Declared, because the first captures may hold nothing to store.
STORED = {
    "listings": _LISTING,
    "updates": f"{_LISTING}, batch_id bigint",
    "details": (
        "capture_id bigint, job_url string, fetched_at timestamp, description string, salary_text string, "
        "ld_json array<string>, criteria array<struct<criterion:string,value:string>>, bucket int, batch_id bigint"
    ),
}


def url_bucket(buckets: int = BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64("job_url"), F.lit(buckets)).cast("int")


class LateDetailUpdate:
    """Per-batch logic and tables of the stream.

    ``state_dir`` belongs inside the stream's checkpoint folder (for example
    ``<checkpoint>/tables``), so the job's tables and Spark's progress are
    kept, and discarded, together.
    """

    def __init__(self, spark: SparkSession, state_dir: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.buckets = buckets

    def path(self, name):
        return f"{self.root}/{name}"

    def stored(self, name) -> DataFrame:
        return read_stored(self.spark, self.path(name), STORED[name])

    def write_listings(self, listings: DataFrame) -> None:
        """The first write: listings with their card values only."""
        rows = listings.select(*LISTING_COLUMNS).withColumn("bucket", url_bucket(self.buckets))
        rows.write.mode("errorifexists").partitionBy("bucket").parquet(self.path("listings"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        caps = batch.dropDuplicates(["capture_id"]).checkpoint()
        extracted = details.extract_details(caps.filter(details.is_usable()))
        fields = caps.select("capture_id", "job_url", "fetched_at").join(extracted, "capture_id")
        fields = fields.withColumn("bucket", url_bucket(self.buckets))
        write_partitions(fields.withColumn("batch_id", F.lit(batch_id)), self.path("details"))
        touched = [r[0] for r in fields.select("bucket").distinct().collect()]
        if not touched:
            return
        in_touched = F.col("bucket").isin(touched)
        stored = self.stored("details").filter(
            in_touched & (F.col("batch_id") <= batch_id)
        )
        chosen = keep_first(stored, ["job_url"], ["fetched_at", "capture_id"])
        detail = details.detail_listing(chosen)
        urls = fields.select("job_url").distinct()
        base = self.stored("listings").filter(in_touched)
        affected = base.join(urls, "job_url", "left_semi")
        enriched = details.enrich(affected.drop("bucket"), detail).select(*LISTING_COLUMNS)
        write_partitions(
            enriched.withColumn("bucket", url_bucket(self.buckets)).withColumn("batch_id", F.lit(batch_id)),
            self.path("updates"),
        )

    def start(self, stream: DataFrame, checkpoint: str):
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def result(self) -> DataFrame:
        base = self.stored("listings")
        latest = keep_first(self.stored("updates"), ["capture_id", "card_pos"], [F.col("batch_id").desc()]).select(
            "capture_id", "card_pos",
            F.col("description").alias("_desc"), F.col("salary").alias("_salary"), F.lit(True).alias("_u"),
        )
        joined = base.join(latest, ["capture_id", "card_pos"], "left")
        changed = F.coalesce(F.col("_u"), F.lit(False)) & ~(
            F.col("_desc").eqNullSafe(F.col("description")) & F.col("_salary").eqNullSafe(F.col("salary"))
        )
        return joined.select(
            "capture_id", "card_pos", "job_url",
            F.when(F.col("_u"), F.col("_desc")).otherwise(F.col("description")).alias("description"),
            F.when(F.col("_u"), F.col("_salary")).otherwise(F.col("salary")).alias("salary"),
            changed.alias("updated"),
        )


def detail_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Detail captures arriving as Parquet files, oldest first."""
    return (
        spark.readStream.schema(schemas.DETAIL_CAPTURES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
