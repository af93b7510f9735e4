"""Insert-only merge of listing files as they land.

Listing files arrive whole, as line tables ``(file_name, line_no, line)``,
in file name order; the canonical file ``jobs.jsonl`` comes first.  Each
micro-batch skips bad files whole, keeps the first line per ``job_url`` of
its good files, drops URLs already published (nulls match nulls) and inserts
the rest.  No listing is ever changed, and a file delivered again adds nothing.

The dataset is kept in canonical order as runs of up to ``run_rows`` listings.
A batch sorts its new listings together with the runs they fall into and
writes those runs anew; all others stay as they are.  A version is the list of
its runs, each with the number of listings before it, which turns a place
within a run into a rank.  So every version is complete and ordered, and a few
new listings cost a few runs, whatever the size of the dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide import schemas
from jobtide.operators import merge as mg
from jobtide.operators.dedup import keep_first
from jobtide.operators.ranking import running_max_before
from jobtide.session import materialize, read_stored

LINE_COLUMNS = ["file_name", "line_no", "line"]
RUN_ROWS = 1 << 20
ROWS = T.StructType([
    *schemas.SHARD_LINES.fields[:2], *schemas.LISTING.fields,
    *[T.StructField(name, T.LongType()) for name in ("run", "place", "batch_id")],
])
RUNS = T.StructType([
    T.StructField("first", T.StructType([schemas.LISTING[name] for name in mg.SORT_COLUMNS])),
    *[T.StructField(name, T.LongType()) for name in ("batch_id", "run", "size", "before", "v")],
])


class IncrementalMerge:
    """Per-batch logic and tables of the stream.

    ``state_dir`` belongs inside the stream's checkpoint folder (for example
    ``<checkpoint>/tables``), so the job's tables and Spark's progress are
    kept, and discarded, together.
    """

    def __init__(self, spark: SparkSession, state_dir: str, run_rows: int = RUN_ROWS):
        self.spark = spark
        self.run_rows = run_rows
        self.root = state_dir.rstrip("/")

    def _runs(self, until: int | None = None) -> DataFrame:
        """The runs of the last version, or of the last one before batch ``until``."""
        runs = read_stored(self.spark, f"{self.root}/versions", RUNS)
        if until is not None:
            runs = runs.filter(F.col("v") < until)
        last = runs.agg(F.max("v")).first()[0]
        return runs.filter(F.col("v") == F.lit(last)).drop("v")

    def _listings(self, runs: DataFrame) -> DataFrame:
        """The listings of ``runs``, with the number of listings ``before`` their run."""
        rows = read_stored(self.spark, f"{self.root}/rows", ROWS)
        return rows.join(runs.select("batch_id", "run", "before"), ["batch_id", "run"])

    def _insert(self, new: DataFrame, runs: DataFrame, batch_id: int) -> None:
        """Write the runs that ``new`` listings fall into, and the version that holds them."""
        # The last run that begins before a new listing is its home; the first run takes what lies before it.
        begins = runs.select(F.col("first").alias("key"), F.col("before").alias("begins"))
        keyed = new.withColumn("key", F.struct(*mg.SORT_COLUMNS))
        placed = running_max_before(keyed.unionByName(begins, allowMissingColumns=True), "key", "begins", "home").filter(
            "begins is null").withColumn("home", F.coalesce("home", F.lit(0))).drop("key", "begins")
        placed = materialize(placed, "placed-listings")
        touched = placed.select("home").distinct()
        old = self._listings(runs).withColumnRenamed("before", "home").join(touched, "home", "left_semi")
        merged = mg.canonical_order(old.select(placed.columns).unionByName(placed))
        starts = merged.groupBy("home").agg(F.min("rank").alias("start"))
        run = F.col("start") + F.floor((F.col("rank") - F.col("start")) / self.run_rows) * self.run_rows
        (
            merged.join(starts, "home").withColumn("run", run).withColumn("place", F.col("rank") - F.col("run"))
            .select(*ROWS.names[:-1], F.lit(batch_id).cast("bigint").alias("batch_id"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(f"{self.root}/rows")
        )
        written = read_stored(self.spark, f"{self.root}/rows", ROWS).filter(F.col("batch_id") == batch_id)
        fresh = written.groupBy("batch_id", "run").agg(
            F.min(F.struct(*mg.SORT_COLUMNS)).alias("first"), F.count("*").alias("size"))
        kept = runs.join(touched, runs["before"] == touched["home"], "left_anti").drop("before")
        # One row per run, so a single task orders them.
        earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
        kept.unionByName(fresh).withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))).write.mode(
            "overwrite").parquet(f"{self.root}/versions/v={batch_id:012d}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(*LINE_COLUMNS).dropDuplicates(["file_name", "line_no"]).checkpoint()
        health = mg.file_health(lines)
        bad_canon = health.filter((F.col("file_name") == mg.CANONICAL_FILE) & F.col("bad"))
        if not bad_canon.isEmpty():
            raise ValueError(f"the canonical file {mg.CANONICAL_FILE} cannot be read; refusing to merge")
        good = health.filter(~F.col("bad")).select("file_name")
        rows = mg.parse_listing_lines(lines.join(good, "file_name", "left_semi"))
        source_order = [(F.col("file_name") != mg.CANONICAL_FILE), F.col("file_name"), F.col("line_no")]
        first = keep_first(rows, ["job_url"], source_order)
        runs = self._runs(until=batch_id)
        # As many URLs as were ever published: both sides are shuffled, none is sent to every executor.
        known = self._listings(runs).select(F.col("job_url").alias("_u")).hint("merge")
        new = first.join(known, first["job_url"].eqNullSafe(known["_u"]), "left_anti")
        self._insert(new, runs, batch_id)

    def start(self, stream: DataFrame, checkpoint: str):
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def result(self) -> DataFrame:
        """The last version, with the ``rank`` of every listing."""
        rank = F.col("before") + F.col("place") + 1
        return self._listings(self._runs()).withColumn("rank", rank).drop("batch_id", "run", "place", "before")


def line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Listing-file line tables arriving as Parquet files, oldest first."""
    return (
        spark.readStream.schema(schemas.SHARD_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
