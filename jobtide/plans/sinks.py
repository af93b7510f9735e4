"""Jobs that write listing files and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide import schemas
from jobtide.functions.text import shard_name
from jobtide.operators import pages
from jobtide.session import scratch_path
from jobtide.sources import files
from jobtide.sources.tables import Catalog

ROUND_TRIP = T.StructType(schemas.LISTING.fields + [
    T.StructField("capture_id", T.LongType()),
    T.StructField("card_pos", T.IntegerType()),
])


def jsonl_append(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Append the tagged listings twice to one JSON Lines location; read back."""
    path = path or scratch_path(spark, "jsonl-append")
    rows = pages.provenance_listings(Catalog(spark, data_dir).search_captures).select(
        "capture_id", "card_pos", *schemas.LISTING_COLUMNS
    ).checkpoint()
    files.append_jsonl(rows, path)
    files.append_jsonl(rows, path)
    back = spark.read.schema(ROUND_TRIP).json(path)
    return back.select("capture_id", "card_pos", *schemas.LISTING_COLUMNS)


def csv_append(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Append the tagged listings twice to one CSV location; read back."""
    path = path or scratch_path(spark, "csv-append")
    rows = pages.provenance_listings(Catalog(spark, data_dir).search_captures).select(
        *schemas.LISTING_COLUMNS
    ).checkpoint()
    files.append_csv(rows, path)
    files.append_csv(rows, path)
    return files.read_csv(spark, path)


def shard_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tagged listings to one shard per sanitised device id, as
    JSON Lines and CSV, and report each device id's shard and captures."""
    out_dir = out_dir or scratch_path(spark, "shards")
    caps = Catalog(spark, data_dir).search_captures
    listings = pages.provenance_listings(caps).withColumn("shard", shard_name(F.col("device_id")))
    listings = listings.select(*schemas.LISTING_COLUMNS, "shard").checkpoint()
    files.append_jsonl(listings, f"{out_dir}/jsonl", partition_by=["shard"])
    files.append_csv(listings, f"{out_dir}/csv", partition_by=["shard"])
    return caps.groupBy("device_id").agg(F.count("*").alias("captures")).select(
        "device_id", shard_name(F.col("device_id")).alias("shard"), "captures"
    )
