"""Hourly capture and card counts per shard, as a native streaming aggregate.

Each successful capture is reduced to its card counts inside the task,
delivered copies are dropped by ``capture_id`` with streaming state, and
the counts are aggregated per shard and tumbling UTC hour of ``fetched_at``.
There is no watermark: a row that arrives days late still lands in its
window, which is what a feed-health count needs.  The state is one entry
per capture id and per window, kept on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import shard_name
from jobtide.operators.extract import count_cards
from jobtide.streaming.state import state_on_disk


def hourly_counts(captures: DataFrame) -> DataFrame:
    """Per shard and hour: successful captures (copies once) and their valid cards."""
    ok = captures.filter(F.col("status") == 200)
    per_page = count_cards(ok, carry=("device_id", "fetched_at")).dropDuplicates(["capture_id"])
    return per_page.groupBy(
        shard_name(F.col("device_id")).alias("shard"),
        F.window("fetched_at", "1 hour").start.alias("window_start"),
    ).agg(
        F.count("*").alias("captures"),
        F.sum("valid_cards").cast("bigint").alias("cards"),
    )


def run_hourly_counts(stream: DataFrame, out_dir: str, checkpoint: str):
    """Keep the complete hourly table at ``out_dir``, rewritten after each batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/v={batch_id}")

    writer = hourly_counts(stream).writeStream.outputMode("complete").foreachBatch(publish)
    with state_on_disk(stream.sparkSession):
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_hourly_counts(spark, out_dir: str) -> DataFrame:
    """The table of the last completed batch."""
    versions = spark.read.parquet(out_dir)
    last = versions.agg(F.max("v")).first()[0]
    return versions.filter(F.col("v") == last).drop("v")
