"""Resume cursors: the log of cursor writes and resets, and what it implies.

The log has one row per event; events of a device are ordered by
``event_id``.  A ``set`` event moves a unit's cursor (even backwards); a
``reset`` forgets one unit (``unit_id`` given) or every unit of the shard
(``unit_id`` null).  Devices whose ids sanitise to one shard share cursors.
Everything here is a grouped aggregate: no event list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import shard_name


def latest_writes(events: DataFrame) -> DataFrame:
    """Last ``set`` per raw device id and unit, ignoring resets."""
    sets = events.filter((F.col("kind") == "set") & F.col("unit_id").isNotNull())
    return sets.groupBy("device_id", "unit_id").agg(
        F.max_by("next_start", "event_id").alias("next_start"),
        F.count("*").alias("writes"),
    )


def cursor_state(events: DataFrame) -> DataFrame:
    """Current cursor per shard and unit after every set and reset, in order.

    A unit's cursor survives when its last ``set`` comes after the last reset
    of the unit and after the last reset of the whole shard.
    """
    ev = events.withColumn("shard", shard_name(F.col("device_id")))
    sets = (
        ev.filter((F.col("kind") == "set") & F.col("unit_id").isNotNull())
        .groupBy("shard", "unit_id")
        .agg(
            F.max("event_id").alias("last_event_id"),
            F.max_by("next_start", "event_id").alias("next_start"),
        )
    )
    unit_resets = (
        ev.filter((F.col("kind") == "reset") & F.col("unit_id").isNotNull())
        .groupBy("shard", "unit_id")
        .agg(F.max("event_id").alias("unit_reset"))
    )
    shard_resets = (
        ev.filter((F.col("kind") == "reset") & F.col("unit_id").isNull())
        .groupBy("shard")
        .agg(F.max("event_id").alias("shard_reset"))
    )
    return (
        sets.join(unit_resets, ["shard", "unit_id"], "left")
        .join(shard_resets, ["shard"], "left")
        .filter(
            (F.col("last_event_id") > F.coalesce("unit_reset", F.lit(-(2**63))))
            & (F.col("last_event_id") > F.coalesce("shard_reset", F.lit(-(2**63))))
        )
        .select("shard", "unit_id", "next_start", "last_event_id")
    )
