"""Where streaming queries keep their state."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

_STORE = "spark.sql.streaming.stateStore"
ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One memory limit for all stores of an executor instead of one for each.
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streaming queries started inside keep their state in RocksDB, with a bounded part in memory.

    A query takes over the settings when it starts; those of the session are
    restored.  A query that goes on from a checkpoint keeps the store it began with.
    """
    before = {name: spark.conf.get(name, None) for name in ON_DISK}
    for name, value in ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
