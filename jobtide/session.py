"""Session helpers: a configured local session, shipping the package to
Python workers, and scratch folders under the cluster's shared checkpoint dir.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_shipped: set = set()

# Session settings the jobs are written for.  UTC because every timestamp in
# the capture tables is UTC and days/hours are computed in UTC; the Arrow
# batch cap because a batch of captured pages can be megabytes per row.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A listing line that repeats a key is still one JSON object.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", app: str = "jobtide", **conf) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` wins."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(RECOMMENDED_CONF)
    settings.update({"spark.ui.enabled": "false"})
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``jobtide`` importable on the Python workers of this context.

    The extraction operators run Python inside tasks; workers only see the
    driver's files if they are shipped.  The zip is built once per context.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _shipped:
        return
    out = tempfile.mkdtemp(prefix="jobtide-pkg-")
    archive = os.path.join(out, "jobtide.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(_PACKAGE_DIR):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(_PACKAGE_DIR))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _shipped.add(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    On a cluster this must be set (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``) to a filesystem every executor sees.
    A local session without one gets a fresh folder of its own, which is
    shared by construction because driver and executors are one process.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc._jsc.sc().getCheckpointDir().get()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that cut lineage or stage "
            "intermediate tables need a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobtide-ckpt-"))
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as Parquet to a new folder under the shared checkpoint
    root and read it back.

    Like ``checkpoint()`` this cuts the lineage, and in addition the result
    carries the real size of the written files as its statistics, so that
    iterative jobs do not compound the size estimates of earlier rounds.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    written = spark.read.parquet(path)
    written._scratch_path = path
    return written


def discard(written) -> None:
    """Delete the files of a table that ``materialize`` wrote and that nothing reads any more."""
    path = written.sparkSession._jvm.org.apache.hadoop.fs.Path(written._scratch_path)
    path.getFileSystem(written.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to folder ``path``; storage errors are raised, not taken for "no"."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(folder) and any(
        not status.getPath().getName().startswith(("_", ".")) for status in files.listStatus(folder)
    )


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``; empty as long as nothing was written there."""
    if has_data(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
