"""Takes rows out of a Parquet scan by their place in its files.

The rows to drop are known by file and row number.  They become bitmaps, one
bit for each row of a file, that go to the scan; so rows with wide columns are
judged where they lie and are never moved, however many of them are dropped.

Bitmaps take an eighth of a byte for each scanned row, at most.  Where all of
them together exceed ``BLOCK_BYTES``, the files are dealt into blocks: every
block is scanned on its own, with the bitmaps of its files only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.keyfilter import ROW_BITS, bit_is_set
from jobtide.session import materialize

BLOCK_BYTES = 64 << 20
# What a row of the broadcast table takes besides its bitmap and file name.
_ROW_BYTES = 64


def with_place(scan: DataFrame) -> DataFrame:
    """``scan``, which reads Parquet files, with the ``_file`` and ``_row`` of every row."""
    return scan.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def without_places(scan: DataFrame, places: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``scan`` whose ``_file`` and ``_row`` are not in ``places``."""
    bit = F.col("_row") % ROW_BITS
    marks = places.groupBy("_file", F.shiftright("_row", 15).alias("_part")).agg(
        F.bitmap_construct_agg(bit).alias("_all"), F.max(bit).alias("_last")
    ).select("_file", "_part", F.substring("_all", F.lit(1), F.shiftright("_last", 3).cast("int") + 1).alias("_bits"))
    marks = materialize(marks, "dropped-rows")
    size = marks.agg(F.sum(F.length("_bits") + F.length("_file") + _ROW_BYTES)).first()[0] or 0
    blocks = -(-size // block_bytes)
    if not blocks:
        return scan

    def kept(block: int) -> DataFrame:
        def mine(file: str):
            return F.pmod(F.xxhash64(file), F.lit(blocks)) == block

        # Conditions on the file path choose the files before any is opened.
        rows, known = (scan, marks) if blocks == 1 else (
            scan.filter(mine("_metadata.file_path")), marks.filter(mine("_file")))
        placed = with_place(rows).withColumn("_part", F.shiftright("_row", 15))
        dropped = F.coalesce(bit_is_set("_bits", bit), F.lit(False))
        return placed.join(F.broadcast(known), ["_file", "_part"], "left").filter(~dropped).select(*scan.columns)

    return reduce(DataFrame.unionAll, map(kept, range(blocks)))
