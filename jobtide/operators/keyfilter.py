"""A bounded filter that tells which rows may have a key in a large key set.

Every key sets one bit of a bitmap of fixed size.  The bitmap is a small table,
4 KB per row, that Spark can broadcast whatever the number of keys, so rows with
wide columns are filtered where they lie instead of being moved to their keys.
A row without its key in the set passes only by a chance collision; no row with
its key in the set is ever refused.  The caller settles the rows that pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits in one row of the bitmap, as bitmap_construct_agg makes them.
ROW_BITS = 32768
# Rows of a full bitmap: 16 MB, one bit in 13 set by ten million keys.
MAX_ROWS = 4096


def key_hash(*key: Column) -> Column:
    """The bit of a key, which may have several columns; nulls count as values."""
    return F.pmod(F.xxhash64(*key), F.lit(ROW_BITS * MAX_ROWS))


def bitmap(keys: DataFrame, *key: Column) -> DataFrame:
    """``_part, _bits``: the bitmap of all keys, at most ``MAX_ROWS`` rows."""
    bit = keys.select(key_hash(*key).alias("_bit"))
    return bit.groupBy(F.shiftright("_bit", 15).alias("_part")).agg(
        F.bitmap_construct_agg(F.col("_bit") % ROW_BITS).alias("_bits")
    )


def bit_is_set(bits: str, place: Column) -> Column:
    """Whether bit ``place`` of the bitmap in column ``bits`` is set; null beyond its end."""
    byte = F.substring(bits, F.shiftright(place, 3).cast("int") + 1, F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.getbit(value, (place % 8).cast("int")) == 1


def flag_possible(rows: DataFrame, keys: DataFrame, name: str, *key: Column) -> DataFrame:
    """``rows`` with a boolean ``name``: false only if ``key`` is surely not in the bitmap ``keys``."""
    at = key_hash(*key)
    marked = rows.withColumn("_bit", at).withColumn("_part", F.shiftright("_bit", 15))
    return marked.join(F.broadcast(keys), "_part", "left").withColumn(
        name, F.coalesce(bit_is_set("_bits", F.col("_bit") % ROW_BITS), F.lit(False))
    ).drop("_part", "_bit", "_bits")
