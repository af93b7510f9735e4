"""The bounded key filter lets every key of its set pass, and few others."""

from pyspark.sql import functions as F

from jobtide.operators import keyfilter


def test_key_filter_refuses_no_key(spark):
    keys = spark.range(0, 3000, 3)
    flagged = keyfilter.flag_possible(spark.range(3000), keyfilter.bitmap(keys, F.col("id")), "maybe", F.col("id"))
    maybe = {row.id for row in flagged.filter("maybe").collect()}
    assert set(range(0, 3000, 3)) <= maybe and len(maybe) < 1010
