"""State of streaming queries; the page is made up for the test."""

import glob

from jobtide import schemas
from jobtide.session import scratch_path
from jobtide.streaming.captures import capture_stream, run_new_keys
from jobtide.streaming.state import ON_DISK

from helpers import at, card


def test_seen_keys_are_kept_on_disk(spark):
    before = {name: spark.conf.get(name, None) for name in ON_DISK}
    root = scratch_path(spark, "t-state").removeprefix("file:")
    page = card("Clerk", "Acme", "Oslo", None, "https://jobs.test/1", None)
    for number in (1, 2):
        rows = [(number, "dev1", "Borduria", "Core", "Dev", 0, 200, page, at(number))]
        spark.createDataFrame(rows, schemas.SEARCH_CAPTURES).coalesce(1).write.mode("append").parquet(f"{root}/in")
        run_new_keys(capture_stream(spark, f"{root}/in"), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    assert spark.read.parquet(f"{root}/out").count() == 1
    assert glob.glob(f"{root}/checkpoint/state/0/*/*.zip") or glob.glob(f"{root}/checkpoint/state/0/*/*.changelog")
    assert before == {name: spark.conf.get(name, None) for name in ON_DISK}
