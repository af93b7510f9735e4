"""Declared schemas of every table the engine reads or writes.

Nothing is inferred: each scan names its schema so that a source with an odd
file cannot change column types, and so that Catalyst can prune columns.
"""

from pyspark.sql import types as T

SALARY = T.StructType([
    T.StructField("min_amount", T.LongType()),
    T.StructField("max_amount", T.LongType()),
    T.StructField("currency", T.StringType()),
])

JOB = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("alternative_names", T.ArrayType(T.StringType())),
])

JOB_TAXONOMY = T.StructType([
    T.StructField("category_pos", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("description", T.StringType()),
    T.StructField("jobs", T.ArrayType(JOB)),
])

COUNTRY_LIST = T.StructType([
    T.StructField("country", T.StringType(), False),
    T.StructField("sort_pos", T.IntegerType(), False),
    T.StructField("default_pos", T.IntegerType()),
])

RUN_REQUESTS = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("device_id", T.StringType()),
    T.StructField("device", T.IntegerType()),
    T.StructField("device_count", T.IntegerType()),
    T.StructField("countries_spec", T.StringType()),
    T.StructField("categories_spec", T.StringType()),
    T.StructField("full_countries", T.BooleanType(), False),
    T.StructField("reset_progress", T.BooleanType(), False),
    T.StructField("requested_at", T.TimestampType(), False),
])

SEARCH_CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType(), False),
    T.StructField("device_id", T.StringType(), False),
    T.StructField("country", T.StringType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("keyword", T.StringType(), False),
    T.StructField("start", T.LongType(), False),
    T.StructField("status", T.IntegerType(), False),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType(), False),
])

DETAIL_CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType(), False),
    T.StructField("job_url", T.StringType(), False),
    T.StructField("status", T.IntegerType(), False),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType(), False),
])

SHARD_LINES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

CURSOR_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("device_id", T.StringType(), False),
    T.StructField("unit_id", T.StringType()),
    T.StructField("kind", T.StringType(), False),
    T.StructField("next_start", T.LongType()),
    T.StructField("written_at", T.TimestampType(), False),
])

# The ten listing fields, in the order the exported files use.
LISTING = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("salary", SALARY),
    T.StructField("job_url", T.StringType()),
    T.StructField("posted_date", T.StringType()),
    T.StructField("description", T.StringType()),
])
LISTING_COLUMNS = [f.name for f in LISTING.fields]

# Where a collected listing comes from: its shard, and its place in the search.
PLACE = T.StructType([
    T.StructField("shard", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("card_pos", T.IntegerType()),
])

# Cards as the search-page extractor emits them: raw strings, no parsing.
CARDS = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("salary_text", T.StringType()),
    T.StructField("job_url", T.StringType()),
    T.StructField("posted_date", T.StringType()),
    T.StructField("has_link", T.BooleanType()),
])

CRITERION = T.StructType([
    T.StructField("criterion", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Detail pages as the detail extractor emits them.
DETAILS = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("salary_text", T.StringType()),
    T.StructField("ld_json", T.ArrayType(T.StringType())),
    T.StructField("criteria", T.ArrayType(CRITERION)),
])

TABLES = {
    "job_taxonomy": JOB_TAXONOMY,
    "country_list": COUNTRY_LIST,
    "run_requests": RUN_REQUESTS,
    "search_captures": SEARCH_CAPTURES,
    "detail_captures": DETAIL_CAPTURES,
    "shard_lines": SHARD_LINES,
    "cursor_events": CURSOR_EVENTS,
}
