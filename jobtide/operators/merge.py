"""Merging listing files: the canonical file plus one file per shard.

Input is a table of raw lines ``(file_name, line_no, line)``, which is what a
line-oriented scan of the files yields (``sources.files.read_lines``).  A file
with any line that is not one JSON object is skipped whole; the canonical
file ``jobs.jsonl`` ranks first, the shard files follow by name, and per
``job_url`` the first line in that order survives, whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.operators.dedup import keep_first
from jobtide.operators.ranking import global_rank

CANONICAL_FILE = "jobs.jsonl"
SORT_COLUMNS = ["country", "category", "keyword", "job_title", "job_url"]


def single_object(text: Column) -> Column:
    """The JSON object that makes up the whole of ``text`` as a variant, else null.

    The parser stops after the first value it has read.  Reading the text as
    the first element of a list that ends with the text's own digest tells
    whether anything else follows the object.
    """
    digest = F.sha2(text, 256)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    value = F.try_variant_get(both, "$[0]", "variant")
    whole = F.try_variant_get(both, "$[1]", "string") == digest
    return F.when(whole & F.schema_of_variant(value).startswith("OBJECT"), value)


# What strict JSON allows, whatever the session's settings are.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(line: Column) -> Column:
    """Whether ``line`` is one JSON object and nothing else; repeated keys are allowed.

    As in ``single_object``, a digest behind the line tells whether it ends where
    its first value ends.
    """
    digest = F.sha2(line, 256)
    both = F.from_json(F.concat(F.lit("["), line, F.lit(',"'), digest, F.lit('"]')), "array<string>", STRICT_JSON)
    return F.coalesce(line.rlike(r"^[ \t\r\n]*\{") & (F.size(both) == 2) & (F.get(both, F.lit(1)) == digest), F.lit(False))


def file_health(lines: DataFrame) -> DataFrame:
    """Per file: its lines, the lines that are not a JSON object, and ``bad``."""
    return (
        lines.groupBy("file_name")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(~is_json_object(F.col("line"))).alias("bad_lines"),
        )
        .withColumn("bad", F.col("bad_lines") > 0)
    )


def source_ranks(lines: DataFrame) -> DataFrame:
    """``file_name, source_rank``: 0 for the canonical file, then 1, 2, ... by name."""
    files = lines.select("file_name").distinct()
    others = global_rank(files.filter(F.col("file_name") != CANONICAL_FILE), [F.col("file_name")], "source_rank")
    canon = files.filter(F.col("file_name") == CANONICAL_FILE).withColumn("source_rank", F.lit(0).cast("bigint"))
    return canon.unionByName(others).withColumn("source_rank", F.col("source_rank").cast("int"))


def parse_listing_lines(lines: DataFrame) -> DataFrame:
    """Each line as the ten listing fields by key (declared schema)."""
    parsed = F.from_json(F.col("line"), schemas.LISTING)
    return lines.select("file_name", "line_no", parsed.alias("_l")).select(
        "file_name", "line_no", *[F.col(f"_l.{c}").alias(c) for c in schemas.LISTING_COLUMNS]
    )


def scan_shards(lines: DataFrame, fail_on_bad_canonical: bool = False) -> DataFrame:
    """Rows of every readable file with ``source_rank``; bad files skipped whole."""
    health = file_health(lines)
    if fail_on_bad_canonical:
        bad_canon = health.filter((F.col("file_name") == CANONICAL_FILE) & F.col("bad"))
        if not bad_canon.isEmpty():
            raise ValueError(f"the canonical file {CANONICAL_FILE} cannot be read; refusing to merge")
    good = health.filter(~F.col("bad")).select("file_name")
    ranks = source_ranks(lines)
    rows = parse_listing_lines(lines.join(good, "file_name", "left_semi"))
    return rows.join(ranks, "file_name").select(
        "source_rank", "file_name", "line_no", *schemas.LISTING_COLUMNS
    )


def union_profile(scanned: DataFrame, health: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per readable file: rows it adds to the union and its null counts."""
    per_file = scanned.groupBy("file_name").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("salary").isNull()).alias("null_salary"),
        F.count_if(F.col("job_url").isNull()).alias("null_url"),
        F.count_if(F.col("description").isNull()).alias("null_description"),
    )
    good = health.filter(~F.col("bad")).select("file_name")
    return (
        good.join(ranks, "file_name")
        .join(per_file, "file_name", "left")
        .select(
            "file_name", "source_rank",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
              for c in ("rows", "null_salary", "null_url", "null_description")],
        )
    )


def first_per_url(scanned: DataFrame, collected: DataFrame | None = None) -> DataFrame:
    """The first row per ``job_url`` by source rank and line; nulls are one group.

    ``collected`` listings (with ``shard``, ``start`` and ``card_pos``) follow
    after all files, by shard, unit and place on the page.
    """
    if collected is None:
        return keep_first(scanned, ["job_url"], ["source_rank", "line_no"])
    places = ["line_no", "shard", "country", "category", "keyword", "start", "card_pos"]
    both = scanned.unionByName(collected, allowMissingColumns=True)
    return keep_first(both, ["job_url"], [F.col("source_rank").asc_nulls_last(), *places])


def canonical_order(survivors: DataFrame) -> DataFrame:
    """Survivors with their 1-based ``rank`` in canonical order, nulls first."""
    order = [F.col(c).asc_nulls_first() for c in SORT_COLUMNS]
    return global_rank(survivors, order, "rank")


def merge(lines: DataFrame, fail_on_bad_canonical: bool = True, collected: DataFrame | None = None) -> DataFrame:
    """The canonical dataset: first row per URL, ranked in canonical order."""
    scanned = scan_shards(lines, fail_on_bad_canonical)
    return canonical_order(first_per_url(scanned, collected))


def delta(scanned: DataFrame) -> DataFrame:
    """First row per URL among non-canonical files whose URL the canonical file lacks."""
    canon_urls = scanned.filter(F.col("file_name") == CANONICAL_FILE).select(
        F.col("job_url").alias("_u")
    ).distinct()
    shard_rows = first_per_url(scanned.filter(F.col("file_name") != CANONICAL_FILE))
    return shard_rows.join(
        canon_urls, shard_rows["job_url"].eqNullSafe(canon_urls["_u"]), "left_anti"
    )
