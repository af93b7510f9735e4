"""Reports over the capture feed and the ingested listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.functions.salary import parse_salary
from jobtide.functions.text import normal_form, posting_key, shard_name, unit_id
from jobtide.operators import merge as mg
from jobtide.operators import pages, units
from jobtide.operators.extract import required_present
from jobtide.operators.ingest import ListingPipeline
from jobtide.operators.ranking import running_max_before
from jobtide.plans.listings import posting_survivors
from jobtide.session import materialize
from jobtide.sources.tables import Catalog

UNIT = pages.UNIT


def utc_date(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def _ingested(spark, data_dir) -> DataFrame:
    cat = Catalog(spark, data_dir)
    return ListingPipeline(cat.search_captures, cat.detail_captures, cat.cursor_events).ingest()


def salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertised pay per country and currency over ingested listings."""
    rows = _ingested(spark, data_dir).filter(F.col("salary").isNotNull())
    return rows.groupBy("country", F.col("salary.currency").alias("currency")).agg(
        F.count("*").alias("listings"),
        F.min("salary.min_amount").alias("low"),
        F.max("salary.max_amount").alias("high"),
        F.avg("salary.min_amount").alias("avg_min"),
        F.avg("salary.max_amount").alias("avg_max"),
    )


def salary_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of the advertised maximum per currency (rank error
    at most 1/10000 of the group), from mergeable quantile summaries."""
    rows = _ingested(spark, data_dir).filter(F.col("salary").isNotNull())
    return rows.groupBy(F.col("salary.currency").alias("currency")).agg(
        F.count("*").alias("n"),
        F.percentile_approx("salary.max_amount", 0.5, 10000).alias("median_max"),
    )


def distinct_companies_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct companies per country (HyperLogLog++, 1% error)."""
    rows = _ingested(spark, data_dir)
    return rows.groupBy("country").agg(
        F.count("*").alias("listings"),
        F.approx_count_distinct("company_name", 0.01).alias("companies"),
    )


def top_companies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` companies with the most distinct postings in each country."""
    listings = pages.provenance_listings(Catalog(spark, data_dir).search_captures)
    keyed = listings.select("country", "company_name", posting_key(F.col("job_url")).alias("_key"))
    counts = keyed.distinct().groupBy("country", "company_name").agg(F.count("*").alias("postings"))
    w = Window.partitionBy("country").orderBy(F.desc("postings"), F.asc("company_name"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("country", "rank", "company_name", "postings")
    )


def postings_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings per country and posted week (Monday)."""
    listings = pages.provenance_listings(Catalog(spark, data_dir).search_captures)
    first = posting_survivors(listings)
    day = F.try_to_date(F.col("posted_date"), "yyyy-MM-dd")
    return first.groupBy("country", F.date_trunc("week", day).cast("date").alias("week")).agg(
        F.count("*").alias("postings")
    )


def capture_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture rows per shard, UTC day and status, with empty bodies."""
    caps = Catalog(spark, data_dir).search_captures
    return caps.groupBy(
        shard_name(F.col("device_id")).alias("shard"),
        utc_date(F.col("fetched_at")).alias("day"),
        "status",
    ).agg(
        F.count("*").alias("captures"),
        F.count_if(F.col("html").isNull() | (F.col("html") == "")).alias("empty"),
    )


def multi_shard_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units captured under two or more shards, with the sorted shards."""
    caps = Catalog(spark, data_dir).search_captures
    per = caps.select(*UNIT, shard_name(F.col("device_id")).alias("shard")).distinct()
    return (
        per.groupBy(*UNIT)
        .agg(F.array_sort(F.collect_list("shard")).alias("shards"))
        .filter(F.size("shards") >= 2)
        .select(unit_id(*[F.col(c) for c in UNIT]).alias("unit_id"), "shards")
    )


def shard_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards reached by two or more distinct device ids."""
    cat = Catalog(spark, data_dir)
    ids = (
        cat.search_captures.select("device_id")
        .unionByName(cat.cursor_events.select("device_id"))
        .filter(F.col("device_id").isNotNull())
        .distinct()
    )
    return (
        ids.groupBy(shard_name(F.col("device_id")).alias("shard"))
        .agg(F.array_sort(F.collect_list("device_id")).alias("device_ids"))
        .filter(F.size("device_ids") >= 2)
    )


def _row_digest(df: DataFrame, cols) -> F.Column:
    """A digest of a whole row in which null and every value are distinct."""
    parts = []
    for c in cols:
        v = F.col(c)
        if dict(df.dtypes)[c].startswith("timestamp"):
            v = F.unix_micros(v)
        parts.append(F.struct(v.isNull().alias("n"), v.cast("string").alias("v")))
    return F.sha2(F.to_json(F.array(*parts)), 256)


def exact_repeat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture ids delivered on more than one row, and whether the copies differ."""
    cat = Catalog(spark, data_dir)
    out = None
    for name, df in (("search_captures", cat.search_captures), ("detail_captures", cat.detail_captures)):
        digest = _row_digest(df, df.columns)
        per = (
            df.groupBy("capture_id")
            .agg(F.count("*").alias("copies"), F.count_distinct(digest).alias("_versions"))
            .filter(F.col("copies") > 1)
            .select(
                F.lit(name).alias("table_name"), "capture_id", "copies",
                (F.col("_versions") > 1).alias("conflict"),
            )
        )
        out = per if out is None else out.unionByName(per)
    return out


def recapture_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with two or more usable captures whose bodies differ."""
    caps = Catalog(spark, data_dir).search_captures.filter(pages.is_usable())
    distinct = caps.select(
        *pages.REQUEST, "capture_id", "fetched_at", F.sha2("html", 256).alias("_h")
    ).dropDuplicates(["capture_id"])
    return (
        distinct.groupBy(*pages.REQUEST)
        .agg(
            F.count("*").alias("captures"),
            F.count_distinct("_h").alias("versions"),
            F.min_by("capture_id", F.struct("fetched_at", "capture_id")).alias("kept_capture_id"),
        )
        .filter((F.col("captures") >= 2) & (F.col("versions") >= 2))
    )


def capture_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows fetched earlier than some row that arrived before them."""
    caps = Catalog(spark, data_dir).search_captures.select("capture_id", "fetched_at").dropDuplicates(["capture_id"])
    with_prev = running_max_before(caps, "capture_id", "fetched_at", "_prev")
    late = F.floor(
        (F.unix_micros(F.col("_prev")) - F.unix_micros(F.col("fetched_at"))) / F.lit(1_000_000)
    ).cast("bigint")
    return with_prev.select("capture_id", "fetched_at", late.alias("lateness_seconds")).filter(
        F.col("lateness_seconds") > 0
    )


def repost_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings that reappear under new posting ids with the same company,
    title and location (compared in normal form)."""
    listings = pages.provenance_listings(Catalog(spark, data_dir).search_captures)
    first = posting_survivors(listings)
    normed = first.select(
        normal_form(F.col("job_title")).alias("title_norm"),
        normal_form(F.col("company_name")).alias("company_norm"),
        normal_form(F.col("location")).alias("location_norm"),
        "posting_key",
    )
    return (
        normed.groupBy("title_norm", "company_norm", "location_norm")
        .agg(F.count("*").alias("postings"), F.min("posting_key").alias("first_key"))
        .filter(F.col("postings") >= 2)
    )


def taxonomy_names(taxonomy: DataFrame) -> DataFrame:
    """Normal forms of every job name and alias: ``category, keyword, norm, via``."""
    jobs = units.flatten_taxonomy(taxonomy)
    names = jobs.select("category", "keyword", normal_form(F.col("keyword")).alias("norm"),
                        F.lit("name").alias("via"))
    aliases = jobs.select("category", "keyword", F.explode("alternative_names").alias("_a")).select(
        "category", "keyword", normal_form(F.col("_a")).alias("norm"), F.lit("alias").alias("via")
    )
    return names.unionByName(aliases).filter(F.col("norm").isNotNull())


def match_titles(titles: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Titles matched to jobs by name or alias; a name match hides an alias match."""
    names = taxonomy_names(taxonomy)
    hits = titles.withColumn("norm", normal_form(F.col("job_title"))).join(names, "norm")
    return hits.groupBy("job_title", "category", "keyword").agg(
        F.min(F.when(F.col("via") == "name", 0).otherwise(1)).alias("_p")
    ).select("job_title", "category", "keyword",
             F.when(F.col("_p") == 0, "name").otherwise("alias").alias("via"))


def title_to_job_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listing titles mapped to taxonomy jobs by name or alias."""
    cat = Catalog(spark, data_dir)
    titles = pages.provenance_listings(cat.search_captures).select("job_title").distinct()
    return match_titles(titles, cat.job_taxonomy)


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts a collect run and a merge report, as rows."""
    cat = Catalog(spark, data_dir)
    total = cat.search_captures.select(*UNIT).distinct().agg(F.count("*").alias("value")).select(
        F.lit("units_total").alias("metric"), F.lit(None).cast("string").alias("subject"), "value"
    )
    ingested = _ingested(spark, data_dir)
    saved = ingested.groupBy(unit_id(*[F.col(c) for c in UNIT]).alias("subject")).agg(
        F.count("*").alias("value")
    ).select(F.lit("rows_saved").alias("metric"), "subject", "value")
    lines = cat.shard_lines
    rows = materialize(
        mg.scan_shards(lines).select("source_rank", "file_name", "line_no", "job_url"), "scanned-lines"
    )
    scanned = rows.groupBy("file_name").agg(F.count("*").alias("_n"))
    loaded = lines.select("file_name").distinct().join(scanned, "file_name", "left").select(
        F.lit("rows_loaded").alias("metric"), F.col("file_name").alias("subject"),
        F.coalesce("_n", F.lit(0)).alias("value"),
    )
    merged = mg.first_per_url(rows).agg(F.count("*").alias("value")).select(
        F.lit("unique_merged").alias("metric"), F.lit(None).cast("string").alias("subject"), "value"
    )
    return total.unionByName(saved).unionByName(loaded).unionByName(merged).withColumn(
        "value", F.col("value").cast("bigint")
    )


# Hours a full-time year counts for hourly pay, and months for monthly pay.
HOURS_PER_YEAR = 2080
MONTHS_PER_YEAR = 12


def pay_period(text: F.Column) -> F.Column:
    """'hour', 'month' or 'year' as the salary text states it (default year)."""
    low = F.lower(text)
    return (
        F.when(low.rlike(r"(/|\bper|\ban?)\s*(hr|hour)\b|\bhourly\b"), "hour")
        .when(low.rlike(r"(/|\bper|\ban?)\s*(mo|month)\b|\bmonthly\b"), "month")
        .otherwise("year")
    )


def amount_value(part: F.Column) -> F.Column:
    """The amount of one side of a range as a number: digits with ',' or '.'
    grouping, an optional decimal part and an optional K suffix."""
    run = F.regexp_extract(part, r"[0-9]([0-9.,]*[0-9])?", 0)
    suffix = F.regexp_extract(part, r"[0-9][0-9.,]*\s*([kK])", 1)
    # Dots before groups of exactly three digits group thousands; a last comma
    # before one or two digits is a decimal comma.
    grouped_dot = run.rlike(r"^[0-9]{1,3}(\.[0-9]{3})+$")
    decimal_comma = run.rlike(r"^[0-9.]+,[0-9]{1,2}$")
    cleaned = F.when(grouped_dot | decimal_comma, F.translate(run, ",.", ".")).otherwise(F.translate(run, ",", ""))
    value = cleaned.try_cast("double")
    return F.when(suffix != "", value * 1000).otherwise(value)


def annual_pay(text: F.Column) -> F.Column:
    """``struct<currency, period, yearly_min, yearly_max>`` of a salary text, null if it has no range.

    Hourly pay counts 2080 hours a year and monthly pay 12 months.
    """
    period = pay_period(text)
    factor = F.when(period == "hour", HOURS_PER_YEAR).when(period == "month", MONTHS_PER_YEAR).otherwise(1)
    low, high = (amount_value(F.get(F.split(text, "-"), i)) * factor for i in (0, 1))
    salary = parse_salary(text)
    return F.when(salary.isNotNull(), F.struct(
        salary["currency"].alias("currency"), period.alias("period"), low.alias("yearly_min"), high.alias("yearly_max")
    ))


def pay_period_annualize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card salary ranges converted to yearly amounts by their stated period.

    Amounts keep decimals, dot or comma grouping and K suffixes.  The currency
    follows the card salary rules.  One row per valid card with a parsed salary.
    """
    valid = required_present(pages.listing_cards(Catalog(spark, data_dir).search_captures))
    paid = valid.withColumn("_pay", annual_pay(F.col("salary_text"))).filter(F.col("_pay").isNotNull())
    return paid.select("capture_id", "card_pos", "salary_text", "_pay.*")
