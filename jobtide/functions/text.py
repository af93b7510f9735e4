"""Column functions for the string rules shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip sees it: Unicode White_Space plus the
# four ASCII separators U+001C..U+001F.  Spark's trim only removes spaces.
_WS = r"[\s\x{1c}-\x{1f}]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"


def ustrip(col: Column) -> Column:
    """Strip Unicode white space from both ends, as Python's ``str.strip``."""
    return F.regexp_replace(col, _EDGE_WS, "")


def normal_form(col: Column) -> Column:
    """Lower case, white-space runs collapsed to one space, ends stripped."""
    return ustrip(F.regexp_replace(F.lower(col), rf"(?U){_WS}+", " "))


def shard_name(device_id: Column) -> Column:
    """Shard of a raw device id: every character that is not a Unicode letter,
    a Unicode digit, '-' or '_' becomes '_', one for one; null gives 'local'."""
    return F.coalesce(F.regexp_replace(device_id, r"[^\p{L}\p{N}_\-]", "_"), F.lit("local"))


def unit_id(country: Column, category: Column, keyword: Column) -> Column:
    """Display and cursor key of a unit: the three columns joined by '|',
    unescaped.  Joins always use the three columns, never this id."""
    return F.concat_ws("|", country, category, keyword)


def posting_key(job_url: Column) -> Column:
    """Posting identity of a URL: everything from the first '?' or '#' removed."""
    return F.regexp_extract(job_url, r"^[^?#]*", 0)


def split_spec(spec: Column) -> Column:
    """Entries of a comma-separated list: stripped, lower-cased, blanks dropped."""
    parts = F.transform(F.split(spec, ","), lambda p: F.lower(ustrip(p)))
    return F.filter(parts, lambda p: p != F.lit(""))
