"""URL normalisation as built-in column expressions (no Python UDF, stays in generated code).

A normalised URL is the stored text cut from the first ``#``, without surrounding white space, and
with everything before the first ``/`` after ``://`` (the scheme and host) in lower case; without such
a ``/`` that is all of it. The path and query keep their case. URL variants that differ only in
fragment, surrounding white space or scheme/host case therefore name the same page.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"
_AUTHORITY = r"(?s)^(.*?://[^/]*)(/.*)$"


def normalise_url(url: Column) -> Column:
    """Normalised form of ``url`` (null stays null)."""
    whole = F.regexp_replace(F.substring_index(url, "#", 1), _EDGE_SPACE, "")
    authority = F.regexp_extract(whole, _AUTHORITY, 1)
    path = F.regexp_extract(whole, _AUTHORITY, 2)
    return F.when(path != "", F.concat(F.lower(authority), path)).otherwise(F.lower(whole))


def is_web_url(url: Column) -> Column:
    """True when the (normalised) URL is an absolute http or https address."""
    low = F.lower(url)
    return low.startswith("http://") | low.startswith("https://")


def link_target_url(dst_url: Column) -> Column:
    """Normalised link target, or null when missing, empty or not an http(s) address."""
    normal = normalise_url(dst_url)
    return F.when(is_web_url(normal), normal)
