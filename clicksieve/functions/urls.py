"""Lenient URL parsing. Recorded page URLs are often not valid URIs, so none is rejected."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    length,
    lit,
    lower,
    nullif,
    substr,
    substring_index,
)

from clicksieve.functions.text import lower_ascii


def _authority_and_path(url: str) -> Column:
    """Extract the part between the scheme and the query or fragment, or null if there is no scheme."""
    base_url = substring_index(substring_index(url, "?", 1), "#", 1)
    return substr(base_url, nullif(instr(url, "://"), lit(0)) + len("://"))


def _authority(url: str) -> Column:
    return substring_index(_authority_and_path(url), "/", 1)


def host(url: str) -> Column:
    """Extract the lowercased host, including any port."""
    return lower_ascii(_authority(url))


def path(url: str) -> Column:
    """Extract the path without the query or fragment, defaulting to ``/``."""
    return concat(
        lit("/"), substr(_authority_and_path(url), length(_authority(url)) + 2)
    )


def section(url: str) -> Column:
    """Extract the first path segment, which distinguishes product pages, landing pages and guides."""
    return lower(substring_index(path(url), "/", 2))
