"""Deterministic sampling. Rows are selected by hashing their id, so partitioning and retries have no effect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    least,
    lit,
    row_number,
    sha2,
    substring,
    xxhash64,
)

from clicksieve.functions.numbers import is_sampled
from clicksieve.functions.times import TimestampLike
from clicksieve.operators.checks import ROW_LEVEL_CHECKS
from clicksieve.operators.violations import (
    count_violations,
    flag_events,
    is_bad,
    explode_failures,
    row_failure_bitmask,
)
from clicksieve.sources.storage import materialize, scratch_scope

# Each histogram pass extends the digest prefix by this many hex digits, giving at most 4,096 buckets.
_BUCKET_DIGITS = 3

MAX_SORTED_ROWS = 10_000


def digest(prefix: Column) -> Column:
    """Return the SHA-256 hash of ``<prefix>:<id>`` for each row."""
    return sha2(concat_ws(":", prefix, "id"), 256)


def sampled_audit(
    events: DataFrame, as_of: TimestampLike, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate row-level violations from one in ``downsample_factor`` events, as a quick check between audits."""
    sample = events.filter(is_sampled(xxhash64("id", lit(seed)), 1 / downsample_factor))
    return count_violations(
        sample.select(row_failure_bitmask(as_of, ROW_LEVEL_CHECKS)),
        checks=ROW_LEVEL_CHECKS,
    ).select(
        "check_name",
        col("records").alias("sampled_records"),
        col("violations").alias("sampled_violations"),
        (col("violations") * downsample_factor).alias("estimated_violations"),
    )


def stratified_review_sample(
    events: DataFrame, as_of: TimestampLike, k: int = 5
) -> DataFrame:
    """Sample up to ``k`` violations per check and reporting day, weighted to represent the whole stratum."""
    stratum_keys = ["check_name", "event_date"]
    violations = explode_failures(
        materialize(
            flag_events(events, as_of, "event_date").filter(is_bad()), "offenders"
        )
    )
    stratum_counts = violations.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_violations")
    )
    rank = row_number().over(
        Window.partitionBy(*stratum_keys).orderBy(digest(col("check_name")))
    )
    stratum_size = col("stratum_violations")
    return (
        violations.select(*stratum_keys, rank.alias("sample_rank"), "id")
        .filter(col("sample_rank") <= k)
        .join(stratum_counts, stratum_keys)
        .withColumn("weight", stratum_size / least(stratum_size, lit(k)))
    )


@scratch_scope()
def is_among_lowest(rows: DataFrame, row_digest: Column, count: int) -> Column:
    """Return a predicate matching exactly the ``count`` rows with the lowest digests. Digests must be distinct.

    A histogram of digest prefixes locates the bucket containing the cutoff. Longer prefixes
    narrow that bucket until it is small, and only then are its rows sorted.
    """
    bucket = materialize(rows.select(row_digest.alias("digest")), "digests")
    bucket_size, prefix_length = bucket.count(), 0
    if not 0 < count < bucket_size:
        return lit(count > 0)
    while bucket_size > MAX_SORTED_ROWS and prefix_length < 64:
        prefix_length += _BUCKET_DIGITS
        for prefix, bucket_size in sorted(
            bucket.groupBy(substring("digest", 1, prefix_length)).count().collect()
        ):
            if count <= bucket_size:
                break
            count -= bucket_size
        bucket = bucket.filter(col("digest").startswith(prefix))
    return (
        row_digest
        <= bucket.orderBy("digest").limit(count).agg(F.max("digest")).first()[0]
    )
