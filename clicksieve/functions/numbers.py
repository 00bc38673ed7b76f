"""Numeric column expressions for rates, aggregates and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    shiftrightunsigned,
    signum,
    struct,
    when,
)

from clicksieve.schemas import RATE_TYPE

# Published rates and percentages are rounded to four decimal places, although their columns have a scale of six.
_RATE_SCALE = 10_000


def to_wide_decimal(count: Column) -> Column:
    """Cast a count to a decimal wide enough to multiply two counts without overflow."""
    return count.cast("decimal(38,0)")


def rate(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, rounding half away from zero. Return 0 if the denominator is 0.

    Integer division avoids the double rounding that decimal division would introduce.
    """
    dividend = to_wide_decimal(numerator)
    divisor = to_wide_decimal(nullif(denominator, lit(0)))
    scaled_abs = call_function(
        "div", F.abs(dividend) * (2 * _RATE_SCALE) + divisor, divisor * 2
    )
    scaled_rate = scaled_abs * signum(dividend).cast("long")
    return coalesce(scaled_rate.cast("decimal(20,0)") / _RATE_SCALE, lit(0)).cast(
        RATE_TYPE
    )


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum ``amount`` over a group, optionally filtered by ``condition``. Return 0 if no rows match."""
    if condition is not None:
        amount = when(condition, col(amount) if isinstance(amount, str) else amount)
    return coalesce(F.sum(amount), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return the sum of each column, aliased to the original column name."""
    return [total(name).alias(name) for name in names]


def global_aggregates(df: DataFrame, *aggregates: Column) -> Column:
    """Return a struct of named aggregates over all rows, as a scalar subquery usable from any DataFrame."""
    return df.agg(struct(*aggregates)).scalar()


def is_sampled(key_hash: Column, fraction: float) -> Column:
    """Return true for the given fraction of 64-bit hashes, so sampling is deterministic across retries."""
    return shiftrightunsigned(key_hash, 11) < fraction * 2**53
