"""Salted joins for adding group aggregates to rows with heavily skewed keys.

A window or a plain join would send all rows of a hot key, such as a placeholder id, to a single task.
Instead, groups are partially aggregated on the map side and joined back on the key plus a salt. Each
group tracks the salts its rows may have and is replicated only for those, so small groups see little
replication. There are about as many salts as shuffle partitions, up to 4,096. Both sides of the join
are plain shuffles, so adaptive query execution can split them further.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from ctypes import c_int64
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from clicksieve.session import get_shuffle_partitions
from clicksieve.sources.storage import materialize

# A salt has a low (fine) and a high (coarse) digit. Each group tracks a digit's values in a 64-bit mask.
_SALT_BASE = 64

MAX_BROADCAST_ROWS = 200_000


def _salt_digits(spread_by: str) -> dict[str, Column]:
    bucket = pmod(F.hash(spread_by), lit(_SALT_BASE**2))
    return {"fine": bucket % _SALT_BASE, "coarse": (bucket / _SALT_BASE).cast("int")}


def collect_salts(spread_by: str, row_filter: Column | None = None) -> Column:
    """Aggregate the per-group salt bitmasks for :func:`salted_join`; ``row_filter`` selects the rows to be joined."""

    def build_digit_bitmask(digit: Column) -> Column:
        bit = call_function("shiftleft", lit(1).cast("long"), digit)
        return bit_or(bit if row_filter is None else when(row_filter, bit))

    return struct(
        *(
            build_digit_bitmask(digit).alias(name)
            for name, digit in _salt_digits(spread_by).items()
        )
    ).alias("_salts")


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to their groups, salting the join key with a hash of the ``spread_by`` column."""
    num_coarse_salts = min(
        max(get_shuffle_partitions(rows.sparkSession) // _SALT_BASE, 1), _SALT_BASE
    )
    stride_mask = sum(1 << bit for bit in range(0, _SALT_BASE, num_coarse_salts))
    replicated_groups = (
        groups.withColumn("_fine", explode(sequence(lit(0), lit(_SALT_BASE - 1))))
        .filter("bit_get(_salts.fine, _fine) = 1")
        .withColumn("_coarse", explode(sequence(lit(0), lit(num_coarse_salts - 1))))
        .filter(
            expr("shiftrightunsigned(_salts.coarse, _coarse)").bitwiseAND(
                c_int64(stride_mask).value
            )
            != 0
        )
        .withColumn("_salt", col("_coarse") * _SALT_BASE + col("_fine"))
        .drop("_salts", "_fine", "_coarse")
    )
    digits = _salt_digits(spread_by)
    salt = digits["coarse"] % num_coarse_salts * _SALT_BASE + digits["fine"]
    # Rows with a null join key never match, so they can go to any partition.
    keys_not_null = reduce(operator.and_, (col(key).isNotNull() for key in keys))
    salted_rows = rows.withColumn(
        "_salt", when(keys_not_null, salt).otherwise(F.hash(spread_by))
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it would broadcast millions of rows.
    return salted_rows.join(
        replicated_groups.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow, usually small lookup table, choosing a broadcast or salted join based on its row count."""
    materialized_lookup = materialize(lookup, "lookup")
    if materialized_lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(materialized_lookup), list(keys), how)
    lookup_with_salts = materialized_lookup.join(
        rows.groupBy(*keys).agg(collect_salts(spread_by)), list(keys)
    )
    return salted_join(rows, lookup_with_salts, keys, spread_by, how)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    having: Column | None = None,
    spread_by: str = "id",
) -> DataFrame:
    """Add named group aggregates to every row; they are null if any key is null or the group fails ``having``."""
    groups = (
        rows.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*aggregates, collect_salts(spread_by))
    )
    if having is not None:
        groups = groups.filter(having)
    return salted_join(rows, groups, keys, spread_by, "left")


def anti_join_seen(
    new_rows: DataFrame, seen: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the new rows whose keys are not in the much larger ``seen`` table.

    A plain anti join always shuffles its right side. Semi-joining that side to the new keys first
    lets Spark scan it without a shuffle whenever the new rows are small enough to broadcast.
    """
    keys = list(keys)
    return new_rows.join(
        seen.select(keys).join(new_rows.select(keys), keys, "left_semi"),
        keys,
        "left_anti",
    )
