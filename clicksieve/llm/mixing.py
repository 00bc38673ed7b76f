"""Mix a corpus to target weights by hierarchical budget allocation, using only built-in Spark functions.

Documents are grouped into the leaves of a hierarchy, usually domain, language and source. A node's
*capacity* is its token count times the maximum number of epochs. Budgets are allocated top-down by
water-filling: each node's budget is split among its children by weight, and any excess over a child's
capacity is redistributed to its siblings. A node gets less than its share only if all its children are
at capacity, so a shortfall is covered by siblings first and only then propagates to an ancestor.

Each leaf is then sampled epoch by epoch, with a seeded order per epoch, until its budget is met. Only
the final partial epoch needs a cutoff. It is located from the token totals of about sqrt(n) position
ranges and then within one range, so no task sorts a large leaf and the text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    element_at,
    explode,
    floor,
    lag,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from clicksieve.functions.numbers import total
from clicksieve.llm.expressions import WORD
from clicksieve.llm.frames import run_steps
from clicksieve.operators.skew import join_lookup
from clicksieve.sources.storage import materialize


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy, with the weights of its nodes relative to their siblings.

    A document's node is the value of ``column``, or the group that ``groups`` maps that value to. Keys
    of ``weights`` are node names or full paths from the root; paths take precedence. Null is treated as
    a regular node, and all values missing from ``groups`` form a single node. Weight 0 excludes a node.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    groups: Mapping[str, str] | None = None

    def __post_init__(self) -> None:
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def node(self) -> Column:
        """Return the document's node name at this level."""
        value = col(self.column).cast("string")
        return (
            value
            if self.groups is None
            else _map_lookup(self.groups, value).cast("string")
        )

    def weight(self, path: Column) -> Column:
        """Return the weight of the last node in ``path``."""
        by_name = {
            key: float(weight)
            for key, weight in self.weights.items()
            if isinstance(key, str)
        }
        paths = [key for key in self.weights if key not in by_name]
        by_path = (
            when(path == lit(list(key)), float(self.weights[key])) for key in paths
        )
        return coalesce(
            *by_path,
            _map_lookup(by_name, element_at(path, -1)),
            lit(float(self.default_weight)),
        )


@dataclass(frozen=True)
class Recipe:
    """A hierarchy and its token budget: ``tokens`` if set, otherwise ``corpus_share`` times the corpus token count."""

    levels: Sequence[Level]
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or min(self.tokens or 0, self.corpus_share, self.max_epochs) < 0
        ):
            raise ValueError(
                "a recipe needs a level, and its budget and epochs must not be negative"
            )


def mix(
    docs: DataFrame,
    recipe: Recipe,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens_col: str | None = None,
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``leaf``, ``n_tokens``, ``epoch`` and ``position``.

    Epochs start at 0. Token counts come from ``tokens_col`` if set, otherwise from the word count. Each leaf
    contributes the shortest prefix, ordered by epoch and position, that meets its budget, so it overshoots by
    less than one document. A larger budget only adds rows, and the result is independent of input partitioning.

    Documents without tokens, including null texts, are never sampled, and long ones are not truncated. Rows
    with the same id and text each count toward the budget and are selected or skipped together. If the corpus
    cannot fill the budget, all of it is repeated ``max_epochs`` times; empty input returns no rows. Input
    columns with the same names as the added columns are overwritten.
    """
    added_cols = ["leaf", "n_tokens", "epoch", "position"]
    input_cols = (
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    )
    return _explode_epochs(docs, recipe, id_col, text_col, tokens_col).select(
        *input_cols, *added_cols
    )


def resample(
    docs: DataFrame,
    recipe: Recipe,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens_col: str | None = None,
) -> DataFrame:
    """Return the same rows as :func:`mix`, with only the input columns."""
    return _explode_epochs(docs, recipe, id_col, text_col, tokens_col).select("row.*")


def allocate_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a ``budget`` to each ``leaf`` (a path) with its ``tokens``, and the ``target`` that weights alone give it.

    Budgets are whole tokens and sum to the recipe's, as far as the leaves can hold it. Excluded leaves are left out.
    """
    paths = [F.slice("leaf", 1, depth) for depth in range(1, len(recipe.levels) + 1)]
    budget = recipe.tokens
    if budget is None:
        budget = int(recipe.corpus_share * leaves.agg(total("tokens")).first()[0])
    for level, path in zip(recipe.levels, paths):
        leaves = leaves.filter(level.weight(path) > 0)

    root_cols = {"budget": lit(budget).cast("long"), "target": lit(float(budget))}
    parents = None
    for depth, (level, path) in enumerate(zip(recipe.levels, paths)):
        children = (
            leaves.groupBy(path.alias("path"))
            .agg(F.sum(floor(col("tokens") * recipe.max_epochs)).alias("capacity"))
            .withColumns(
                {
                    "parent": F.slice("path", 1, depth),
                    "weight": level.weight(col("path")),
                }
            )
        )
        with_parent_budget = (
            children.withColumns(root_cols)
            if parents is None
            else children.join(parents, "parent")
        )
        parents = _water_fill(with_parent_budget).withColumnRenamed("path", "parent")
    return leaves.join(parents.withColumnRenamed("parent", "leaf"), "leaf")


def _explode_epochs(
    docs: DataFrame, recipe: Recipe, id_col: str, text_col: str, tokens_col: str | None
) -> DataFrame:
    if tokens_col:
        token_count = col(tokens_col)
        has_tokens = col(tokens_col) > 0
    else:
        token_count = regexp_count(text_col, lit(WORD))
        has_tokens = col(text_col).rlike(WORD)
    rows = docs.filter(has_tokens).select(
        struct("*").alias("row"),
        array(*(level.node() for level in recipe.levels)).alias("leaf"),
        xxhash64(id_col, text_col).alias("identity"),
        token_count.cast("long").alias("n_tokens"),
    )
    epoch_plan = run_steps(
        docs.sparkSession, lambda: _plan_epochs(rows.drop("row"), recipe), "mixture"
    )
    in_partial_epoch = coalesce(
        _position(recipe, col("full_epochs")) <= col("cut"), lit(False)
    )
    n_epochs = col("full_epochs") + in_partial_epoch.cast("int")
    return (
        join_lookup(rows, epoch_plan, ["leaf"], "identity")
        .withColumn(
            "epoch", explode(when(n_epochs > 0, sequence(lit(0), n_epochs - 1)))
        )
        .withColumn("position", _position(recipe, col("epoch")))
    )


def _map_lookup(mapping: Mapping[str, object], key: Column) -> Column:
    if not mapping:
        return lit(None)
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def _water_fill(children: DataFrame) -> DataFrame:
    """Allocate each parent's ``budget`` by water-filling. Children saturate in order of capacity-to-weight ratio."""
    siblings = Window.partitionBy("parent")
    ordered_siblings = siblings.orderBy(col("capacity") / col("weight"), "path")
    cumulative = ordered_siblings.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    capacity = col("capacity")
    weight = col("weight")
    is_full = col("full")

    remaining_budget = col("budget") - F.sum(capacity).over(cumulative) + capacity
    remaining_weight = (
        F.sum(weight).over(siblings) - F.sum(weight).over(cumulative) + weight
    )
    unallocated = col("budget") - F.sum(when(is_full, capacity).otherwise(0)).over(
        siblings
    )
    # Round the running total rather than each share, so that the shares sum exactly.
    cumulative_share = floor(
        unallocated * try_divide("open_weight", F.max("open_weight").over(siblings))
    )
    share = col("shared") - lag("shared", default=0).over(ordered_siblings)
    return (
        children.withColumn(
            "full", capacity * remaining_weight <= remaining_budget * weight
        )
        .withColumn(
            "open_weight", F.sum(when(is_full, 0.0).otherwise(weight)).over(cumulative)
        )
        .withColumn("shared", cumulative_share)
        .select(
            "path",
            when(is_full, capacity).otherwise(share).alias("budget"),
            (col("target") * weight / F.sum(weight).over(siblings)).alias("target"),
        )
    )


def _position(recipe: Recipe, epoch: Column) -> Column:
    """Return a document's seeded sort key for the given epoch, from 0 to 2**63 - 1."""
    return shiftrightunsigned(xxhash64("identity", lit(recipe.seed), epoch), 1)


def _plan_epochs(rows: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each leaf's ``full_epochs`` and the inclusive cutoff position of its partial epoch, if any."""
    rows = materialize(rows, "token-counts")
    sizes = rows.groupBy("leaf").agg(
        F.sum("n_tokens").alias("tokens"), ceil(sqrt(count("*"))).alias("ranges")
    )
    budgets = allocate_budgets(materialize(sizes, "leaves"), recipe).selectExpr(
        "leaf",
        "ranges",
        "int(budget div tokens) AS full_epochs",
        "budget % tokens AS wanted",
    )
    budgets = materialize(budgets, "budgets")
    binned = (
        join_lookup(rows, budgets.filter("wanted > 0"), ["leaf"], "identity")
        .withColumn("cut", _position(recipe, col("full_epochs")))
        .withColumn("range", floor(col("cut") / 2.0**63 * col("ranges")))
    )
    last_range = join_lookup(
        binned.drop("wanted"),
        _find_budget_cutoff(binned, "range"),
        ["leaf", "range"],
        "identity",
    )
    return budgets.join(_find_budget_cutoff(last_range, "cut"), "leaf", "left").select(
        "leaf", "full_epochs", "cut"
    )


def _find_budget_cutoff(rows: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value where each leaf's running total reaches ``wanted``, and the tokens needed from it."""
    preceding = (
        Window.partitionBy("leaf")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.groupBy("leaf", order_col, "wanted")
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn(
            "wanted", col("wanted") - zeroifnull(F.sum("tokens").over(preceding))
        )
        .filter(col("wanted").between(1, col("tokens")))
        .drop("tokens")
    )
