"""Decision lists of threshold conjunctions, learned by sequential covering.

The learner follows IREP* (Cohen, "Fast Effective Rule Induction", 1995). It grows a rule on two thirds
of the examples, adding the threshold with the best FOIL gain until the rule has no false positives, and
prunes it on the remaining third. The examples that the rule covers are removed, and the next rule is
learned on the rest, until a rule is no better than chance on its pruning set.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, struct, when

Values = TypeVar("Values", np.ndarray, Column)
Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions and the verdict it predicts."""

    conditions: tuple[Condition, ...]
    verdict: bool

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Evaluate the conjunction on NumPy arrays or Spark columns."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. The first matching rule gives the verdict; the default applies if none matches."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def decide(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the ``verdict`` and the matching ``rule`` (null for the default)."""

        def build_result(verdict: bool, rule_text: str | None) -> Column:
            return struct(
                lit(verdict).alias("verdict"),
                lit(rule_text).cast("string").alias("rule"),
            )

        case_expr = when(lit(False), None)
        for rule in self.rules:
            case_expr = case_expr.when(
                rule.holds(features), build_result(rule.verdict, str(rule))
            )
        return case_expr.otherwise(build_result(self.default, None))

    def __str__(self) -> str:
        return "\n".join(
            [
                *(f"WHEN {rule} THEN {rule.verdict}" for rule in self.rules),
                f"ELSE {self.default}",
            ]
        )


def learn_decision_list(
    examples: Examples, labels: np.ndarray, seed: int = 0
) -> DecisionList:
    """Learn rules that cover the minority class. The default is the majority class, or true on a tie."""
    default = bool(2 * labels.sum() >= len(labels))
    is_target = labels != default
    uncovered = np.ones(len(labels), bool)
    rng = np.random.default_rng(seed)
    rules = []
    while (uncovered & is_target).any():
        pruning_mask = rng.random(len(labels)) < 1 / 3
        unpruned = _grow_rule(examples, is_target, uncovered & ~pruning_mask)
        if not (
            conditions := _prune_rule(
                unpruned, examples, is_target, uncovered & pruning_mask
            )
        ):
            break
        rules.append(Rule(conditions, not default))
        uncovered &= ~rules[-1].holds(examples)
    return DecisionList(tuple(rules), default)


def _grow_rule(
    examples: Examples, is_target: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    conditions = []
    while is_target[covered].any() and not is_target[covered].all():
        splits = (
            _find_best_threshold(name, values[covered], is_target[covered], above)
            for name, values in examples.items()
            for above in (True, False)
        )
        gain, condition = max(splits, key=operator.itemgetter(0))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return conditions


def _find_best_threshold(
    name: str, values: np.ndarray, is_target: np.ndarray, above: bool
) -> tuple[float, Condition | None]:
    """Return the highest FOIL gain and its condition for one feature and comparison direction."""
    distinct, inverse = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return 0.0, None
    n_correct = np.cumsum(np.bincount(inverse, is_target))[:-1]
    n_covered = np.cumsum(np.bincount(inverse))[:-1]
    if above:
        n_correct = is_target.sum() - n_correct
        n_covered = len(values) - n_covered
    gains = n_correct * np.log2(np.maximum(n_correct, 1) / n_covered / is_target.mean())
    best = int(gains.argmax())
    return gains[best], Condition(
        name, above, _round_between(float(distinct[best]), float(distinct[best + 1]))
    )


def _round_between(low: float, high: float) -> float:
    """Return a number with few significant digits in the middle half of the interval, to keep rules readable."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= tolerance and value < high
        ),
        low,
    )


def _prune_rule(
    conditions: Sequence[Condition],
    examples: Examples,
    is_target: np.ndarray,
    covered: np.ndarray,
) -> tuple[Condition, ...]:
    """Keep the shortest prefix with the best precision lower bound, or no conditions if that bound is at most 0.5."""
    best_precision, best_length = 0.5, 0
    for length, condition in enumerate(conditions, 1):
        covered = covered & condition.holds(examples)
        if (
            precision := _precision_lower_bound(
                int(is_target[covered].sum()), int(covered.sum())
            )
        ) > best_precision:
            best_precision, best_length = precision, length
    tightest_bounds = {
        (condition.feature, condition.above): condition
        for condition in conditions[:best_length]
    }
    return tuple(tightest_bounds.values())


def _precision_lower_bound(n_correct: int, n_covered: int) -> float:
    """Return the Laplace estimate of a rule's precision minus one standard deviation."""
    mean = (n_correct + 1) / (n_covered + 2)
    return mean - math.sqrt(mean * (1 - mean) / (n_covered + 3))
