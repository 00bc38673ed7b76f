"""Classify text quality with interpretable rules learned from labels.

Statistics and predictions are Spark expressions in a single projection, with no shuffle or Python UDFs.
Only training runs outside Spark, on the statistics of a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    broadcast,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from clicksieve.llm.decision_list import DecisionList, learn_decision_list
from clicksieve.llm.expressions import (
    WORD,
    array_sum,
    bind,
    find_matches,
    record,
    text_or_empty,
)
from clicksieve.llm.frames import with_struct_fields

# Maps each feature to its (numerator, denominator) statistics. A denominator of None means the raw count.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_ends_per_word": ("n_sentence_ends", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}

_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class BaseThresholds:
    """Fixed thresholds that reject a text regardless of the labels."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self) -> Column:
        """Return the rejection predicate over the columns of :func:`text_statistics`."""
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text, splitting words on ASCII whitespace.

    ``n_lines`` counts lines that contain a word, and ``n_dup_lines`` counts those that duplicate an earlier
    line. ``n_repeat_words`` counts the words covered by word trigrams that occur more than once.
    """

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def compute_counts(parts: Column) -> Column:
        counts = {
            "n_words": size(parts.words),
            "word_chars": length(array_join(parts.words, "")),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
            "n_lines": size(parts.lines),
            "n_sentence_ends": count_matches(r"[.!?]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_digits": count_matches(r"[0-9]"),
        }
        return record(**{name: value.cast("long") for name, value in counts.items()})

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(record(words=find_matches(text, WORD), lines=lines), compute_counts)


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    thresholds: BaseThresholds = BaseThresholds(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DecisionList:
    """Learn a decision list from at most ``max_examples`` labelled documents, sampled by id hash.

    Labels are 1 for good and 0 for bad. Multiple labels for an id are resolved by majority vote, with ties
    counting as good. Null ids and labels are ignored, as are texts that fail the base thresholds, since the
    rules never apply to them. With no training examples, the decision list keeps every document.
    """
    id_hash = xxhash64("id")
    sample_df = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg((avg("label") >= 0.5).alias("good"))
        .orderBy(id_hash, "id")
        .limit(max_examples)
    )
    texts_df = docs.select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    stats_df = with_struct_fields(
        texts_df.join(broadcast(sample_df), "id"), text_statistics(col("text"))
    )
    rows = (
        stats_df.filter(~thresholds.failed())
        .select(
            id_hash.alias("draw"),
            "good",
            *(value.alias(name) for name, value in _build_features(col).items()),
        )
        .orderBy("draw", *FEATURES)
        .take(max_examples)
    )
    features = {name: np.array([row[name] for row in rows], float) for name in FEATURES}
    return learn_decision_list(features, np.array([row.good for row in rows], bool))


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    thresholds: BaseThresholds = BaseThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add the :func:`text_statistics` columns, ``base_failed``, ``kept`` and the matching learned ``rule``, if any.

    Null and empty texts have no words, so they fail the base thresholds. Long texts are processed in full. A value
    equal to a threshold does not exceed it. Rows are evaluated independently, so duplicate rows get identical
    results and empty input returns no rows. Existing columns with the same names are overwritten.
    """
    stats_df = with_struct_fields(docs, text_statistics(text_or_empty(text_col)))
    failed = thresholds.failed()
    decision = rules.decide(_build_features(col))
    result_cols = {
        "base_failed": failed,
        "kept": ~failed & decision.verdict,
        "rule": when(~failed, decision.rule),
    }
    return stats_df.withColumns(result_cols)


def _build_features(get_statistic: Callable[[str], Column]) -> dict[str, Column]:
    return {
        name: get_statistic(numerator)
        / (greatest(get_statistic(denominator), lit(1)) if denominator else 1)
        for name, (numerator, denominator) in FEATURES.items()
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting the n-grams so that duplicates are adjacent."""
    n_ngrams = greatest(size(words) - (_REPEAT_WINDOW - 1), lit(0))

    def build_ngram(first_word: Column, i: Column) -> Column:
        return record(
            words=concat_ws(
                " ",
                first_word,
                *(words[i + offset] for offset in range(1, _REPEAT_WINDOW)),
            ),
            at=i,
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == get(sorted_ngrams, i - 1).words) | (
                ngram.words == get(sorted_ngrams, i + 1).words
            )

        return sort_array(F.filter(sorted_ngrams, has_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return array_sum(transform(gaps, lambda gap: least(gap, lit(_REPEAT_WINDOW))))

    ngrams = sort_array(transform(F.slice(words, 1, n_ngrams), build_ngram))
    return bind(bind(ngrams, find_duplicate_starts), count_covered_words)
