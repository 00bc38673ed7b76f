import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit

from clicksieve.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from clicksieve.llm.quality import apply_quality_rules, learn_quality_rules
from clicksieve.llm.queries import quality_verdicts, read_documents
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_jvm_only,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def compute_reference_statistics(text):
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def make_labels_df(spark, rows):
    labels = pa.array(rows, pa.struct({"doc_id": pa.int64(), "quality": pa.int32()}))
    return spark.createDataFrame(pa.Table.from_struct_array(labels))


def test_statistics_match_python_reference(spark):
    rng, parts = random.Random(0), [
        "a",
        "b",
        "B",
        "é😀",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        " ",
        "\x0b",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(300))) for _ in range(150)]
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        *(
            f"{generate_text(2, 15)} {generate_text(3, n)} {generate_text(2, 15)}"
            for n in (29, 30)
        ),
    ]
    texts.append("a " * 9000)
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    )
    rows = apply_quality_rules(
        docs.withColumn("n_words", lit("stale")), DecisionList()
    ).collect()
    assert len(rows) == docs.count()
    assert_columns_preserved(rows)
    assert [row.kept for row in rows[150:155]] == [False, True, False, True, False]
    for row in rows:
        assert (
            compute_reference_statistics(row.text or "").items() <= row.asDict().items()
        )


def test_learner_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in ("x", "y", "z", "noise")}
    is_negative = (features["x"] > 0.7) & (features["y"] <= 0.4) | (features["z"] > 0.9)
    model = learn_decision_list(features, ~is_negative ^ (rng.random(6000) < 0.05))
    conjunctions = {
        frozenset(
            (condition.feature, condition.above, round(condition.threshold, 1))
            for condition in rule.conditions
        )
        for rule in model.rules[:2]
    }
    assert conjunctions == {
        frozenset({("x", True, 0.7), ("y", False, 0.4)}),
        frozenset({("z", True, 0.9)}),
    }
    assert (
        model.default
        and np.mean(
            np.any([rule.holds(features) for rule in model.rules], axis=0)
            == is_negative
        )
        > 0.99
    )


def test_random_labels_produce_no_rules():
    rng = np.random.default_rng(1)
    assert (
        learn_decision_list({"x": rng.random(3000)}, rng.random(3000) < 0.8)
        == DecisionList()
    )


def test_first_matching_rule_takes_precedence(spark):
    rules = DecisionList(
        (
            Rule((Condition("x", True, 1),), True),
            Rule((Condition("x", True, 0),), False),
        )
    )
    decisions = [
        tuple(row[0])
        for row in spark.range(3).select(rules.decide({"x": col("id")})).collect()
    ]
    assert decisions == [(True, None), (False, "x > 0"), (True, "x > 1")]


def test_learned_rules_generalise_to_unlabelled_documents(spark):
    texts = [
        generate_text(n, 60).upper() if n % 4 == 0 else generate_text(n, 60)
        for n in range(200)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    )
    labels = [(n, int(n % 4 > 0)) for n in range(120)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (777, 0),
        (9000, 1),
    ]
    rules = learn_quality_rules(docs, make_labels_df(spark, labels), max_examples=100)
    rows = (
        apply_quality_rules(docs, rules).filter("doc_id BETWEEN 120 AND 199").collect()
    )
    assert all(row.kept == (row.doc_id % 4 > 0) for row in rows)
    assert all(row.rule.startswith("capital_share >") for row in rows if not row.kept)


def test_empty_tables(spark):
    rules = learn_quality_rules(documents(spark, []), make_labels_df(spark, []))
    assert (
        rules == DecisionList()
        and apply_quality_rules(documents(spark, []), rules).collect() == []
    )


def test_holdout_accuracy_on_sample_table(spark, medium_dir):
    docs = read_documents(spark, medium_dir)
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rules = learn_quality_rules(docs, labels.filter("doc_id % 3 > 0"))
    predictions = apply_quality_rules(
        docs.join(labels.filter("doc_id % 3 = 0"), "doc_id"), rules
    ).filter("NOT base_failed")
    assert predictions.selectExpr("avg(int(kept = (quality = 1)))").first()[0] >= 0.95


def test_sample_table(spark, sample_dir):
    result_df = quality_verdicts(spark, sample_dir)
    assert_jvm_only(result_df)
    for row in result_df.join(read_documents(spark, sample_dir), "doc_id").collect():
        assert compute_reference_statistics(
            row.text
        ).items() <= row.asDict().items() and not (row.kept and row.base_failed)
