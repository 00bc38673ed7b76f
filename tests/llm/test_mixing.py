import random
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow as pa
import pytest

from clicksieve.llm.mixing import Level, Recipe, allocate_budgets, mix, resample
from clicksieve.llm.queries import source_mixture
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_jvm_only,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

MIXTURE_LEVELS = (
    Level("domain", {"web": 3}),
    Level("lang"),
    Level("source", {"banned": 0}),
)


def budgets(spark, token_counts, recipe):
    leaves = pa.table(
        {
            "leaf": [path.split("/") for path in token_counts],
            "tokens": list(token_counts.values()),
        }
    )
    return {
        "/".join(row.leaf): row.budget
        for row in allocate_budgets(spark.createDataFrame(leaves), recipe).collect()
    }


@pytest.mark.parametrize(
    ("available", "expected"),
    [
        pytest.param(
            (9000, 9000, 9000, 9000), (150, 150, 300, 200), id="weights alone"
        ),
        pytest.param(
            (10, 9000, 9000, 9000), (10, 290, 300, 200), id="a sibling makes it good"
        ),
        pytest.param(
            (10, 40, 9000, 9000), (10, 40, 550, 200), id="then the other language"
        ),
        pytest.param((10, 40, 50, 9000), (10, 40, 50, 700), id="then the other domain"),
        pytest.param((10, 40, 50, 60), (10, 40, 50, 60), id="too little in all"),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, available, expected
):
    paths = ("web/en/a", "web/en/b", "web/de/a", "books/en/c")
    token_counts = dict(zip(paths, available)) | {"web/fr/banned": 9000}
    assert budgets(spark, token_counts, Recipe(MIXTURE_LEVELS, tokens=800)) == dict(
        zip(paths, expected)
    )


def test_path_weights_override_name_weights_and_epochs_add_capacity(spark):
    levels = (Level("domain"), Level("lang", {"en": 3, ("books", "en"): 1}))
    token_counts = {"web/en": 20, "web/de": 900, "books/en": 900, "books/de": 900}
    expected = {"web/en": 50, "web/de": 50, "books/en": 50, "books/de": 50}
    assert (
        budgets(spark, token_counts, Recipe(levels, tokens=200, max_epochs=2.5))
        == expected
    )


def test_random_tree_budgets_sum_exactly_to_target(spark):
    rng = random.Random(0)
    token_counts = {
        "/".join(rng.choices("abcdefg", k=3)): int(10 ** rng.uniform(0, 12))
        for _ in range(200)
    }
    levels = [Level(name, {node: rng.random() for node in "abcdefg"}) for name in "xyz"]
    actual = budgets(spark, token_counts, Recipe(levels, corpus_share=0.5))
    assert sum(actual.values()) == sum(token_counts.values()) // 2
    assert all(0 <= actual[path] <= token_counts[path] for path in token_counts)


def test_each_leaf_fills_budget_with_shortest_prefix_of_shuffled_epochs(spark):
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.randint(1, 30), "en", "hot" if n % 10 else "rare")
        for n in range(1500)
    ]
    docs = documents(spark, rows)
    recipe = Recipe([Level("source")], tokens=11_000, max_epochs=3, seed=5)
    expected = defaultdict(list)
    for row in (
        mix(docs, replace(recipe, tokens=10**9)).orderBy("epoch", "position").collect()
    ):
        if sum(prev.n_tokens for prev in expected[row.source]) < 5500:
            expected[row.source].append(row)
    assert sorted(mix(docs.repartition(7), recipe).collect()) == sorted(
        expected["hot"] + expected["rare"]
    )
    assert {row.epoch for row in expected["hot"]} == {0} and {
        row.epoch for row in expected["rare"]
    } == {0, 1, 2}
    epoch0_ids, epoch1_ids = (
        [row.doc_id for row in expected["rare"] if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert epoch0_ids != epoch1_ids and sorted(epoch0_ids) == sorted(
        epoch1_ids
    ) == list(range(0, 1500, 10))


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    levels = [Level("source", groups={"src0": "web"}), Level("lang"), Level("source")]
    resampled_df = resample(docs, Recipe(levels, corpus_share=2, max_epochs=2))
    rows = resampled_df.collect()
    assert resampled_df.columns == docs.columns
    assert_columns_preserved(rows)
    assert Counter(row[:4] for row in rows) == Counter(
        [row for row in make_edge_case_rows() if (row[1] or "").strip()] * 2
    )


def test_empty_table_and_negative_weight(spark):
    assert mix(documents(spark, []), Recipe([Level("source")])).collect() == []
    with pytest.raises(ValueError, match="negative"):
        Level("source", {"a": -1})


def test_sample_table(spark, large_dir):
    mixture_df = source_mixture(spark, large_dir)
    assert_jvm_only(mixture_df)
    token_counts = dict(mixture_df.groupBy("domain").sum("n_tokens").collect())
    shares = {
        domain: 19 * count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(
        {"web": 8, "news": 4, "books": 4, "wiki": 3}, rel=0.03
    )
