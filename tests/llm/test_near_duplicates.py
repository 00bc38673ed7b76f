import itertools
import random
from fractions import Fraction

import duckdb
import numpy as np
import pytest

from clicksieve.llm import near_duplicates
from clicksieve.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from clicksieve.llm.queries import near_duplicate_components
from clicksieve.llm.similarity_sketch import Banding, sketch_sets
from clicksieve.llm.statements import NEAR_DUPLICATE_COMPONENTS
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_clusters(texts, width, threshold):
    """Compare all pairs and return each text's shingle count and the lowest index in its connected component."""
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(doc[i : i + width]) for i in range(max(len(doc) - width + 1, 1))} - {()}
        for doc in tokenized
    ]
    labels = list(range(len(texts)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingles), 2):
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return list(zip(map(len, shingles), labels))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.85), (5, 0.8)])
def test_clusters_near_threshold_match_brute_force(spark, width, threshold):
    rng = random.Random(width)
    texts = [generate_text("family", 90)]
    for _ in range(150):
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(1, 3), rng))
    texts += [
        texts[7].upper().replace("É", "é"),
        "É a b",
        "é a b",
        "a  B",
        "A\tb",
        "a",
        "",
        None,
        " ",
    ]
    texts += [texts[9]] * 30
    rng.shuffle(texts)
    docs = documents(spark, enumerate(texts))
    rows = (
        near_duplicate_groups(
            docs, SimilarityConfig(width, threshold), block_bytes=20_000
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_shingles, row.component_id) for row in rows] == brute_force_clusters(
        texts, width, threshold
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_threshold_is_inclusive_and_edge_case_rows_are_evaluated_independently(spark):
    words = [f"w{n}" for n in range(200)]
    texts = [
        " ".join(part)
        for part in (words[:100], words[:85], words[100:], words[100:184])
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, texts[0]), *make_edge_case_rows()])
    )
    rows = near_duplicate_groups(docs, SimilarityConfig(1, 0.85)).collect()
    assert len(rows) == docs.count()
    assert_columns_preserved(rows)
    assert {(row.doc_id, row.component_id) for row in rows if not row.kept} == {
        (1, 0),
        (None, 0),
    }


def test_oversized_boilerplate_buckets_are_pruned_without_losing_matches(
    spark, monkeypatch
):
    texts = [
        f"{generate_text('boilerplate', 200)} {generate_text(n, 45)}"
        for n in range(600)
    ]
    texts += [
        f"{generate_text('boilerplate', 190)} {generate_text(n, 45)}" for n in range(5)
    ]
    member_counts = []
    compare_members = near_duplicates._against_each_other

    def count_members(members, block_bytes):
        member_counts.append(
            members.filter(f"load > {block_bytes}").select("node").distinct().count()
        )
        return compare_members(members, block_bytes)

    monkeypatch.setattr(near_duplicates, "_against_each_other", count_members)
    groups = near_duplicate_groups(
        documents(spark, enumerate(texts)),
        SimilarityConfig(3, 0.85),
        block_bytes=20_000,
    )
    assert groups.orderBy("doc_id").select(
        "n_shingles", "component_id"
    ).collect() == brute_force_clusters(texts, 3, 0.85)
    assert 0 < member_counts[0] <= 10


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = generate_text("copied", 200)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (8, f"{text} more"),
        (8, generate_text("other", 50)),
        (9, None),
        (10, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [rows[0], *rows[-3:]]


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [2, 20, 2000])
def test_sketches_estimate_jaccard_at_least_as_precisely_as_independent_hashes(size):
    elements = np.random.default_rng(0).integers(
        2**63, size=(300, size * 3 // 2), dtype=np.uint64
    )
    overlapping = elements[:, :size], elements[:, -size:]
    left, right = (
        sketch_sets(sets.ravel(), np.full(300, size), 128) for sets in overlapping
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.std() < 1.1 * np.sqrt(1 / 3 * 2 / 3 / 128)


def test_singleton_set_fills_every_sketch_coordinate():
    sketches = sketch_sets(np.arange(50, dtype=np.uint64), np.ones(50, int), 256)
    assert len(np.unique(sketches)) == sketches.size


def test_lsh_banding_finds_pairs_at_threshold():
    banding = Banding.for_threshold(0.8, 256, 1e-5)
    elements = np.random.default_rng(1).integers(
        2**63, size=(3000, 100), dtype=np.uint64
    )
    left, right = (
        banding.buckets(
            sketch_sets(sets.ravel(), np.full(3000, 90), banding.bands * banding.rows)
        )
        for sets in (elements[:, :90], elements[:, 10:])
    )
    assert (left == right).any(axis=1).all()


def test_sample_table(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(NEAR_DUPLICATE_COMPONENTS).to_arrow_table()
    assert_same_rows(near_duplicate_components(spark, medium_dir), expected)
