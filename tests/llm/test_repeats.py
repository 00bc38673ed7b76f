import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicksieve.llm import repeats
from clicksieve.llm.queries import read_documents, repeated_passages
from clicksieve.llm.repeats import remove_repeats
from clicksieve.llm.suffix_sort import multikey_quicksort
from clicksieve.session import session_settings
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_remove_repeats(texts, length):
    """Yield each text's removed spans and remaining bytes by counting every sliding window in the corpus."""
    corpus = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in corpus
        for start in range(len(data) - length + 1)
    )
    for data in corpus:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        yield [match.span() for match in re.finditer(b"x+", repeat_mask)], kept_bytes


def assert_equals_brute_force(docs, length, **options):
    rows = remove_repeats(docs, length, **options).collect()
    assert len(rows) == docs.count()
    assert [(row.removed, row.kept) for row in rows] == list(
        brute_force_remove_repeats([row.text for row in rows], length)
    )
    return rows


@given(st.lists(st.lists(st.integers(0, 3), min_size=4, max_size=4), max_size=60))
@settings(deadline=None)
def test_multikey_quicksort_matches_builtin_sort(rows):
    keys = np.array(rows, np.uint64).reshape(-1, 4)
    assert keys[multikey_quicksort(keys)].tolist() == sorted(rows)


@pytest.mark.parametrize(("alphabet", "length"), [("a\x00", 16), ("ab é", 8)])
def test_random_texts_with_many_repeats_match_brute_force(spark, alphabet, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(150))) for _ in range(100)]
    assert_equals_brute_force(
        documents(spark, enumerate(texts)), length, bucket_bytes=2000
    )


@pytest.fixture
def small_batches(spark):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        yield


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize("splitters", [2, repeats.MAX_SPLITTERS])
def test_common_passage_is_compared_across_buckets(spark, monkeypatch, splitters):
    """The passage is below the minimum repeat length, so matches depend on the bytes surrounding it."""
    monkeypatch.setattr(repeats, "MAX_SPLITTERS", splitters)
    rng = random.Random(3)
    passage = generate_text("common", 9)[:30]
    texts = [
        "".join([*rng.choices("xy", k=12), passage, *rng.choices("xy", k=12)])
        for _ in range(300)
    ]
    rows = assert_equals_brute_force(
        documents(spark, enumerate(texts)),
        len(passage.encode()) + 10,
        bucket_bytes=1500,
    )
    assert 0 < sum(bool(row.removed) for row in rows) < len(rows)


def test_length_boundaries_periodic_text_and_edge_cases(spark):
    exact, short = (
        generate_text(seed, 200).encode("ascii", "ignore").decode() for seed in (1, 2)
    )
    texts = [
        f"<{exact[:400]}>",
        f"[{exact[:400]}]",
        f"<{short[:399]}>",
        f"[{short[:399]}]",
        "z" * 400,
        "y" * 401,
    ]
    texts += [
        f"start {'ab' * 140_000} end",
        f"{generate_text(3, 70)}|{generate_text(4, 5)}|{generate_text(3, 70)}",
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    )
    rows = assert_equals_brute_force(docs, 400)
    assert_columns_preserved(rows)
    removed_spans = {row.doc_id: row.removed for row in rows}
    assert [removed_spans[doc_id] for doc_id in range(6)] == [
        [(1, 401)],
        [(1, 401)],
        [],
        [],
        [],
        [(0, 401)],
    ]


def test_empty_table(spark):
    assert_equals_brute_force(documents(spark, []), 400)


def test_sample_table(spark, sample_dir):
    rows = (
        repeated_passages(spark, sample_dir)
        .join(read_documents(spark, sample_dir), "doc_id")
        .collect()
    )
    for row, (spans, kept_bytes) in zip(
        rows, brute_force_remove_repeats([row.text for row in rows], 400)
    ):
        size = len(row.text.encode())
        assert row[1:5] == (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
