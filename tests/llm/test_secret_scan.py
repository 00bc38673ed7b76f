import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from clicksieve.llm.queries import read_documents, secret_spans
from clicksieve.llm.secret_scan import (
    CHARACTER_CLASSES,
    AllowList,
    peak_entropy,
    scan_secrets,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_jvm_only,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

# All keys and passwords in this file are fake.
SAMPLE_SECRET = "q7Zp2LxV9mKc4RtB8nWy3HsJ6dFg"

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_reference_spans(text):
    spans = (
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return sorted(spans, key=lambda span: span[1])


def scan(spark, texts, **options):
    rows = scan_secrets(documents(spark, enumerate(texts)), **options).collect()
    return [[span[:3] for span in row.secrets] for row in rows]


def test_rules_match_python_regex_reference(spark):
    parts = [
        "token",
        "API_Key",
        "paſsword",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "\n",
        "abc",
        "AKIA",
        "X7" * 4,
        "0f" * 6,
        "-",
    ]
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(parts, k=120))) for n in range(150)]
    rows += [
        (200, "token=token:abcdefg"),
        (201, "é token=abcdef " * 5000),
        *make_edge_case_rows(),
    ]
    scanned_rows = scan_secrets(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(scanned_rows) == len(rows)
    assert_columns_preserved(scanned_rows)
    assert {span.kind for row in scanned_rows for span in row.secrets} >= set(
        SECRET_PATTERNS
    )
    for row in scanned_rows:
        assert [
            span[:3] for span in row.secrets if span.kind in SECRET_PATTERNS
        ] == find_reference_spans(row.text)


def test_incremental_entropy_matches_per_window_recomputation(spark):
    def entropy(window):
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abcdef"[: rng.randint(1, 6)], k=length))
        for length in range(1, 70)
    ]
    peaks = documents(spark, enumerate(texts)).select(
        "text", peak_entropy(col("text"), "abcdef", 8)
    )
    for text, peak in peaks.collect():
        assert peak == pytest.approx(
            max((entropy(text[i : i + 8]) for i in range(len(text) - 7)), default=None)
        )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_detects_random_keys_in_each_character_class(spark, characters):
    rng = random.Random(2)
    spans_per_doc = scan(
        spark,
        [f"ü {''.join(rng.choices(characters.alphabet, k=40))}." for _ in range(100)],
    )
    assert sum((characters.kind, 2, 42) in spans for spans in spans_per_doc) >= 97


def test_entropy_uses_full_key_when_shorter_than_window(spark):
    texts = [
        f"{SAMPLE_SECRET[:22]}==",
        "seed K5XW2ZLQ7NBR4HJT",
        "9f3c07ab5e12d846",
        SAMPLE_SECRET[:15],
        "Zz1" * 7,
    ]
    base64_spans, base32_spans, hex_spans, *non_secret_spans = scan(spark, texts)
    assert (base64_spans, base32_spans) == (
        [("entropy_base64", 0, 22)],
        [("entropy_base32", 5, 21)],
    )
    assert (hex_spans, non_secret_spans) == ([("entropy_hex", 0, 16)], [[], []])


def test_sliding_window_detects_key_in_low_entropy_padding(spark):
    assert scan(spark, ["x" * 300 + SAMPLE_SECRET + "x" * 300]) == [
        [("entropy_base64", 0, 628)]
    ]


def test_ignores_words_numbers_and_allow_listed_strings(spark):
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "3141592653589793238462643383279502884197",
        "AbstractSingletonProxyFactoryBeanWithQuirks",
        "A3BB189E-8BF9-3888-9912-ACE4E6543002",
        f"data:image/png;base64,{SAMPLE_SECRET}",
        f"{SAMPLE_SECRET}EXAMPLE",
        f"expected-checksum: {SAMPLE_SECRET}",
    ]
    assert scan(spark, non_secrets, rules=[]) == [[]] * len(non_secrets)


def test_allow_list_does_not_suppress_rule_matches(spark):
    assert scan(spark, [f"secret: {SAMPLE_SECRET}"]) == [
        [("assign", 0, 36), ("entropy_base64", 8, 36)]
    ]
    assert scan(
        spark, [f"secret: {SAMPLE_SECRET}"], allow=AllowList(values=[SAMPLE_SECRET])
    ) == [[("assign", 0, 36)]]


def test_empty_table(spark):
    assert scan(spark, []) == []


def test_sample_table(spark, medium_dir):
    spans_df = secret_spans(spark, medium_dir)
    assert_jvm_only(spans_df)
    for row in spans_df.join(read_documents(spark, medium_dir), "doc_id").collect():
        expected = ["{}:{}:{}".format(*span) for span in find_reference_spans(row.text)]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(expected) and set(
            expected
        ) <= set(row.spans.split(","))
