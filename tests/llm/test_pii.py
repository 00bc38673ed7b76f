import ipaddress
import itertools
import random
import re
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from clicksieve.llm.feistel import permute
from clicksieve.llm.pii import pseudonymise, restore
from clicksieve.llm.queries import (
    DEMONSTRATION_KEY,
    pseudonymised_documents,
    read_documents,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_jvm_only,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

# The key and all PII in this file are synthetic or are published test values for their formats.
KEY = "test key"
PII_VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "phone": [
        "+1 (017) 555-7713",
        "017-555-7713",
        "1-017-555-7713",
        "+10175557713",
        "+44 20 7946 0958",
    ],
    "ssn": ["078-05-1120", "899-99-9999"],
    "ip": ["192.0.2.17", "10.001.255.0"],
    "date": ["1984-02-29", "29.02.1984", "02/29/1984", "1900/01/01", "2099-12-31"],
    "email": [
        "jane.doe7@mail.example.com",
        "JANE.DOE7@MAIL.EXAMPLE.COM",
        "éloi@example.org",
    ],
    "iban": [
        "GB82 WEST 1234 5698 7654 32",
        "GB82WEST12345698765432",
        "DE89370400440532013000",
    ],
}
NON_PII_VALUES = [
    "4111111111111112",
    "x4111111111111111",
    "1700000000004",
    "666-12-3456",
    "256.1.1.1",
    "1.2.3.4.5",
    "2023-02-29",
    "1899-12-31",
    "GB83WEST12345698765432",
    "version 2.0 of 1999, at 3 @ 4",
]


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(text):
    return [
        (
            "0"
            if char.isdigit()
            else "a" if char.islower() else "A" if char.isupper() else char
        )
        for char in text
    ]


@pytest.fixture(scope="module")
def rewritten(spark):
    values = [*itertools.chain(*PII_VALUES.values()), *NON_PII_VALUES]
    docs = documents(spark, enumerate(f"😀 {value}." for value in values))
    return dict(zip(values, pseudonymise(docs, KEY).collect()))


def get_pseudonyms(rewritten, kind):
    return [rewritten[value].pii[0].value for value in PII_VALUES[kind]]


def test_pseudonymisation_changes_values_and_preserves_format(rewritten):
    for kind, values in PII_VALUES.items():
        for value in values:
            ((detected_kind, pseudonym),) = rewritten[value].pii
            assert (detected_kind, shape(pseudonym), rewritten[value].text) == (
                kind,
                shape(value),
                f"😀 {pseudonym}.",
            )
            assert pseudonym != value


def test_pseudonyms_are_valid(rewritten):
    assert all(map(passes_luhn, get_pseudonyms(rewritten, "card")))
    assert ipaddress.ip_address(get_pseudonyms(rewritten, "ip")[0])
    for iban in get_pseudonyms(rewritten, "iban"):
        assert (
            int(
                "".join(
                    str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " "
                )
            )
            % 97
            == 1
        )


def test_pseudonyms_are_consistent_across_formats(rewritten):
    for kind, n_variants in {"card": 2, "phone": 4, "email": 2, "iban": 2}.items():
        assert (
            len(
                {
                    re.sub(r"\W", "", pseudonym).lower()[-10:]
                    for pseudonym in get_pseudonyms(rewritten, kind)[:n_variants]
                }
            )
            == 1
        )
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"]
    assert (
        len(
            set(map(datetime.strptime, get_pseudonyms(rewritten, "date"), date_formats))
        )
        == 1
    )


def test_non_pii_values_are_unchanged(rewritten):
    for value in NON_PII_VALUES:
        assert (rewritten[value].text, rewritten[value].pii) == (f"😀 {value}.", [])


def test_feistel_network_is_a_key_dependent_permutation(spark):
    domain = [
        list(digits) for digits in itertools.product(range(3), range(10), range(7))
    ]
    digits_df = spark.createDataFrame(
        pa.table({"digits": pa.array(domain, pa.list_(pa.int32()))})
    )
    permuted = digits_df.select(
        *(permute(col("digits"), lit([3, 10, 7]), key, lit("")) for key in "ab")
    ).collect()
    permuted_a, permuted_b = zip(*permuted)
    assert sorted(permuted_a) == sorted(permuted_b) == domain
    assert sum(first == second for first, second in permuted) < 10


def test_round_trip_restores_random_values_and_edge_cases(spark):
    rng = random.Random(0)

    def generate_line():
        day = date(1900, 1, 1) + timedelta(rng.randrange(73_049))
        ssn = f"{rng.randrange(1, 666):03}-{rng.randrange(1, 100):02}-{rng.randrange(1, 10_000):04}"
        return f"{day}T10:00 {ipaddress.ip_address(rng.getrandbits(32))}, {ssn} and {rng.randrange(10**15, 10**16)}"

    combined_text = "; ".join([*itertools.chain(*PII_VALUES.values()), *NON_PII_VALUES])
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *((n, generate_line()) for n in range(200)),
                (200, combined_text),
                *make_edge_case_rows(),
            ],
        )
    )
    pseudonymised_df = pseudonymise(docs, KEY)
    rows = pseudonymised_df.collect()
    assert_columns_preserved(rows)
    assert all(
        [match.kind for match in row.pii][:3] == ["date", "ip", "ssn"]
        for row in rows[:200]
    )
    assert_same_rows(restore(pseudonymised_df, KEY).drop("pii"), docs)


def test_empty_table(spark):
    assert pseudonymise(documents(spark, []), KEY).collect() == []


def test_sample_table(spark, medium_dir):
    pseudonymised_df = pseudonymised_documents(spark, medium_dir)
    docs = read_documents(spark, medium_dir).select("doc_id", "text")
    assert_jvm_only(pseudonymised_df)
    originals = dict(docs.collect())
    for row in pseudonymised_df.collect():
        expected_pii = re.findall(
            r"\S+@\S+|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}", originals[row.doc_id]
        )
        expected_pii += filter(
            passes_luhn, re.findall(r"\b\d{16}\b", originals[row.doc_id])
        )
        assert row.n_pii == len(expected_pii) and not any(
            value in row.text for value in expected_pii
        )
        assert expected_pii or row.text == originals[row.doc_id]
    assert_same_rows(
        restore(pseudonymised_df, DEMONSTRATION_KEY).select("doc_id", "text"), docs
    )
