import random
import re
import textwrap

import pytest

from clicksieve.llm.license_templates import TEMPLATES, Template
from clicksieve.llm.licenses import scan_licenses, template_bigrams
from clicksieve.llm.queries import document_licenses, read_documents
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_jvm_only,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def get_longest_template(license_name):
    return max(
        (template.text for template in TEMPLATES if template.license == license_name),
        key=len,
    )


def scan(spark, texts, **options):
    return scan_licenses(documents(spark, enumerate(texts)), **options).collect()


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_search_matches_brute_force(spark, threshold):
    """Each text is a randomly perturbed template with no sentence boundaries, so it forms a single passage."""
    rng, texts = random.Random(0), []
    for template in TEMPLATES * 2:
        words = [
            word for word in re.findall(r"\w+", template.text) if rng.random() > 0.08
        ]
        texts.append(
            " ".join(
                [
                    *words,
                    generate_text(rng.random(), rng.randrange(len(words) // 2 + 1)),
                ]
            )
        )
    references = [
        (template.license, template_bigrams(template.text)) for template in TEMPLATES
    ]
    for row in scan(spark, texts, threshold=threshold):
        bigrams = template_bigrams(row.text)
        neg_dice, name = min(
            (-2 * len(bigrams & ref) / (len(bigrams) + len(ref)), name)
            for name, ref in references
        )
        assert (row.license, row.license_dice) == (
            (name, -neg_dice) if -neg_dice >= threshold else (None, None)
        )


def test_detects_licenses_embedded_in_longer_texts(spark):
    def embed_in_text(passage):
        return f"{generate_text(1, 400)}\n\n{passage}\n\n{generate_text(2, 400)}"

    cases = {
        "MIT": embed_in_text(
            textwrap.indent(get_longest_template("MIT"), "# ", lambda _: True)
        ),
        "BSD-2-Clause": embed_in_text(
            f"All rights reserved.\n\n{get_longest_template('BSD-2-Clause')}"
        ),
        "BSD-3-Clause": embed_in_text(get_longest_template("BSD-3-Clause").upper()),
        "Apache-2.0": f"{generate_text(3, 90)}. Licensed under the Apache Licence, version 2.0. {generate_text(4, 90)}",
        "GPL-2.0": embed_in_text(get_longest_template("GPL-2.0")),
        "CC-BY-NC-4.0": "Released under the MIT License\nLicensed under CC BY-NC 4.0\nReleased under the MIT License",
        None: "She was released under the care of a licensed doctor.\nThis work is licensed under the Foo License.",
    }
    rows = scan(spark, cases.values())
    assert [row.license for row in rows] == list(cases)
    assert rows[5].licenses == [
        ("CC-BY-NC-4.0", "non_commercial", 1.0),
        ("MIT", "permissive", 1.0),
    ]


def test_full_license_without_blank_lines_matches_only_itself(spark):
    prefix, suffix = (
        ". ".join(generate_text((side, n), 15) for n in range(20)) + "."
        for side in "ab"
    )
    names = [
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "MPL-2.0",
        "Apache-2.0",
        "GPL-3.0",
        "LGPL-2.1",
    ]
    cases = [
        (
            name,
            separator.join(
                [prefix, *textwrap.wrap(get_longest_template(name), 60), suffix]
            ),
        )
        for name in names
        for separator in ("\n", " ")
    ]
    rows = scan(spark, [text for _, text in cases])
    actual = [[(match.license, match.dice) for match in row.licenses] for row in rows]
    assert actual == [[(name, 1.0)] for name, _ in cases]


def test_passage_length_is_limited_by_bigram_count_not_line_count(spark):
    one_word_per_line = "\n".join(
        [
            generate_text(1, 300),
            *get_longest_template("MIT").split(),
            generate_text(2, 300),
        ]
    )
    with_filler_lines = one_word_per_line.replace(
        "conditions:", "conditions:" + "\nka" * 400
    )
    assert [
        row.license for row in scan(spark, [one_word_per_line, with_filler_lines])
    ] == ["MIT", "MIT"]


def test_ties_break_alphabetically_and_threshold_is_inclusive(spark):
    templates = [
        Template("B", "permissive", "a b c d e x"),
        Template("A", "copyleft", "a b c d e y"),
    ]
    assert scan(spark, ["a b c d e z"], templates=templates)[0].licenses == [
        ("A", "copyleft", 0.8)
    ]


def test_edge_case_rows_and_empty_table(spark):
    rows = scan_licenses(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    ).collect()
    assert [(row.license, row.licenses) for row in rows] == [(None, [])] * len(
        make_edge_case_rows()
    )
    assert_columns_preserved(rows)
    assert scan(spark, []) == []


def test_sample_table(spark, medium_dir):
    notices = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    licenses_df = document_licenses(spark, medium_dir)
    assert_jvm_only(licenses_df)
    for row in licenses_df.join(read_documents(spark, medium_dir), "doc_id").collect():
        assert {
            notices[line] for line in row.text.split("\n") if line in notices
        } <= set(row.licenses.split(","))
        assert row.license is None or re.search("(?i)license|reserved", row.text)
