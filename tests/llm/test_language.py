import zlib

import numpy as np
import pytest

from clicksieve.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from clicksieve.llm.queries import document_languages, read_documents
from clicksieve.llm.svm import OneVsOneClassifier, train_binary_svm
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "es": "la do ra ci on es ta ño",
    "pt": "la do ra ci on es ta ção",
    "it": "la do ra ci on es ta gli",
    "de": "ge en er st ei un be sch",
    "nl": "ge en er st ei un be ijk",
    "xx": "ку ра ми но зо ле",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text((lang, n), 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(60)
    ]
    invalid_rows = [(1, None, "fr"), (2, "123", "fr"), (3, "unlabelled words", None)]
    return train_language_model(
        with_conflicting_columns(documents(spark, rows + rows[:5] + invalid_rows)),
        max_examples=45,
    )


def test_model_classifies_by_family_then_by_language(model):
    assert model.family.classes == ["germanic", "romance", "xx"]
    assert {
        family: len(classifier.weights)
        for family, classifier in model.languages.items()
    } == {
        "germanic": 1,
        "romance": 3,
        "xx": 0,
    }


def test_distinguishes_related_languages_on_unseen_texts(model):
    unseen = [
        (lang, generate_text((n, lang), 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(50)
    ]
    assert (
        np.mean([model.predict(text)["lang_pred"] == lang for lang, text in unseen])
        >= 0.98
    )


def test_prediction_uses_full_text(model):
    assert (
        model.predict(
            f"{generate_text(1, 500, SYLLABLES['de'])} {generate_text(2, 200_000, SYLLABLES['it'])}"
        )["lang_pred"]
        == "it"
    )


def test_edge_case_rows(spark, model):
    rows = identify_languages(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert_columns_preserved(rows)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (SYLLABLES if has_letter else ["und"])
            and 0 <= row.lang_score <= has_letter
        )


def test_filter_drops_non_alphabetic_and_unknown_language_texts(spark, model):
    texts = [
        generate_text(0, 50, SYLLABLES["pt"]),
        None,
        "4 8 15",
        generate_text(0, 50, "漢 字 語 文 本 日"),
    ]
    rows = filter_by_language_score(
        with_conflicting_columns(documents(spark, enumerate(texts))), model
    ).collect()
    assert [row.doc_id for row in rows] == [0]
    assert_columns_preserved(rows)


def test_training_with_zero_or_one_label(spark):
    empty_model = train_language_model(documents(spark, []))
    assert empty_model.predict("words")["lang_pred"] == "und"
    assert identify_languages(documents(spark, []), empty_model).collect() == []
    assert (
        train_language_model(documents(spark, [(1, "word", "en")])).predict("mot")[
            "lang_pred"
        ]
        == "en"
    )


def test_binary_svm_finds_maximum_margin():
    points = np.array(
        [[1, 1], [1, -1], [5, 9], [-1, 1], [-1, -1], [-7, -9]], np.float32
    )
    weight_x, weight_y = train_binary_svm(points, points[:, 0] > 0, tolerance=1e-6)
    assert weight_x > 0 and abs(weight_y / weight_x) < 1e-3


def test_one_vs_one_breaks_ties_by_smallest_losing_margin():
    weights = {
        ("a", "b"): np.array([2.0]),
        ("b", "c"): np.array([1.0]),
        ("a", "c"): np.array([-3.0]),
    }
    assert OneVsOneClassifier("abc", weights).choose(np.ones(1))[0] == "c"


def test_held_out_accuracy_on_sample_table(spark, medium_dir):
    rows = (
        document_languages(spark, medium_dir)
        .join(read_documents(spark, medium_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
