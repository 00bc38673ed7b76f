"""Identify languages in two steps: first the family, then the language within it.

Texts are represented as hashed byte n-gram features. One-vs-one linear SVMs, one for each pair of
families, predict the family. A second set, one for each pair of that family's languages, predicts the
language; each is trained only on its pair, so its weights capture what separates closely related
languages. Each classifier is trained in its own task, and prediction is a single pass without a shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    inline,
    make_valid_utf8,
    row_number,
    xxhash64,
)

from clicksieve.functions.numbers import is_sampled
from clicksieve.llm.arrays import byte_ngrams
from clicksieve.llm.expressions import nested_literal, text_or_empty
from clicksieve.llm.frames import unique_column_name, with_struct_fields
from clicksieve.llm.svm import OneVsOneClassifier, train_binary_svm
from clicksieve.sources.storage import materialize, scratch_scope

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
}

# Limits the size of the model, which every task holds in memory. Each classifier takes 32 KiB.
MAX_CLASSIFIERS = 8192

_FEATURE_BITS = 13
_NGRAM_MASKS = (0xFFFF, 0xFFFFFF, 0xFFFFFFFF)
_NGRAM_BATCH_SIZE = 1 << 20
_BLANK_NON_LETTERS = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier (None if there was no training data) and one language classifier per family."""

    family: OneVsOneClassifier | None
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str) -> dict[str, str | float | None]:
        """Predict a text's language and family. The score is the product of both steps' probabilities."""
        if self.family is None or not any(map(str.isalpha, text)):
            return {"lang_pred": UNDETERMINED, "lang_family": None, "lang_score": 0.0}
        features = extract_text_features(text)
        family, family_score = self.family.choose(features)
        language, language_score = self.languages[family].choose(features)
        return {
            "lang_pred": language,
            "lang_family": family,
            "lang_score": family_score * language_score,
        }


def extract_text_features(text: str) -> np.ndarray:
    """Return a unit vector of the square-root frequencies of the full text's hashed byte 2-, 3- and 4-grams."""
    letters = b" ".join(text.lower().encode().translate(_BLANK_NON_LETTERS).split())
    ngrams = byte_ngrams(b" " + letters + b"   ", 4)
    counts = np.zeros(1 << _FEATURE_BITS, np.int64)
    for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
        batch = ngrams[start : start + _NGRAM_BATCH_SIZE].copy()
        buckets = (
            np.concatenate([batch & mask for mask in _NGRAM_MASKS]) * 0x9E3779B1
        ) >> (32 - _FEATURE_BITS)
        counts += np.bincount(buckets, minlength=len(counts))
    return np.sqrt(counts.astype(np.float32) / (len(ngrams) * len(_NGRAM_MASKS)))


@scratch_scope()
def train_language_model(
    docs: DataFrame,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    max_examples: int = 1000,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train on at most ``max_examples`` distinct texts per language, sampled by text hash.

    Family classifiers split that limit among each family's languages. Rows with no label or no letters
    are ignored. If no rows remain, the model predicts ``und`` for every text.
    """
    labelled = docs.select(
        col(label_col).cast("string").alias("label"), col(text_col).alias("text")
    )
    sample = materialize(
        _sample_examples(labelled.dropna(subset="label"), max_examples),
        "language-examples",
    )

    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    family_labels = defaultdict(list)
    for (label,) in sample.select("label").distinct().collect():
        family_labels[family_by_language.get(label, label)].append(label)

    weights = defaultdict(dict)
    for row in _train_classifiers(sample, family_labels, max_examples).collect():
        weights[row.within][row.first, row.second] = np.frombuffer(
            row.weights, np.float32
        )
    languages = {
        family: OneVsOneClassifier(labels, weights[family])
        for family, labels in family_labels.items()
    }
    return LanguageModel(
        (
            OneVsOneClassifier(list(family_labels), weights[None])
            if family_labels
            else None
        ),
        languages,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``lang_family`` and ``lang_score`` (0 to 1), based only on each row's full text.

    Texts that are null or have no letters get ``und`` with score 0. Exact ties are broken alphabetically.
    Duplicate rows get identical results, empty input gives empty output, and existing columns with these
    names are overwritten.
    """
    return with_struct_fields(docs, _predict_language(model, text_col))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose text is in a known language with a score of at least ``min_score``. No columns are added."""
    pred_col = unique_column_name(docs, "prediction")
    is_accepted = (col(pred_col).lang_pred != UNDETERMINED) & (
        col(pred_col).lang_score >= min_score
    )
    return (
        docs.withColumn(pred_col, _predict_language(model, text_col))
        .filter(is_accepted)
        .drop(pred_col)
    )


def _predict_language(model: LanguageModel, text_col: str) -> Column:
    @arrow_udf("struct<lang_pred:string,lang_family:string,lang_score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        fields = {
            "lang_pred": pa.string(),
            "lang_family": pa.string(),
            "lang_score": pa.float64(),
        }
        return pa.array(
            [model.predict(text.as_py()) for text in texts], pa.struct(fields)
        )

    return predict(make_valid_utf8(text_or_empty(text_col)))


def _sample_examples(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Downsample each language to about ``max_examples`` rows first, so only the sample is shuffled and ranked."""
    label_counts = labelled.groupBy("label").count().take(MAX_CLASSIFIERS + 1)
    _validate_classifier_count(len(label_counts))
    fractions = nested_literal(
        {label: max_examples / count for label, count in label_counts},
        "map<string,double>",
    )

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_text_features(text.as_py()).astype(np.float16).tobytes()
                for text in texts
            ],
            pa.binary(),
        )

    return (
        labelled.filter(
            is_sampled(xxhash64("text"), fractions[col("label")])
            & col("text").rlike(r"\p{L}")
        )
        .distinct()
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("label").orderBy(xxhash64("text"), "text")
            ),
        )
        .filter(col("rank") <= max_examples)
        .select(
            "label", "rank", extract_features(make_valid_utf8("text")).alias("features")
        )
    )


def _validate_classifier_count(n_classifiers: int) -> None:
    if n_classifiers > MAX_CLASSIFIERS:
        raise ValueError(
            f"these labels need more than {MAX_CLASSIFIERS} machines; group them into families"
        )


def _train_classifiers(
    sample: DataFrame, families: Mapping[str, list[str]], max_examples: int
) -> DataFrame:
    """Train weights for each language pair ``within`` a family, and for each family pair (``within`` is null)."""
    class_groups = {None: families} | {
        family: {label: [label] for label in labels}
        for family, labels in families.items()
    }
    _validate_classifier_count(
        sum(math.comb(len(classes), 2) for classes in class_groups.values())
    )
    assignments = defaultdict(list)
    for within, classes in class_groups.items():
        for first, second in combinations(sorted(classes), 2):
            pair = {"within": within, "first": first, "second": second}
            for side in (first, second):
                for label in classes[side]:
                    assignments[label].append(
                        pair
                        | {
                            "side": side,
                            "quota": math.ceil(max_examples / len(classes[side])),
                        }
                    )
    entry_type = (
        "struct<within:string,first:string,second:string,side:string,quota:int>"
    )
    assignments_by_label = nested_literal(
        assignments, f"map<string,array<{entry_type}>>"
    )

    def train(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("label", "ascending"), ("rank", "ascending")])
        features = np.array(
            [
                np.frombuffer(row.as_buffer(), np.float16)
                for row in examples["features"]
            ],
            np.float32,
        )
        weights = train_binary_svm(
            features, examples["side"].to_numpy() == examples["first"].to_numpy()
        )
        return examples.select(["within", "first", "second"])[:1].append_column(
            "weights", [[weights.tobytes()]]
        )

    return (
        sample.select("*", inline(assignments_by_label[col("label")]))
        .filter("rank <= quota")
        .groupBy("within", "first", "second")
        .applyInArrow(
            train, "within string, first string, second string, weights binary"
        )
    )
