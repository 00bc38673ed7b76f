"""Queries that apply each operator to a full table with the production corpus settings.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from clicksieve.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from clicksieve.llm.licenses import scan_licenses
from clicksieve.llm.mixing import Level, Recipe, mix
from clicksieve.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from clicksieve.llm.packing import PackingConfig, pack
from clicksieve.llm.pii import FORMATS, pseudonymise
from clicksieve.llm.quality import apply_quality_rules, learn_quality_rules
from clicksieve.llm.repeats import remove_repeats
from clicksieve.llm.secret_scan import RULES, scan_secrets
from clicksieve.llm.tokens import read_tokenizer
from clicksieve.llm.vector_search import build_index, search, to_fixed_point
from clicksieve.sources.storage import get_size_bytes

PII_KEY_SETTING = "spark.clicksieve.pii.secret"

# Makes trial runs reproducible. This key is public, so its pseudonyms provide no protection.
DEMONSTRATION_KEY = "clicksieve demonstration key"

_SOURCES_BY_DOMAIN = {
    "web": range(0, 10),
    "news": range(10, 15),
    "books": range(15, 18),
    "wiki": range(18, 20),
}

MIXTURE = Recipe(
    levels=(
        Level(
            "source",
            groups={
                f"src{source_id}": domain
                for domain, source_ids in _SOURCES_BY_DOMAIN.items()
                for source_id in source_ids
            },
            weights={"web": 8, "news": 4, "books": 4, "wiki": 3},
        ),
        Level("lang", weights={"en": 3}),
        Level("source"),
    ),
    corpus_share=0.8,
    max_epochs=2,
)

_SMALL_TABLE_BYTES = range(1 << 20, 64 << 20)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. Repartition a small table with few files, which Spark would otherwise run on one core."""
    path = f"{data_dir}/documents.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    if (
        len(docs.inputFiles()) < parallelism
        and get_size_bytes(spark, path) in _SMALL_TABLE_BYTES
    ):
        return docs.repartition(parallelism)
    return docs


def is_held_out() -> Column:
    """Flag the 20% of documents held out from language model training. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the documents' language labels, excluding the held-out set."""
    return train_language_model(docs.filter(~is_held_out()))


def get_pii_key(spark: SparkSession) -> str:
    """Return the pseudonymisation key. Spark redacts the setting in its logs because its name contains ``secret``."""
    return spark.conf.get(PII_KEY_SETTING, DEMONSTRATION_KEY)


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece with its token ids and their CRC32."""
    pieces = pack(
        docs, read_tokenizer("byte_bpe_50k.json"), PackingConfig(window=1024, end_id=0)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_documents(spark, data_dir)
    return identify_languages(docs, language_model(docs)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        "lang_family",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest of the rule-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(rule.kind)).cast("long").alias(f"n_{rule.kind}")
            for rule in RULES
        ),
        sha2(format_spans(filter_by_kind(*(rule.kind for rule in RULES))), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate substrings of 400+ bytes; return per-document counts and a digest of the remaining text."""
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return remove_repeats(read_documents(spark, data_dir), min_length=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and its PII counts by kind."""

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter("pii", lambda match: match.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    kinds = dict.fromkeys(fmt.kind for fmt in FORMATS)
    return pseudonymise(read_documents(spark, data_dir), get_pii_key(spark)).select(
        "doc_id",
        "text",
        size("pii").cast("long").alias("n_pii"),
        *map(count_kind, kinds),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a 0.85 similarity threshold over three-word shingles."""
    groups_df = near_duplicate_groups(
        read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most restrictive licence and all its declared licences."""
    declared_licenses = array_join(sort_array("licenses.license"), ",").alias(
        "licenses"
    )
    scanned_df = scan_licenses(read_documents(spark, data_dir))
    return scanned_df.select(
        "doc_id", "license", "license_category", "license_dice", declared_licenses
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and the learned rule that rejected it, if any."""
    docs = read_documents(spark, data_dir)
    rules = learn_quality_rules(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_rules(docs, rules).select(
        "doc_id", *stat_cols, "base_failed", "kept", "rule"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product neighbours of every 50th vector, with embeddings quantised to steps of 1/256."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", to_fixed_point(col("embedding"), 256).alias("embedding")
    )
    return search(
        build_index(vectors),
        vectors.filter(col("vec_id") % 50 == 0),
        k=5,
        exclude_own_id=True,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_with_checksums(read_documents(spark, data_dir)).drop("ids")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mixture."""
    return mix(read_documents(spark, data_dir), MIXTURE).select(
        "doc_id",
        col("leaf")[0].alias("domain"),
        "lang",
        "source",
        "epoch",
        "position",
        "n_tokens",
    )
