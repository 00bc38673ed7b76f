import math
import zlib
from collections import Counter, defaultdict
from itertools import groupby, pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from clicksieve.llm.arrays import ranges
from clicksieve.llm.bm25 import (
    CorpusStatistics,
    TermFrequencyLists,
    Index,
    Queries,
    build_postings,
    get_posting_terms,
)
from clicksieve.llm.lanes import fill_lanes
from clicksieve.llm.neighbours import ShrinkingIndex, _TopKHits, find_top_neighbours
from clicksieve.llm.packing import (
    PackingConfig,
    assemble_sequences,
    compute_packing_order,
    pack,
)
from clicksieve.llm.queries import packed_sequences, read_documents
from clicksieve.llm.tokens import Encoder, read_tokenizer
from clicksieve.sources.storage import exists, get_size_bytes
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    "　",
    "'s",
    "'",
    "the",
    "7",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder(definition):
    return Encoder(definition)


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_by_sequence(chunks, window):
    """Group chunks by sequence, asserting that each sequence is contiguous and needs no padding."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset == sum(prev.length for prev in sequences[chunk.sequence_id])
            and chunk.length > 0
        )
        sequences[chunk.sequence_id].append(chunk)
    for *_, last in sequences.values():
        assert (size := last.offset + last.length) == window or (
            size < window and size.bit_count() == 1
        )
    return list(sequences.values())


def make_index(texts):
    postings, offsets = build_postings(pa.array(texts))
    terms, frequencies = np.unique(get_posting_terms(postings), return_counts=True)
    mean_length = np.mean([len(text.split()) for text in texts])
    return Index(
        postings, offsets, CorpusStatistics(len(texts), mean_length, terms, frequencies)
    )


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=4,
    )
)
@settings(max_examples=500, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.by_word
    encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded] == list(
        map(ids_of, texts)
    )


def test_word_cache_eviction_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr("clicksieve.llm.tokens._MAX_KNOWN_WORDS", 50)
    for text in (generate_text(seed, 200) for seed in range(5)):
        assert np.frombuffer(
            encoder.encode(pa.array([text]))[0].as_py(), encoder.id_type
        ).tolist() == ids_of(text)
        assert len(encoder.known_words) <= 250


def test_other_tokenizers_fall_back_to_full_text_encoding():
    fallback_encoder = Encoder(read_tokenizer("word_bpe_49k.json"))
    expected = fallback_encoder.tokenizer.encode(
        "Two  Words", add_special_tokens=False
    ).ids
    (actual,) = fallback_encoder.encode(pa.array(["Two  Words"])).to_pylist()
    assert (
        not fallback_encoder.by_word
        and np.frombuffer(actual, fallback_encoder.id_type).tolist() == expected
    )


def test_scores_match_bm25_formula():
    texts = [generate_text(n, 5 + n, "a b") for n in range(20)]
    tokenized = [text.split() for text in texts]

    def score_term(term, document):
        doc_freq = sum(term in words for words in tokenized)
        term_freq = document.count(term)
        length_norm = 1.2 * (0.25 + 0.75 * len(document) / 14.5)
        return (
            math.log(1 + (20 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * 2.2
            / (term_freq + length_norm)
        )

    expected = [
        sum(score_term(term, document) for term in set(tokenized[3]))
        for document in tokenized
    ]
    assert make_index(texts).scores_for(3) == pytest.approx(expected, rel=1e-5)


def test_terms_in_large_vocabulary_do_not_collide():
    index = make_index(
        [" ".join(f"{letter}{n}" for n in range(100_000)) for letter in "abc"]
    )
    assert index.scores_for(0) == pytest.approx(
        [100_000 * math.log(1 + 2.5 / 1.5), 0, 0], rel=1e-5
    )


def test_long_terms_differing_only_in_the_middle_do_not_collide():
    assert make_index(["kalominuXperasito", "kalominuYperasito"]).scores_for(0)[1] == 0


def test_sharded_ranking_matches_single_index(spark, definition, monkeypatch):
    docs = documents(
        spark,
        enumerate(
            [*(generate_text(n, 2 + n % 20, "a b c d") for n in range(40)), *[""] * 40]
        ),
    )
    text_by_hash = dict(docs.selectExpr("xxhash64(text)", "text").collect())

    def compare_rankings(search, lengths, content_hashes, *_):
        index = make_index(
            [text_by_hash[content_hash] for content_hash in content_hashes]
        )
        for seed, hits in zip(
            range(80), search(list(range(80)), np.ones(80, bool), 9), strict=True
        ):
            scores = index.scores_for(seed)
            assert scores[hits] == pytest.approx(
                np.sort(scores[scores > 0])[::-1][:9], rel=1e-5
            )
        return np.zeros(80, np.int32), np.arange(80)

    monkeypatch.setattr("clicksieve.llm.packing.fill_lanes", compare_rankings)
    assert {
        chunk.sequence_id >> 32
        for chunk in pack(docs, definition, PackingConfig(shard_size=8000)).collect()
    } == {0}


def test_long_seed_matches_neighbours_on_its_most_common_term():
    rare_terms = " ".join(f"rare{n} rare{n}" for n in range(200))
    scores = make_index(
        [f"{rare_terms} common", rare_terms, "common ant", "common bee", "cow"]
    ).scores_for(0)
    assert (scores > 0).tolist() == [True, True, True, True, False]


def test_seed_is_packed_with_top_unused_neighbours_and_overflow_seeds_next_window():
    texts = [
        "ant bee cow",
        "ant bee cow",
        "gnu hen owl",
        "ant elk fox",
        "ant bee yak",
        "elk fox ram",
    ]
    order = compute_packing_order(
        make_index(texts),
        np.full(6, 4),
        np.array([0, 0, 2, 3, 4, 5]),
        PackingConfig(window=10),
    )
    assert order == [0, 4, 3, 5, 1, 2]


def test_finds_neighbours_across_shards(spark, definition, ids_of):
    """Each text shares one of its 21 words with exactly one other text."""
    texts = [
        " ".join([f"pair{n // 2}", *(f"own{n}x{word}" for word in range(20))])
        for n in range(24)
    ]
    config = PackingConfig(
        window=max(len(ids_of(text)) for text in texts) * 24, shard_size=6000
    )
    chunks = (
        pack(documents(spark, enumerate(texts)), definition, config)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    order = [chunk.doc_id for chunk in chunks if chunk.start == 0]
    assert len({chunk.sequence_id >> 32 for chunk in chunks}) == 3
    assert sum(left // 2 == right // 2 for left, right in pairwise(order)) == 12


def test_batched_query_scores_match_single_query_scores():
    texts = ["", *(generate_text(n, 1 + n % 60, "a b c d e f g") for n in range(300))]
    index = make_index(texts)
    mask = np.arange(len(texts)) % 3 > 0
    postings, offsets = build_postings(pa.array([*texts, "unknown"]))
    actual = np.vstack(
        list(
            index.lists.scores(
                Queries.of(np.split(get_posting_terms(postings), offsets[1:-1])), mask
            )
        )
    )
    np.testing.assert_allclose(
        actual[:-1], [index.scores_for(n)[mask] for n in range(len(texts))], rtol=1e-5
    )
    assert not actual[-1].any()


@pytest.mark.parametrize(("n_lanes", "depth"), [(1, 1), (7, 1), (7, 500)])
def test_lane_selects_top_unused_document_regardless_of_search_depth(n_lanes, depth):
    content_ids = np.arange(150) % 120
    index = make_index([generate_text(n, 1 + n % 9, "a b c") for n in content_ids])
    lengths = 2 + content_ids % 9

    def search(seeds, mask, top_k):
        seed_scores = (index.scores_for(seed) * mask for seed in seeds)
        return [
            np.argsort(-scores, kind="stable")[: min(top_k, np.count_nonzero(scores))]
            for scores in seed_scores
        ]

    lanes, positions = fill_lanes(search, lengths, content_ids, n_lanes, 30, depth)
    assert sorted(positions) == list(range(150))
    selected = defaultdict(list)
    window_tokens = Counter()
    for document in np.argsort(positions):
        lane, scores = lanes[document], np.zeros(150)
        if selected[lane]:
            is_candidate = (positions >= positions[document]) & ~np.isin(
                content_ids, content_ids[selected[lane]]
            )
            scores = index.scores_for(selected[lane][0]) * is_candidate
        assert scores[document] == scores.max()
        if (
            not scores.any()
            or not window_tokens[lane]
            or window_tokens[lane] + lengths[document] >= 30
        ):
            selected[lane] = []
        selected[lane].append(document)
        window_tokens[lane] = (window_tokens[lane] + lengths[document]) % 30


def test_lane_remainders_merge_into_full_sequences_without_losing_tokens(
    spark, definition, ids_of, monkeypatch
):
    monkeypatch.setattr("clicksieve.llm.packing._LANE_SIZE", 2000)
    texts = [generate_text(n, n) for n in range(80)]
    chunks = pack(
        documents(spark, enumerate(texts)),
        definition,
        PackingConfig(64, shard_size=40_000),
    ).collect()
    ids_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(ids_by_doc[chunk.doc_id])
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert ids_by_doc == {n: [*ids_of(text), 0] for n, text in enumerate(texts)}
    assert (
        len(group_by_sequence(chunks, 64))
        <= sum(map(len, ids_by_doc.values())) // 64 + 2 * 6
    )


def test_edge_case_rows_round_trip_across_shards(spark, definition, ids_of):
    rows = [*((n, generate_text(n, n)) for n in range(80)), *make_edge_case_rows()]
    packed_df = pack(
        with_conflicting_columns(documents(spark, rows)),
        definition,
        PackingConfig(100, 50256, shard_size=8000),
    )
    chunks = packed_df.collect()
    actual = Counter(
        (chunk.doc_id, chunk.doc_tokens, position, token)
        for chunk in chunks
        for position, token in enumerate(
            np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start
        )
    )
    tokenized = [(doc_id, [*ids_of(text), 50256]) for doc_id, text, *_ in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized
        for token in enumerate(ids)
    )
    expected = {
        seq[0].sequence_id: b"".join(chunk.ids for chunk in seq)
        for seq in group_by_sequence(chunks, 100)
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_topics_are_contiguous_within_shard_regardless_of_partitioning(
    spark, definition
):
    docs = documents(
        spark, ((n, generate_text(n, 30, f"s{n % 12}a s{n % 12}b")) for n in range(480))
    )
    left, right = (
        pack(
            docs.repartition(n), definition, PackingConfig(shard_size=100_000)
        ).collect()
        for n in (1, 5)
    )
    assert sorted(left) == sorted(right)
    chunks = sorted(left, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    topic_runs = [
        key
        for key, _ in groupby(
            (chunk.sequence_id >> 32, chunk.doc_id % 12) for chunk in chunks
        )
    ]
    assert (
        len(topic_runs)
        == len(set(topic_runs))
        < 12 * len({shard for shard, _ in topic_runs})
    )


def test_duplicate_rows_do_not_skew_shards(spark, definition):
    packed_df = pack(
        documents(spark, [(1, "again")] * 2000),
        definition,
        PackingConfig(shard_size=100_000),
    )
    assert (
        max(Counter(chunk.sequence_id >> 32 for chunk in packed_df.collect()).values())
        < 300
    )


def test_empty_table(spark, definition):
    assert pack(documents(spark, []), definition).collect() == []


def test_sample_table(spark, sample_dir, ids_of):
    ids = {
        row.doc_id: np.array([*ids_of(row.text), 0], "<u4")
        for row in read_documents(spark, sample_dir).collect()
    }
    chunks = packed_sequences(spark, sample_dir).orderBy("start").collect()
    token_counts = Counter()
    for chunk in chunks:
        assert (chunk.start, chunk.doc_tokens) == (
            token_counts[chunk.doc_id],
            len(ids[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert len(group_by_sequence(chunks, 1024)) <= token_counts.total() // 1024 + 10


def test_tokenizer_is_loaded_only_on_executors(spark, definition, ids_of, monkeypatch):
    monkeypatch.setattr(Tokenizer, "from_str", None)
    (chunk,) = pack(documents(spark, [(1, "the")]), definition).collect()
    assert np.frombuffer(chunk.ids, "<u4").tolist() == [*ids_of("the"), 0]


def test_query_batch_gathers_posting_lists_in_bulk():
    texts = [generate_text(n, 30) for n in range(100)]
    postings, offsets = build_postings(pa.array(texts))
    queries = Queries.of(np.split(get_posting_terms(postings), offsets[1:-1]))
    with patch("clicksieve.llm.bm25.ranges", wraps=ranges) as ranges_spy:
        (scores,) = make_index(texts).lists.scores(queries, np.ones(100, bool))
    assert ranges_spy.call_count == 2 and scores.argmax(axis=1).tolist() == list(
        range(100)
    )


def test_peak_intermediate_storage_is_smaller_than_raw_text(
    spark, definition, monkeypatch
):
    texts = [generate_text(n, 400, "ka lo mi nu pe ra si to") for n in range(1200)]
    write_parquet = DataFrameWriter.parquet
    paths = []
    total_sizes = []

    def write_and_measure(writer, path, **options):
        write_parquet(writer, path, **options)
        paths.append(path)
        total_sizes.append(
            sum(get_size_bytes(spark, p) for p in paths if exists(spark, p))
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    packed_df = pack(
        documents(spark, enumerate(texts)),
        definition,
        PackingConfig(shard_size=2 << 20),
    )
    assert packed_df.filter("start = 0").count() == len(texts)
    assert max(total_sizes) < sum(map(len, texts))


def make_replicated_index(spark, texts, n_shards):
    """Build a single-partition serialized index with a copy of the texts in each shard. All terms have the same IDF."""
    lists = TermFrequencyLists.of(*build_postings(pa.array(texts)), mean_length=10)
    shard = {
        "size": len(texts),
        "lists": lists.to_bytes(),
        "rarity": np.ones(len(lists.terms), np.float32).tobytes(),
    }
    rows = [
        shard | {"first": shard_id * len(texts)}
        for shard_id in reversed(range(n_shards))
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)


def test_search_task_loads_one_large_shard_at_a_time(spark, monkeypatch):
    texts = [" ".join(f"own{n}x{word}" for word in range(1500)) for n in range(60)]
    index = make_replicated_index(spark, texts, 12)
    seed = get_posting_terms(build_postings(pa.array(texts[7:8]))[0])
    map_in_arrow = type(index).mapInArrow
    single_shard_batches = spark.sparkContext.accumulator(0)

    def record_batch(batch):
        single_shard_batches.add(int("lists" in batch.schema.names and len(batch) == 1))
        return batch

    def map_and_record(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(record_batch, batches)), schema
        )

    monkeypatch.setattr(type(index), "mapInArrow", map_and_record)
    (hits,) = find_top_neighbours(index, [seed], np.ones(720, bool), 99)
    assert hits.tolist() == list(range(7, 720, 60)) and single_shard_batches.value == 12


def test_ties_break_by_document_order_regardless_of_shard_order(spark):
    postings, offsets = build_postings(pa.array(["ant bee", "cow", "unknown"]))
    index = make_replicated_index(spark, ["ant elk", "ant bee", "cow"], 20)
    seeds = np.split(get_posting_terms(postings), offsets[1:-1])
    actual = find_top_neighbours(index, seeds, np.arange(60) != 4, 3)
    assert [hits.tolist() for hits in actual] == [[1, 7, 10], [2, 5, 8], []]


def test_search_scans_fewer_bytes_when_few_unused_documents_remain(
    spark, definition, monkeypatch
):
    docs = documents(spark, ((n, generate_text(n, 300)) for n in range(400)))
    map_in_arrow = type(docs).mapInArrow
    file_sizes = []
    bytes_per_search = []

    def map_and_measure(df, func, schema):
        file_sizes.extend(get_size_bytes(spark, path) for path in df.inputFiles())
        return map_in_arrow(df, func, schema)

    def measure_searches(search, *_):
        for n_unused in (400, 20, 19):
            file_sizes.clear()
            search([0], np.arange(400) < n_unused, 5)
            bytes_per_search.append(sum(file_sizes))
        return np.zeros(400, np.int32), np.arange(400)

    monkeypatch.setattr(type(docs), "mapInArrow", map_and_measure)
    monkeypatch.setattr("clicksieve.llm.packing.fill_lanes", measure_searches)
    pack(docs, definition, PackingConfig(shard_size=600_000))
    assert 0 < bytes_per_search[-1] < bytes_per_search[0] / 5


def test_shrinking_index_ranking_matches_full_index(spark):
    texts = ["", *(generate_text(n, 3 + n, "a b c") for n in range(9))]
    full_index, (postings, offsets) = make_replicated_index(
        spark, texts, 4
    ), build_postings(pa.array(texts * 4))
    index = ShrinkingIndex(spark, lambda: full_index, np.ones(40, int))
    terms = np.split(get_posting_terms(postings), offsets[1:-1])
    for seeds, unused in [
        ([39, 0, 15], range(40)),
        ([39, 0, 15], range(20, 35)),
        ([39, 0], [21, 28]),
        ([28], []),
    ]:
        mask = np.isin(np.arange(40), unused)
        expected = find_top_neighbours(
            full_index, [terms[seed] for seed in seeds], mask, 12
        )
        assert [hits.tolist() for hits in index.search(seeds, mask, 12)] == [
            hits.tolist() for hits in expected
        ]
    assert index.shards.count() == 1
    with pytest.raises(ValueError, match="used up"):
        index.search([28], np.ones(40, bool), 12)


def test_long_queries_gather_posting_lists_in_small_batches():
    texts = [
        " ".join(f"subject{n % 70}x{word}" for word in range(100 + n % 3))
        for n in range(1400)
    ] + [""]
    index, (postings, offsets) = make_index(texts), build_postings(pa.array(texts))
    queries = Queries.of(np.split(get_posting_terms(postings), offsets[1:-1]))
    with patch("clicksieve.llm.bm25.ranges", wraps=ranges) as ranges_spy:
        actual = np.vstack(list(index.lists.scores(queries, np.ones(len(texts), bool))))
    np.testing.assert_allclose(
        actual, [index.scores_for(n) for n in range(len(texts))], rtol=1e-6
    )
    assert max(call.args[1].sum() for call in ranges_spy.call_args_list) < 50_000


def test_scores_below_shard_top_k_are_pruned():
    scores = np.array(
        [np.arange(1000), np.arange(1000) // 4, np.arange(1000) == 7], np.float32
    )
    top_k = _TopKHits(n_seeds=3, depth=6)
    with patch.object(top_k, "add", wraps=top_k.add) as add_spy:
        top_k.add_scores(0, scores, earliness=np.arange(1000, dtype=np.uint64))
    assert [sorted(top_k.of(seed) & 0xFFFFFFFF) for seed in range(3)] == [
        [*range(994, 1000)],
        [*range(994, 1000)],
        [7],
    ]
    assert [len(call.args[1]) for call in add_spy.call_args_list] == [6, 8, 1]


def test_empty_queries_score_zero():
    (scores,) = make_index(["ant", "bee"]).lists.scores(
        Queries.of([np.zeros(0, np.int64)] * 3), np.ones(2, bool)
    )
    assert scores.tolist() == [[0, 0]] * 3
