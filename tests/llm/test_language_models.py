import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm import bit_model, context_mixing, unigram
from cartlake.llm.batches import map_batches
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower_words,
    prose,
)

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(seed, 400) for seed in range(30)),
    "x" * 100,
]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, enumerate(TRAINING_TEXTS))
    return context_mixing.train(docs, bucket_bits=16, stream_windows=3000)


@pytest.mark.parametrize("common_words", [1, 200, 1 << 21])
def test_unigram_scores_match_formula_for_any_common_word_limit(
    spark, monkeypatch, common_words
):
    monkeypatch.setattr(unigram, "MAX_COMMON_WORDS", common_words)
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*lower_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    texts = [*EDGE_CASE_TEXTS, prose(77), "never seen KA", "x" * 100]
    unigram_model = unigram.count_words(documents(spark, enumerate(TRAINING_TEXTS)))
    actual = collect_by_id(
        unigram.score_words(documents(spark, enumerate(texts)), unigram_model)
    )
    assert (unigram_model.n_tokens, unigram_model.n_distinct) == (
        counts.total(),
        len(counts),
    )
    for doc_id, text in enumerate(texts):
        token_counts = [counts[token] for token in [*lower_words(text), None]]
        score = sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        assert actual[doc_id][1:] == (
            len(token_counts),
            sum(c > 0 for c in token_counts),
            pytest.approx(score),
        )


@pytest.mark.parametrize("context", [b"ka lo", b"\n\n\n\n\n", b"\xff\x00zq!"])
def test_next_byte_probabilities_sum_to_one(model, context):
    windows = np.uint64(int.from_bytes(context) << 8) + np.arange(256, dtype=np.uint64)
    bits = bit_model.compute_code_lengths(model.trees.value, model.mixer, windows)
    assert (2.0**-bits).sum() == pytest.approx(1, abs=1e-4)


def test_held_out_text_compresses_better_than_noise_and_mixer_training_reduces_bits(
    spark, model
):
    docs = documents(
        spark, [(0, prose(500, 2000)), (1, prose(500, 300, "xq zj wv fy"))]
    )
    actual = collect_by_id(context_mixing.score_texts(docs, model))
    baseline_model = context_mixing.ContextMixingModel(
        model.trees, bit_model.Mixer.untrained()
    )
    assert actual[0].bits_per_byte < 2 < 6 < actual[1].bits_per_byte
    assert (
        actual[0].bits
        < collect_by_id(context_mixing.score_texts(docs, baseline_model))[0].bits
    )
    assert actual[0].log10_probability == pytest.approx(-actual[0].bits * math.log10(2))


def test_score_ignores_case_whitespace_and_adjacent_rows(spark, model):
    expected = context_mixing.score_texts(
        documents(spark, [(0, "kalo mi ren")]), model
    ).first()
    docs = documents(
        spark, enumerate([" KALO\tmi\n\nRen ", *EDGE_CASE_TEXTS, "kalo mi ren"])
    ).coalesce(1)
    actual = collect_by_id(context_mixing.score_texts(docs, model))
    assert (
        actual[0].bits
        == actual[len(EDGE_CASE_TEXTS) + 1].bits
        == pytest.approx(expected.bits)
    )
    assert [actual[n].n_bytes for n in range(4)] == [12, 1, 1, 1]


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    docs = documents(spark, enumerate(reversed(TRAINING_TEXTS))).repartition(7)
    retrained_model = context_mixing.train(docs, bucket_bits=16, stream_windows=3000)
    assert np.array_equal(retrained_model.trees.value, model.trees.value)
    assert np.array_equal(retrained_model.mixer.to_vector(), model.mixer.to_vector())


@pytest.mark.parametrize("bucket_bits", [1, 9])
def test_scores_are_independent_of_broadcast_context_count(spark, model, bucket_bits):
    train_docs = documents(spark, enumerate(TRAINING_TEXTS))
    small_model = context_mixing.train(
        train_docs, bucket_bits=bucket_bits, stream_windows=3000
    )
    assert np.array_equal(small_model.mixer.to_vector(), model.mixer.to_vector())
    assert len(small_model.trees.value) <= 2**bucket_bits + 1 < len(model.trees.value)

    docs = documents(
        spark,
        enumerate([*EDGE_CASE_TEXTS, prose(77), prose(5, 50, "xq zj"), "x" * 300]),
    )
    actual, expected = (
        collect_by_id(context_mixing.score_texts(docs, m)) for m in (small_model, model)
    )
    assert actual.keys() == expected.keys()
    for doc_id, row in expected.items():
        assert tuple(actual[doc_id]) == pytest.approx(tuple(row))


def test_cached_code_lengths_match_recomputed_values(model, monkeypatch):
    monkeypatch.setattr(context_mixing, "_REMEMBERED_WINDOWS", 1000)
    get_cached_lengths = context_mixing._CommonLengths(
        model.trees.value, model.mixer, has_rare=False
    )
    for seed in [1, 2, 1, 3, 4, 3]:
        windows = np.unique(
            next(context_mixing._iter_window_blocks(pa.array([prose(seed, 200)])))[0]
        )
        expected = bit_model.compute_code_lengths(
            model.trees.value, model.mixer, windows
        )
        assert np.array_equal(get_cached_lengths(pa.array(windows)), expected)


def test_rare_contexts_use_at_most_one_row_per_window_and_score_like_common_contexts(
    spark,
):
    # Synthetic random hex digits, so nearly every window has unique contexts.
    noise = [np.random.default_rng(seed).bytes(400).hex() for seed in range(6)]
    train_docs = documents(spark, enumerate(noise[:5]))
    docs = documents(spark, enumerate(noise))
    small_model, full_model = (
        context_mixing.train(train_docs, bucket_bits=bits) for bits in (8, 16)
    )
    windows, _ = next(context_mixing._iter_window_blocks(pa.array(noise[:5])))
    assert 0 < small_model.rare_counts.count() <= len(np.unique(windows))
    assert full_model.rare_counts is None
    actual, expected = (
        collect_by_id(context_mixing.score_texts(docs, m))
        for m in (small_model, full_model)
    )
    assert [actual[n].bits for n in range(6)] == pytest.approx(
        [expected[n].bits for n in range(6)]
    )


def test_scores_are_independent_of_rare_window_sharding(spark, model, monkeypatch):
    monkeypatch.setattr(context_mixing, "_SHARD_WINDOWS", 40)
    train_docs = documents(spark, enumerate(TRAINING_TEXTS))
    small_model = context_mixing.train(train_docs, bucket_bits=8, stream_windows=3000)
    assert np.array_equal(small_model.mixer.to_vector(), model.mixer.to_vector())

    docs = documents(spark, enumerate([prose(77), prose(5, 50, "xq zj"), "#?! 語"]))
    actual, expected = (
        collect_by_id(context_mixing.score_texts(docs, m)) for m in (small_model, model)
    )
    assert [actual[n].bits for n in range(3)] == pytest.approx(
        [expected[n].bits for n in range(3)]
    )


@pytest.mark.parametrize("room", [50, 1 << 20])
def test_window_counts_are_exact_and_keys_repeat_only_when_buffer_is_full(
    monkeypatch, room
):
    monkeypatch.setattr(context_mixing, "_BLOCK_WINDOWS", 5)
    monkeypatch.setattr(context_mixing, "_TALLIED_WINDOWS", room)
    batch = pa.record_batch({"text": [*EDGE_CASE_TEXTS[1:], prose(3, 200)]})
    windows = np.concatenate(
        [block for block, _ in context_mixing._iter_window_blocks(batch["text"])]
    )
    rows = pa.Table.from_batches(
        context_mixing._count_windows([batch, batch])
    ).to_pylist()
    actual = Counter(row["window"] for row in rows for _ in range(row["n"]))
    assert actual == Counter(windows.tolist() * 2)
    assert (len(rows) == len(actual)) == (room > len(actual))


def test_context_counts_are_exact_and_zero_for_unseen_contexts(model):
    def iter_bit_contexts(text):
        data = ("\n" * 5 + " ".join(lower_words(text)) + "\n").encode()
        for end in range(5, len(data)):
            byte = f"{data[end]:08b}"
            for position, bit in enumerate(byte):
                yield [
                    (data[end - order : end], byte[:position]) for order in range(1, 6)
                ], int(bit)

    counts = Counter(
        (key, bit)
        for text in TRAINING_TEXTS
        for keys, bit in iter_bit_contexts(text)
        for key in keys
    )
    text = f"{prose(77)} {prose(5, 50, 'xq zj wv fy')}"
    expected = 0
    for keys, bit in iter_bit_contexts(text):
        odds = math.prod(
            (counts[key, 1 - bit] + 0.3) / (counts[key, bit] + 0.3) for key in keys
        )
        expected += math.log2(1 + odds ** (1 / 5))
    windows, _ = next(context_mixing._iter_window_blocks(pa.array([text])))
    actual = bit_model.compute_code_lengths(
        model.trees.value, bit_model.Mixer.untrained(), windows
    )
    assert actual.sum() == pytest.approx(expected)


def peak_bytes(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_workers_receive_texts_in_size_limited_arrow_batches(spark, monkeypatch):
    n_texts, n_oversized = (spark.sparkContext.accumulator(0) for _ in range(2))

    def record_metrics(batch):
        n_texts.add(batch.num_rows * ("text" in batch.column_names))
        n_oversized.add(int(batch.nbytes > 5 << 20))
        return batch

    def map_batches_spy(df, function, schema):
        return map_batches(
            df, lambda batches: function(map(record_metrics, batches)), schema
        )

    monkeypatch.setattr(unigram, "map_batches", map_batches_spy)
    monkeypatch.setattr(context_mixing, "map_batches", map_batches_spy)
    docs = documents(spark, enumerate(["kalo mi ren " * 7000] * 100)).coalesce(1)
    unigram_scores = unigram.score_words(docs, unigram.count_words(docs))
    context_mixing_scores = context_mixing.score_texts(
        docs, context_mixing.train(docs, bucket_bits=7)
    )
    assert [row.n_tokens for row in unigram_scores.collect()] == [21_001] * 100
    assert [row.n_bytes for row in context_mixing_scores.collect()] == [84_000] * 100
    assert (n_texts.value, n_oversized.value) == (400, 0)
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_scoring_memory_overhead_is_bounded(spark, model, monkeypatch):
    monkeypatch.setattr(
        context_mixing, "map_batches", lambda df, function, schema: function
    )
    score_batches = context_mixing._score_common(documents(spark, []), model)
    list(score_batches([pa.record_batch({"text": ["kalo"]})]))
    batch = pa.record_batch({"text": ["kalo mi ren " * 200] * 2000})
    assert peak_bytes(lambda: list(score_batches([batch]))) < 32 << 20


def test_shard_bit_counts_peak_memory_is_close_to_output_size(model):
    windows, _ = next(
        context_mixing._iter_window_blocks(pa.array(["kalo mi ren " * 4000]))
    )
    bucket_index = bit_model.BucketIndex(model.trees.value)
    output_bytes = len(windows) * bit_model.BIT_COUNTS.itemsize
    assert peak_bytes(lambda: bucket_index.bit_counts(windows)) < 1.5 * output_bytes
    expected = np.moveaxis(bucket_index.children(windows), 2, 0)
    assert np.array_equal(bucket_index.bit_counts(windows), expected)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained_model = context_mixing.train(documents(spark, []), bucket_bits=4)
    actual = context_mixing.score_texts(
        documents(spark, [(1, "é a")]), untrained_model
    ).first()
    assert (actual.n_bytes, actual.bits_per_byte) == (5, pytest.approx(8))


@pytest.mark.parametrize("block", [5, 64, 1 << 21])
def test_blocks_contain_one_window_per_byte_of_each_text(monkeypatch, block):
    monkeypatch.setattr(context_mixing, "_BLOCK_WINDOWS", block)
    texts = [*EDGE_CASE_TEXTS[1:], prose(3, 200)]
    actual = [[] for _ in texts]
    for windows, offsets in context_mixing._iter_window_blocks(pa.array(texts)):
        assert len(windows) <= block
        for text_windows, chunk in zip(
            actual, np.split(windows, offsets[1:-1]), strict=True
        ):
            text_windows.extend(chunk.tolist())
    for text_windows, text in zip(actual, texts):
        data = ("\n" * 5 + " ".join(lower_words(text)) + "\n").encode()
        assert text_windows == [
            int.from_bytes(data[n : n + 6]) for n in range(len(data) - 5)
        ]
