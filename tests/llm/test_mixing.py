from collections import Counter, defaultdict

import numpy as np
import pytest

from cartlake.errors import CartlakeError
from cartlake.llm import mixing
from tests.llm.support import (
    collect_by_id,
    documents,
    executed_plan,
    sorted_rows,
    split,
)

WEIGHTS = {"hot": 1, "rare": 5, "é": 2, None: 1}
BLOCK = 8


def corpus():
    """Build a corpus in which each word encodes its document ID and position."""
    sources = (
        ["hot"] * 60 + ["rare"] * 3 + ["é"] * 40 + [None] * 25 + ["unweighted"] * 5
    )
    return [
        (
            n,
            " ".join(f"{n}:{position}" for position in range(n * 7 % 31)) or None,
            None,
            source,
        )
        for n, source in enumerate(sources)
    ]


def draw(docs, seed=0):
    return mixing.mix_sources(
        docs, WEIGHTS, 1.2, 2, block_words=BLOCK, shard_blocks=20, seed=seed
    )


@pytest.fixture(scope="module")
def mix(spark):
    return draw(documents(spark, corpus()))


def test_unfilled_source_budget_is_redistributed_by_weight():
    assert mixing.allocate_budget([10, 40, 950], [5, 2, 1], 0.5, 2) == [20, 80, 400]
    assert mixing.allocate_budget([100, 100, 0], [3, 1, 9], 1, 2) == [150, 50, 0]
    assert mixing.allocate_budget([10, 90], [1, 0], 1.5, 2) == [20, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutation_contains_every_index_once(size):
    permuted = mixing.permute(np.arange(size), size, np.full(size, 7, np.uint64))
    assert sorted(permuted) == list(range(size))
    assert size < 16 or list(permuted) != sorted(permuted)


def test_sources_meet_their_targets_and_no_document_exceeds_two_epochs(mix):
    usage = collect_by_id(mix.usage())
    sampled_counts = Counter()
    targets = {}
    for doc_id, text, _, source in corpus():
        row = usage[doc_id]
        assert row.size == len(split(text)) and 0 <= row.taken <= 2 * row.size
        sampled_counts[source] += row.taken
        targets[source] = row.target
    assert all(
        abs(sampled_counts[source] - target) <= BLOCK / 2
        for source, target in targets.items()
    )
    assert sum(targets.values()) == pytest.approx(
        1.2 * sum(row.size for row in usage.values())
    )
    assert (
        sampled_counts["unweighted"] == 0
        and sampled_counts["rare"] == 2 * usage[60].source_size
    )


def test_block_contents_match_usage_counts(mix):
    blocks = mix.blocks().collect()
    streams = defaultdict(list)
    slots = defaultdict(list)
    for _, text, _, source in corpus():
        streams[source] += split(text)
    for block in blocks:
        start = streams[block.source].index(block.words[0])
        assert (
            start % BLOCK == 0
            and block.words == streams[block.source][start : start + BLOCK]
        )
        slots[block.shard].append(block.slot)
    assert all(
        sorted(slots[shard]) == list(range(20)) for shard in range(len(slots) - 1)
    )
    assert len(set(Counter(b.shard for b in blocks if b.source == "hot").values())) > 2
    words_per_doc = Counter(
        int(word.split(":")[0]) for block in blocks for word in block.words
    )
    assert words_per_doc == {
        n: row.taken for n, row in collect_by_id(mix.usage()).items() if row.taken
    }


def test_whole_documents_are_sampled_as_often_as_their_middle_word(mix):
    word_counts = Counter(
        word for block in mix.blocks().collect() for word in block.words
    )
    expected = {
        row: word_counts[f"{row[0]}:{len(split(row[1])) // 2}"] for row in corpus()
    }
    assert Counter(map(tuple, mix.documents().collect())) == Counter(expected)


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(
    spark, mix, at_scale
):
    docs = documents(spark, reversed(corpus())).repartition(5)
    spans = sorted_rows(mix.spans().drop("row"))
    assert sorted_rows(draw(docs).spans().drop("row")) == spans
    assert sorted_rows(draw(docs, seed=1).spans().drop("row")) != spans


def test_slots_are_not_broadcast(mix):
    assert "Broadcast" not in executed_plan(mix.spans())


def test_each_duplicate_row_is_sampled(spark):
    docs = documents(spark, [(1, "a b c", None, None)] * 3 + [(None, "d", None, None)])
    sampled_df = mixing.mix_sources(docs, {None: 1}, budget=2, max_epochs=2).documents()
    assert Counter(row.doc_id for row in sampled_df.collect()) == {1: 6, None: 2}


def test_raises_on_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(CartlakeError, match="more than 2 sources"):
        draw(documents(spark, corpus()))
