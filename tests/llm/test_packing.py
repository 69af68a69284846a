import random
from bisect import bisect_left, insort
from collections import defaultdict

import pytest

from cartlake.llm import packing
from cartlake.llm.tokenizing import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sorted_rows,
    token_ids,
    unpack,
)

BYTE_BPE = "byte_bpe_50k.json"
RNG = random.Random(10)
LENGTHS = {
    "uniform": [RNG.randint(1, 1024) for _ in range(2000)],
    "mostly_short": [min(1024, int(RNG.lognormvariate(5, 1)) + 1) for _ in range(2000)],
    "all_equal": [1] * 5000,
    "crumbs_beside_halves": [513] * 20 + [7] * 1460,
    "thirds": [340] * 300 + [4] * 100,
}


def pack(spark, lengths, num_partitions=3):
    rows = [(n, 0, length) for n, length in enumerate(lengths)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    return packing.pack_pieces(pieces_df.repartition(num_partitions))


def sequential_best_fit_decreasing(lengths):
    gaps = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(gaps, length)
        insort(gaps, (gaps.pop(index) if index < len(gaps) else 1024) - length)
    return len(gaps)


def count_valid_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("shape", LENGTHS)
def test_packing_efficiency_matches_sequential_best_fit(spark, shape):
    lengths = LENGTHS[shape]
    pieces = pack(spark, lengths).collect()
    assert sorted((piece.doc_id, piece.length) for piece in pieces) == list(
        enumerate(lengths)
    )
    assert count_valid_sequences(
        pieces, 1024
    ) <= 1.005 * sequential_best_fit_decreasing(lengths)


def test_assigns_pieces_by_best_fit_and_resolves_conflicts_by_rank(spark):
    packed_df = pack(spark, [600, 700, 900, 300, 320, 100])
    sequence_ids = {row.doc_id: row.sequence_id for row in packed_df.collect()}
    assert [sequence_ids[n] for n in (3, 4, 5)] == [sequence_ids[n] for n in (0, 1, 2)]


def test_packing_is_independent_of_partitioning(spark, request):
    lengths = LENGTHS["uniform"][:300]
    expected = sorted_rows(pack(spark, lengths, 1))
    request.getfixturevalue("at_scale")
    assert sorted_rows(pack(spark, lengths, 7)) == expected


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 1024"):
        pack(spark, [5, length])


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 2000), *(" a" * n for n in (30, 31, 32, 63))]
    vocabulary = Vocabulary.load(spark, BYTE_BPE, end_id=2)
    pieces_df = packing.split_into_pieces(
        documents(spark, enumerate(texts)), vocabulary, capacity=32
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=32)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.orderBy("doc_id", "piece").collect()
    restored = defaultdict(list)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            piece.start == len(restored[piece.doc_id])
            and piece.offset in sequence.offsets
        )
        assert piece.piece == 0 or piece.length == 32
        restored[piece.doc_id] += unpack(sequence.ids)[
            piece.offset : piece.offset + piece.length
        ]
    assert list(restored.values()) == [token_ids(BYTE_BPE, text, 2) for text in texts]
    assert count_valid_sequences(pieces, 32) == len(sequences)
