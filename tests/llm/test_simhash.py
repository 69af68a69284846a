import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from cartlake.llm import simhash
from cartlake.llm.components import connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    components_of,
    documents,
    lower_words,
    prose,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def plain_fingerprint(text):
    words = lower_words(text)
    starts = range(max(len(words) - 2, min(len(words), 1)))
    shingles = [words[start : start + 3] for start in starts]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))
    )


def within_hamming_distance(a, b, max_distance=3):
    return ((a ^ b) % (1 << 64)).bit_count() <= max_distance


def clustered_fingerprints():
    """Generate random walks with steps near the Hamming threshold, plus one dense cluster."""
    rng, fingerprints = random.Random(9), set()
    for _ in range(15):
        bits = rng.getrandbits(64)
        for _ in range(12):
            bits ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
            fingerprints.add(to_signed_int64(bits))
    fingerprints |= {
        to_signed_int64(bits ^ sum(1 << bit for bit in rng.sample(range(64), 3)))
        for _ in range(250)
    }
    return sorted(fingerprints)


def test_components_match_brute_force(spark):
    base_text = prose(1, 3000)
    variants = [base_text.replace("\n", f" edit{n}\n", n) for n in range(1, 40, 2)]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        base_text,
        base_text.upper(),
        *map(prose, range(20)),
        *["hot copy"] * 30,
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    ids = range(len(texts))
    pairs = [
        (a, b)
        for a, b in combinations(ids, 2)
        if within_hamming_distance(fingerprints[a], fingerprints[b])
    ]
    expected = components_of(ids, pairs)
    assert any(fingerprints[n] != fingerprints[root] for n, root in expected.items())

    docs_df = documents(spark, enumerate(texts))
    actual = collect_by_id(simhash.find_near_duplicates(docs_df))
    assert [actual[n][1:] for n in expected] == list(
        zip(fingerprints, expected.values())
    )
    assert set(
        collect_by_id(simhash.drop_near_duplicates(docs_df.union(docs_df)))
    ) == set(expected.values())


@pytest.mark.parametrize(
    ("distance", "task_bucket"), [(3, 2048), (3, 12), (2, 12), (0, 12)]
)
def test_bucket_splitting_preserves_connectivity(
    spark, monkeypatch, distance, task_bucket
):
    monkeypatch.setattr(simhash, "MAX_TASK_BUCKET", task_bucket)
    nodes = clustered_fingerprints()
    edges = simhash.build_similarity_edges(
        spark.createDataFrame(zip(nodes), "node long"), distance
    ).collect()
    pairs = [
        pair
        for pair in combinations(nodes, 2)
        if within_hamming_distance(*pair, distance)
    ]
    assert components_of(nodes, edges) == components_of(nodes, pairs)


def test_long_chains_and_hubs_each_form_one_component(spark, at_scale):
    edges = [
        *pairwise(range(150)),
        *((1000, n) for n in range(1001, 1200)),
        (-5, -6),
        (-6, -5),
    ]
    edges_df = spark.createDataFrame(edges, "node long, other long")
    labels = dict(connected_components(edges_df).collect())
    expected = components_of({node for edge in edges for node in edge}, edges)
    assert components_of(labels, labels.items()) == expected
    assert len(set(labels.values())) == 3


@pytest.mark.parametrize("at_once", [1, 7, 100])
def test_fingerprints_are_independent_of_shingle_batch_size(monkeypatch, at_once):
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", at_once)
    texts = [*EDGE_CASE_TEXTS[1:], prose(1, 300), "", prose(2, 50), ""]
    actual = simhash._compute_simhashes(pa.array(texts), simhash.SHINGLE_WORDS)
    assert actual.tolist() == list(map(plain_fingerprint, texts))
