"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Two fingerprints that differ in at most k bits agree on at least three of any k + 3 blocks of their
bits (Manku, Jain and Das Sarma, 2007). Fingerprints are therefore bucketed by each combination of
three blocks and compared only within a bucket. Connectivity is preserved at any bucket size:

- Identical fingerprints are deduplicated into one node up front, so they add no comparisons.
- Small buckets, the vast majority, are self-joined and filtered by Hamming distance.
- A larger bucket is verified in one task, which emits one edge per member instead of all pairs.
- A bucket too large for one task is split the same way, using the bits outside its mask.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartlake.llm.batches import (
    Batches,
    strings_to_buffers,
    chunks,
    map_batches,
    split_words,
    sum_segments,
)
from cartlake.llm.components import connected_components
from cartlake.llm.corpus import identity, select_clean_texts
from cartlake.llm.frames import keep_representatives, join_lookup, stored
from cartlake.operators.frames import union_all

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

MAX_JOIN_BUCKET_SIZE = 8
MAX_TASK_BUCKET = 2048

_SHARED_BLOCKS = 3
_MAX_SUPPORTED_DISTANCE = 10
_SHINGLES_AT_ONCE = 1 << 16
_BUCKET_KEYS = ["mask", "block"]


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``identity`` and its 64-bit SimHash ``fingerprint`` as a long.

    A bit is set if it is set in the XXH64 of over half the text's shingles, duplicates included,
    after ASCII lowercasing. A text shorter than a shingle is one shingle; one without words gets 0.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for chunk in chunks(batches, size=1 << 19):
            fingerprints = _compute_simhashes(chunk["text"], shingle_words)
            yield pa.record_batch(
                {"identity": chunk["identity"], "fingerprint": fingerprints}
            )

    df = select_clean_texts(docs, identity().alias("identity")).drop("doc_id")
    return map_batches(
        df, fingerprint_batches, f"{df.drop('text').schema.toDDL()}, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the connected component's lowest id.

    Texts without words are matched like any others. Null ids sort last.
    """
    return _group_near_duplicates(docs, shingle_words, max_distance).select(
        "identity.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, with all its columns: the one with id ``component_id``."""
    return keep_representatives(
        docs, _group_near_duplicates(docs, shingle_words, max_distance)
    )


def build_similarity_edges(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build edges (``node``, ``other``) that transitively connect all pairs within ``max_distance``.

    Args:
        nodes: Distinct fingerprints in the column ``node``.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}")
    masks = F.lit(_refine_masks(0, max_distance, _SHARED_BLOCKS).tolist()).cast(
        "array<long>"
    )
    entries = nodes.select("node", F.explode(masks).alias("mask"))
    bucket_size = F.col("count")
    edge_dfs = []
    while True:
        entries = entries.withColumn("block", F.col("node").bitwiseAND(F.col("mask")))
        bucket_counts = stored(
            entries.groupBy(*_BUCKET_KEYS).count().where(bucket_size > 1)
        )
        candidates = stored(
            join_lookup(entries, bucket_counts, _BUCKET_KEYS, spread_by="node")
        )
        medium_buckets = candidates.where(
            bucket_size.between(MAX_JOIN_BUCKET_SIZE + 1, MAX_TASK_BUCKET)
        )
        edge_dfs.append(
            _join_buckets(
                candidates.where(bucket_size <= MAX_JOIN_BUCKET_SIZE), max_distance
            )
        )
        edge_dfs.append(_build_spanning_edges(medium_buckets, max_distance))
        if bucket_counts.where(bucket_size > MAX_TASK_BUCKET).isEmpty():
            return union_all(edge_dfs)
        entries = stored(
            _split_buckets(
                candidates.where(bucket_size > MAX_TASK_BUCKET), max_distance
            )
        )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and component representative (``leader``)."""
    fingerprints = stored(compute_fingerprints(docs, shingle_words)).withColumnRenamed(
        "fingerprint", "node"
    )
    nodes = stored(
        fingerprints.groupBy("node").agg(
            F.min("identity").alias("first"), F.count("*").alias("n")
        )
    )
    labels = connected_components(
        build_similarity_edges(nodes.select("node"), max_distance)
    )
    duplicate_nodes = stored(
        join_lookup(nodes, labels, ["node"], spread_by="first", how="left")
        .where(F.isnotnull("label") | (F.col("n") > 1))
        .select("node", "first", F.coalesce("label", "node").alias("label"))
    )
    leaders = stored(
        duplicate_nodes.groupBy("label").agg(F.min("first").alias("leader"))
    )
    leader_by_node = stored(
        join_lookup(duplicate_nodes, leaders, ["label"], spread_by="node").select(
            "node", "leader"
        )
    )
    return join_lookup(
        fingerprints, leader_by_node, ["node"], spread_by="identity", how="left"
    ).select(
        "identity",
        F.col("node").alias("fingerprint"),
        F.coalesce("leader", "identity").alias("leader"),
    )


def _join_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    other_entries = entries.select(*_BUCKET_KEYS, F.col("node").alias("other"))
    distance = F.bit_count(F.col("node").bitwiseXOR(F.col("other")))
    is_edge = (F.col("node") < F.col("other")) & (distance <= max_distance)
    return (
        entries.join(other_entries, _BUCKET_KEYS).where(is_edge).select("node", "other")
    )


def _build_spanning_edges(entries: DataFrame, max_distance: int) -> DataFrame:
    def emit_edges(batches: Batches) -> Batches:
        for batch in batches:
            buckets = [members.values.to_numpy() for members in batch["members"]]
            roots = np.concatenate(
                [_find_component_roots(members, max_distance) for members in buckets]
            )
            members = np.concatenate(buckets)
            yield pa.record_batch({"node": members, "other": roots}).filter(
                members != roots
            )

    members = F.sort_array(F.collect_list("node")).alias("members")
    buckets = entries.groupBy(*_BUCKET_KEYS).agg(members).select("members")
    return map_batches(buckets, emit_edges, "node long, other long")


def _find_component_roots(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Map each bucket member to the first member of its component using breadth-first search."""
    bits = members.view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    roots = members.copy()
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        root_idx = unvisited.argmax()
        frontier = adjacency[root_idx]
        while frontier.any():
            roots[frontier] = members[root_idx]
            unvisited &= ~frontier
            frontier = adjacency[frontier].any(axis=0) & unvisited
    return roots


def _split_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    """Add one block to each mask. Splitting terminates, as b free bits allow at most 2^b nodes."""

    def rebucket(batches: Batches) -> Batches:
        for batch in batches:
            masks, mask_indices = np.unique(
                batch["mask"].to_numpy(), return_inverse=True
            )
            refined_masks = np.stack(
                [_refine_masks(int(mask), max_distance, 1) for mask in masks]
            )
            nodes = np.repeat(batch["node"].to_numpy(), refined_masks.shape[1])
            yield pa.record_batch(
                {"node": nodes, "mask": refined_masks[mask_indices].ravel()}
            )

    return map_batches(
        entries.select("node", "mask"), rebucket, "node long, mask long"
    ).distinct()


def _refine_masks(base_mask: int, max_distance: int, shared_blocks: int) -> np.ndarray:
    """Return masks such that near duplicates that agree on ``base_mask`` agree on at least one."""
    base_mask %= 1 << 64
    free_bits = [1 << bit for bit in range(64) if not base_mask >> bit & 1]
    n_blocks = max_distance + shared_blocks
    blocks = [sum(free_bits[idx::n_blocks]) for idx in range(n_blocks)]
    masks = [base_mask + sum(subset) for subset in combinations(blocks, shared_blocks)]
    return np.array(masks, np.uint64).view(np.int64)


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    word_offsets = words.offsets.to_numpy()
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    shingle_offsets = np.concatenate([[0], np.cumsum(n_shingles)])

    # Append a space to every word so that each shingle is a contiguous slice of one buffer.
    data, byte_offsets = strings_to_buffers(
        pc.binary_join_element_wise(words.values, "", " ")
    )
    buffer = data.tobytes()
    bit_counts = np.zeros((len(texts), 64), np.int32)
    for batch_start in range(0, shingle_offsets[-1], _SHINGLES_AT_ONCE):
        batch_offsets = shingle_offsets.clip(
            batch_start, batch_start + _SHINGLES_AT_ONCE
        )
        text_indices = np.repeat(np.arange(len(texts)), np.diff(batch_offsets))
        start_word = (
            np.arange(batch_start, batch_offsets[-1])
            + (word_offsets - shingle_offsets)[text_indices]
        )
        end_word = start_word + np.minimum(n_words, shingle_words)[text_indices]
        spans = zip(
            byte_offsets[start_word].tolist(), (byte_offsets[end_word] - 1).tolist()
        )
        hashes = np.array(
            [xxh64_intdigest(buffer[start:end], HASH_SEED) for start, end in spans],
            "<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += sum_segments(bits, batch_offsets - batch_start, np.int32)
    return np.packbits(bit_counts > n_shingles[:, None] // 2, bitorder="little").view(
        "<i8"
    )
