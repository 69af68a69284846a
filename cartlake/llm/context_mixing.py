"""Score texts in bits per byte using online logistic context mixing.

A context-mixing compressor normally learns sequentially over its whole input. To distribute the
work, training is split into three aggregations:

1. Count every byte of every training text together with the five preceding bytes. This table of
   distinct windows holds everything the model can learn, and grows with the corpus.
2. Aggregate the windows into per-context bit counters. No two contexts share a counter.
   The most frequent contexts, which would be hot keys in a join, are broadcast. Rare contexts are
   counted on demand. A window's shard key (``home``) is its shortest rare context. Windows that
   share any rare context have the same shard key, so one shuffle co-locates all their counts.
3. Hash-partition the windows into streams of bounded length. Each stream trains a mixer online,
   and the mixers' parameters are averaged.

The model is frozen during scoring, so a score does not depend on other scored texts or on
partitioning. Texts are normalised by lowercasing A-Z, joining words with single spaces and
appending a line feed as the end marker. See ``bit_model`` for the prediction algorithm.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cartlake.llm import bit_model
from cartlake.llm.batches import (
    Batches,
    preaggregate_counts,
    limit_batch_bytes,
    strings_to_buffers,
    chunks,
    map_batches,
    release_spare_memory,
    splitmix64,
    strings_from_buffers,
    sum_segments,
)
from cartlake.llm.bit_model import BIT_COUNTS, NIBBLE_KEY_BITS, BucketIndex, Mixer
from cartlake.llm.corpus import select_clean_texts
from cartlake.llm.frames import stored
from cartlake.session import shuffle_partitions

MAX_BUCKET_BITS = 23

_END_MARKER = "\n"
_PREFIX_PADDING_BYTES = 7
_BLOCK_WINDOWS = 1 << 20
_SCORING_BLOCK_BYTES = 1 << 19
_LEVELS_PER_DOUBLING = 16
_REMEMBERED_WINDOWS = 400_000
_LOOKUP_WINDOWS = 1 << 14
_SHARD_WINDOWS = 40_000
_TALLIED_WINDOWS = 1_000_000
_SLOT_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))
_WINDOW_MASK = np.uint64(256**bit_model.WINDOW_BYTES - 1)


@dataclass(frozen=True)
class ContextMixingModel:
    """Per-context bit counters and the mixer that combines their predictions.

    Attributes:
        trees: Broadcast counters for the most frequent contexts, at 128 bytes per bucket.
        rare_counts: ``window``, ``n`` and ``home`` (the shard key) for training windows with a
            context missing from ``trees``, or None if there are no such windows.
    """

    trees: Broadcast
    mixer: Mixer
    rare_counts: DataFrame | None = None


def train(
    docs: DataFrame, bucket_bits: int = 19, stream_windows: int = 100_000
) -> ContextMixingModel:
    """Train on the full text of every document. An empty corpus gives eight bits per byte.

    Args:
        bucket_bits: At most ``2 ** bucket_bits`` buckets are broadcast, which is 64 MB by default.
            This controls how much data is joined and does not affect what the model learns.
        stream_windows: Approximate number of distinct windows per online training stream.
    """
    if not 0 < bucket_bits <= MAX_BUCKET_BITS:
        raise ValueError(f"bucket_bits must be from 1 to {MAX_BUCKET_BITS}")
    counts = map_batches(
        select_clean_texts(docs).select("text"), _count_windows, "window long, n long"
    )
    with limit_batch_bytes(docs.sparkSession):
        windows = stored(counts.groupBy("window").agg(F.sum("n").alias("n")))
    common_contexts = _find_common_contexts(windows, 1 << bucket_bits)
    trees = docs.sparkSession.sparkContext.broadcast(
        _count_bits(windows, common_contexts)
    )
    rare_counts = None
    if common_contexts is not None:
        rare_counts = stored(_with_shard_key(windows, trees).where(F.isnotnull("home")))
    mixer = _train_mixer(windows, trees, rare_counts, stream_windows)
    return ContextMixingModel(trees, mixer, rare_counts)


def score_texts(
    docs: DataFrame, model: ContextMixingModel, *extra_cols: Column
) -> DataFrame:
    """Score each document with ``model``.

    Returns ``doc_id``, ``extra_cols``, ``n_bytes``, ``bits``, ``bits_per_byte`` and
    ``log10_probability``. ``n_bytes`` includes the end marker, so it is 1 for a null or empty text.
    """
    texts = select_clean_texts(docs, *extra_cols)
    if model.rare_counts is None:
        scored = _score_common(texts, model).drop("rare")
    else:
        texts = texts.withColumn("_row", F.monotonically_increasing_id())
        with limit_batch_bytes(docs.sparkSession):
            partial = stored(_score_common(texts, model))
        rare_scores = _score_rare(
            partial.select("_row", F.explode("rare").alias("window")), model
        )
        scored = (
            partial.where(F.isnotnull("n_bytes"))
            .join(rare_scores.hint("merge"), "_row", "left")
            .withColumn("bits", F.col("bits") + F.zeroifnull("rare_bits"))
            .drop("_row", "rare", "rare_bits")
        )
    return scored.withColumns(
        {
            "bits_per_byte": F.col("bits") / F.col("n_bytes"),
            "log10_probability": -F.col("bits") * math.log10(2),
        }
    )


def _score_common(texts: DataFrame, model: ContextMixingModel) -> DataFrame:
    """Replace ``text`` with ``n_bytes`` and the ``bits`` computable from the broadcast counters.

    Windows with rare contexts go in ``rare``, in one extra row per text and block that has any.
    """
    trees = model.trees
    has_rare = model.rare_counts is not None
    mixer = texts.sparkSession.sparkContext.broadcast(model.mixer)

    def score_batches(batches: Batches) -> Batches:
        get_code_lengths = _CommonLengths.of_worker(trees, mixer, has_rare)
        # Windows and code lengths use about 30x the chunk's memory, on top of the full model.
        for chunk in chunks(batches, size=_SCORING_BLOCK_BYTES):
            n_rows = chunk.num_rows
            template = {
                name: chunk[name] for name in chunk.column_names if name != "text"
            } | {
                "n_bytes": pa.nulls(n_rows, pa.int64()),
                "bits": pa.nulls(n_rows, pa.float64()),
                "rare": pa.nulls(n_rows, pa.list_(pa.int64())),
            }
            n_bytes = np.zeros(n_rows, np.int64)
            bits = np.zeros(n_rows)
            for windows, offsets in _iter_window_blocks(chunk["text"]):
                lengths = get_code_lengths(pa.array(windows))
                rare_idx = np.flatnonzero(np.isnan(lengths))
                lengths[rare_idx] = 0
                bits += sum_segments(lengths, offsets)
                n_bytes += np.diff(offsets)
                if len(rare_idx):
                    rare_offsets = np.searchsorted(rare_idx, offsets).astype(np.int32)
                    rare = pa.ListArray.from_arrays(
                        rare_offsets, windows[rare_idx].view(np.int64)
                    )
                    yield pa.record_batch(template | {"rare": rare}).filter(
                        np.diff(rare_offsets) > 0
                    )
            yield pa.record_batch(template | {"n_bytes": n_bytes, "bits": bits})

    schema = f"{texts.drop('text').schema.toDDL()}, n_bytes long, bits double, rare array<long>"
    return map_batches(texts, score_batches, schema)


class _CommonLengths:
    """Cached code-length lookup that returns NaN for windows that need rare-context counts.

    Most windows recur in every chunk, so results are cached in two direct-mapped hash tables. The
    first keeps the earliest window in each slot, which tends to be the most frequent, and the
    second keeps the most recent of the rest. Cache misses are recomputed.
    """

    _in_use: ClassVar[WeakKeyDictionary] = WeakKeyDictionary()

    def __init__(self, trees: np.ndarray, mixer: Mixer, has_rare: bool):
        self._common = BucketIndex(trees)
        self._mixer = mixer
        self._has_rare = has_rare
        slot_bits = _REMEMBERED_WINDOWS.bit_length() + 1
        self._shift = np.uint64(64 - slot_bits)
        # A slot holds a window and its code length. A six-byte window fits exactly in a double.
        self._tables = np.full((2, 1 << slot_bits, 2), -1.0)

    @classmethod
    def of_worker(
        cls, trees: Broadcast, mixer: Broadcast, has_rare: bool
    ) -> "_CommonLengths":
        """Return the per-worker instance, shared across tasks while the worker holds ``mixer``."""
        if mixer not in cls._in_use:
            cls._in_use[mixer] = cls(trees.value, mixer.value, has_rare)
        return cls._in_use[mixer]

    def __call__(self, windows: pa.Array) -> np.ndarray:
        windows = windows.to_numpy()
        lengths, primary_misses = self._recall(0, windows)
        encoded_misses = pc.dictionary_encode(pa.array(windows[primary_misses]))
        distinct = encoded_misses.dictionary.to_numpy()
        distinct_lengths, misses = self._recall(1, distinct)
        distinct_lengths[misses] = np.nan
        covered = (
            misses[self._common.covers(distinct[misses])] if self._has_rare else misses
        )
        distinct_lengths[covered] = bit_model.compute_indexed_code_lengths(
            [self._common], self._mixer, distinct[covered]
        )
        self._remember(distinct[covered], distinct_lengths[covered])
        lengths[primary_misses] = distinct_lengths[encoded_misses.indices.to_numpy()]
        return lengths

    def _recall(self, table: int, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the code length stored in each window's slot and the indices of cache misses."""
        lengths = np.empty(len(windows))
        is_miss = np.empty(len(windows), bool)
        for start in range(0, len(windows), _LOOKUP_WINDOWS):
            chunk = slice(start, start + _LOOKUP_WINDOWS)
            cached = self._tables[table].take(
                self._slots(table, windows[chunk]), axis=0
            )
            is_miss[chunk], lengths[chunk] = (
                cached[:, 0] != windows[chunk].view(np.int64),
                cached[:, 1],
            )
        return lengths, np.flatnonzero(is_miss)

    def _remember(self, windows: np.ndarray, lengths: np.ndarray) -> None:
        is_free = self._tables[0, self._slots(0, windows), 0] < 0
        for table, indices in enumerate(
            [np.flatnonzero(is_free), np.flatnonzero(~is_free)]
        ):
            slots, first_idx = np.unique(
                self._slots(table, windows[indices]), return_index=True
            )
            insert_idx = indices[first_idx]
            self._tables[table, slots] = np.column_stack(
                [windows[insert_idx], lengths[insert_idx]]
            )

    def _slots(self, table: int, windows: np.ndarray) -> np.ndarray:
        return (windows * _SLOT_MULTIPLIERS[table] >> self._shift).view(np.int64)


def _score_rare(windows: DataFrame, model: ContextMixingModel) -> DataFrame:
    """Sum the code lengths of all ``window`` occurrences per ``_row`` as ``rare_bits``."""
    trees, mixer = model.trees, model.mixer

    def score_shard(train_shard: pa.Table, query_shard: pa.Table) -> pa.Table:
        release_spare_memory()
        common_index = BucketIndex(trees.value)
        indexes = [common_index, _count_rare(train_shard, common_index)]
        bits = bit_model.compute_indexed_code_lengths(
            indexes, mixer, _windows_to_numpy(query_shard)
        )
        return pa.table({"window": query_shard["window"], "bits": bits})

    distinct_windows = stored(
        _with_shard_key(windows.select("window").distinct(), trees)
    )
    n_windows = model.rare_counts.count() + distinct_windows.count()
    lengths = (
        _group_by_shard(model.rare_counts, n_windows)
        .cogroup(_group_by_shard(distinct_windows, n_windows))
        .applyInArrow(score_shard, "window long, bits double")
    )
    # Sum as decimals so the result does not depend on row order.
    total = F.sum(F.col("bits").cast("decimal(18, 12)")).cast("double")
    return (
        windows.join(lengths.hint("merge"), "window")
        .groupBy("_row")
        .agg(total.alias("rare_bits"))
    )


def _with_shard_key(windows: DataFrame, trees: Broadcast) -> DataFrame:
    """Add the shard key ``home``: the shortest context missing from ``trees``, or null if none."""

    def add_shard_key(batches: Batches) -> Batches:
        common_index = BucketIndex(trees.value)
        for batch in batches:
            contexts = bit_model.extract_contexts(_windows_to_numpy(batch))
            is_rare = common_index.lacks(contexts)
            shard_keys = contexts[
                is_rare.argmax(axis=0), np.arange(batch.num_rows)
            ].view(np.int64)
            yield batch.append_column("home", pa.array(shard_keys, mask=~is_rare[-1]))

    return map_batches(windows, add_shard_key, f"{windows.schema.toDDL()}, home long")


def _group_by_shard(windows: DataFrame, n_windows: int) -> GroupedData:
    """Group by a hash of ``home``, scaling the shard count with ``n_windows`` to bound the size."""
    n_shards = n_windows // _SHARD_WINDOWS + 1
    sharded = windows.withColumn(
        "shard", F.pmod(F.xxhash64("home"), F.lit(n_shards))
    ).drop("home")
    # Shards are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    return sharded.repartition(
        shuffle_partitions(windows.sparkSession), "shard"
    ).groupBy("shard")


def _count_rare(shard: pa.Table, common_index: BucketIndex) -> BucketIndex:
    """Build an index of the rare-context counters in a shard of training windows."""
    windows = _windows_to_numpy(shard)
    order_idx, row_idx = np.nonzero(
        common_index.lacks(bit_model.extract_contexts(windows))
    )
    cells = bit_model.compute_leaf_cells(windows)[order_idx, :, row_idx]
    return BucketIndex(
        bit_model.build_count_trees(
            cells.ravel(), shard["n"].to_numpy()[row_idx].repeat(2)
        )
    )


def _with_rare_counts(
    windows: DataFrame, trees: Broadcast, rare_counts: DataFrame | None
) -> DataFrame:
    """Add the packed ``bit_counts`` of each training window's rare contexts (empty if none)."""
    if rare_counts is None:
        return windows.withColumn("bit_counts", F.lit(b""))

    def add_bit_counts(shard: pa.Table) -> pa.Table:
        release_spare_memory()
        counts = _count_rare(shard, BucketIndex(trees.value)).bit_counts(
            _windows_to_numpy(shard)
        )
        offsets = np.arange(shard.num_rows + 1) * BIT_COUNTS.itemsize
        packed = strings_from_buffers(counts.ravel().view(np.uint8), offsets).cast(
            pa.binary()
        )
        return shard.select(["window", "n"]).append_column("bit_counts", packed)

    shards = _group_by_shard(rare_counts, rare_counts.count())
    common_windows = _with_shard_key(windows, trees).where(F.isnull("home"))
    return shards.applyInArrow(
        add_bit_counts, "window long, n long, bit_counts binary"
    ).unionByName(common_windows.select("window", "n", F.lit(b"").alias("bit_counts")))


def _find_common_contexts(windows: DataFrame, n_buckets: int) -> np.ndarray | None:
    """Return the most frequent contexts that fit in ``n_buckets``, sorted, or None if all fit."""

    def key_counts(batches: Batches) -> Iterator[pa.Table]:
        for batch in batches:
            keys = bit_model.compute_context_keys(_windows_to_numpy(batch))[:, 1].view(
                np.int64
            )
            counts = np.broadcast_to(batch["n"].to_numpy(), keys.shape)
            yield pa.table({"key": keys.ravel(), "n": counts.ravel()})

    # Broadcast whole frequency levels so that a context's suffixes are always included with it.
    level = F.floor(F.log2(F.sum("n")) * _LEVELS_PER_DOUBLING)
    # One bucket for the high nibble, plus one low-nibble bucket per distinct high-nibble value.
    buckets = 1 + F.bit_count(F.bit_or(F.expr("shiftleft(1, int(key & 15))")))
    contexts = stored(
        map_batches(
            windows,
            lambda batches: preaggregate_counts(key_counts(batches)),
            "key long, n long",
        )
        .groupBy(F.shiftright("key", NIBBLE_KEY_BITS).alias("context"))
        .agg(level.alias("level"), buckets.alias("buckets"))
    )
    for cutoff, size in sorted(
        contexts.groupBy("level").sum("buckets").collect(), reverse=True
    ):
        n_buckets -= size
        if n_buckets < 0:
            common_contexts = (
                contexts.where(F.col("level") > cutoff).select("context").toArrow()
            )
            return np.sort(common_contexts["context"].to_numpy().view(np.uint64))
    return None


def _count_bits(windows: DataFrame, contexts: np.ndarray | None) -> np.ndarray:
    """Build count trees for ``contexts``, which must be sorted, or for all contexts if None."""
    selected = windows.sparkSession.sparkContext.broadcast(contexts)

    def cell_counts(batches: Batches) -> Iterator[pa.Table]:
        for batch in batches:
            batch_windows = _windows_to_numpy(batch)
            cells = bit_model.compute_leaf_cells(batch_windows)
            counts = np.broadcast_to(batch["n"].to_numpy(), cells.shape)
            if selected.value is not None:
                batch_contexts = bit_model.extract_contexts(batch_windows)
                candidates = np.append(selected.value, np.uint64(0))[
                    selected.value.searchsorted(batch_contexts)
                ]
                is_selected = np.broadcast_to(
                    (candidates == batch_contexts)[:, None], cells.shape
                )
                cells = cells[is_selected]
                counts = counts[is_selected]
            yield pa.table({"cell": cells.ravel(), "n": counts.ravel()})

    leaves = (
        map_batches(
            windows,
            lambda batches: preaggregate_counts(cell_counts(batches)),
            "cell long, n long",
        )
        .groupBy("cell")
        .agg(F.sum("n").cast("float").alias("n"))
        .toArrow()
    )
    return bit_model.build_count_trees(
        leaves["cell"].to_numpy(), leaves["n"].to_numpy()
    )


def _train_mixer(
    windows: DataFrame,
    trees: Broadcast,
    rare_counts: DataFrame | None,
    stream_windows: int,
) -> Mixer:
    n_streams = math.ceil(windows.count() / stream_windows)
    if n_streams == 0:
        return Mixer.untrained()

    def train_stream(stream: pa.Table) -> pa.Table:
        release_spare_memory()
        vector = bit_model.train_online(
            trees.value, *_sort_for_training(stream)
        ).to_vector()
        return pa.table({"parameter": np.arange(len(vector)), "value": vector})

    # Average as decimals so the result does not depend on row order.
    averaged = (
        _with_rare_counts(windows, trees, rare_counts)
        .withColumn("stream", F.pmod(F.xxhash64("window"), F.lit(n_streams)))
        .groupBy("stream")
        .applyInArrow(train_stream, "parameter long, value float")
        .groupBy("parameter")
        .agg(F.avg(F.col("value").cast("decimal(12, 7)")).cast("double").alias("value"))
    )
    return Mixer.from_vector(
        averaged.toArrow().sort_by("parameter")["value"].to_numpy()
    )


def _sort_for_training(stream: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a stream's ``window``, ``n`` and unpacked ``bit_counts``, sorted by window hash.

    The bit counts dominate memory use, so they are copied once, directly to their sorted positions.
    """
    windows = _windows_to_numpy(stream)
    order = np.argsort(splitmix64(windows))
    ranks = np.argsort(order)
    bit_counts = np.zeros(stream.num_rows, BIT_COUNTS)
    for chunk in stream["bit_counts"].chunks:
        packed, offsets = strings_to_buffers(chunk)
        chunk_ranks, ranks = np.split(ranks, [len(chunk)])
        bit_counts[chunk_ranks[np.diff(offsets) > 0]] = packed.view(np.float32).reshape(
            -1, *BIT_COUNTS.shape
        )
    return windows[order], stream["n"].to_numpy()[order], bit_counts


def _count_windows(batches: Batches) -> Batches:
    """Accumulate window counts in a sorted buffer, flushing when it is full or the input ends."""
    keys = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for chunk in chunks(batches):
        for windows, _ in _iter_window_blocks(chunk["text"]):
            block_keys, block_counts = np.unique(
                windows.view(np.int64), return_counts=True
            )
            keys, counts = _merge_counts(keys, counts, block_keys, block_counts)
            if len(keys) >= _TALLIED_WINDOWS:
                yield from pa.table({"window": keys, "n": counts}).to_batches(1 << 16)
                keys, counts = keys[:0], counts[:0]
    yield from pa.table({"window": keys, "n": counts}).to_batches(1 << 16)


def _merge_counts(
    keys: np.ndarray,
    counts: np.ndarray,
    other_keys: np.ndarray,
    other_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sets of window counts. The keys of each must be sorted and distinct."""
    positions = keys.searchsorted(other_keys)
    is_new = np.append(keys, -1)[positions] != other_keys
    counts = np.insert(counts, positions[is_new], 0)
    counts[positions + np.cumsum(is_new) - is_new] += other_counts
    return np.insert(keys, positions[is_new], other_keys[is_new]), counts


def _windows_to_numpy(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["window"].to_numpy().view(np.uint64)


def _normalize_whitespace(texts: pa.Array) -> pa.Array:
    """Trim each text and collapse runs of ASCII whitespace to one space, returning bytes."""
    data, offsets = strings_to_buffers(pc.ascii_trim_whitespace(texts))
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    repeated_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
    collapsed = np.delete(np.maximum(data, is_space * np.uint8(0x20)), repeated_spaces)
    return strings_from_buffers(
        collapsed, offsets - np.searchsorted(repeated_spaces, offsets)
    )


def _iter_window_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of windows, one window per normalised byte, with each block's text offsets.

    Windows use eight times the memory of their text, so a very long text is split across blocks.
    Each text is left-padded with end markers so that no window overlaps the previous text.
    """
    prefix, suffix, sep = pa.array(
        [_END_MARKER * _PREFIX_PADDING_BYTES, _END_MARKER, ""], pa.large_binary()
    )
    padded = pc.binary_join_element_wise(
        prefix, _normalize_whitespace(pc.ascii_lower(texts)), suffix, sep
    )
    data, offsets = strings_to_buffers(padded)
    sliding_view = np.ndarray(
        len(data) - _PREFIX_PADDING_BYTES, ">u8", data, strides=(1,)
    )
    in_text = np.ones(len(data), bool)
    in_text[offsets[:-1, None] + np.arange(_PREFIX_PADDING_BYTES)] = False
    offsets = offsets - _PREFIX_PADDING_BYTES * np.arange(len(offsets))
    for start in range(0, len(sliding_view), _BLOCK_WINDOWS):
        block = slice(start, start + _BLOCK_WINDOWS)
        windows = (sliding_view[block] & _WINDOW_MASK)[
            in_text[_PREFIX_PADDING_BYTES:][block]
        ]
        yield windows, offsets.clip(0, len(windows))
        offsets -= len(windows)
