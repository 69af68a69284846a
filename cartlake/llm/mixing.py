"""Weighted mixing of sources in fixed-length blocks of words.

1. Each source's documents are concatenated into a stream, which is split into numbered blocks.
2. Each output shard samples its number of slots per source from a multinomial distribution.
3. A source's n-th slot is mapped to a block by a per-epoch pseudorandom permutation, so blocks are
   sampled without replacement within an epoch.
4. Slots and blocks are joined on source and block number.

Sampling is deterministic given the seed, so each shard can be computed, or recomputed after a
failure, independently. No step groups rows by source alone, however large a source is.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.errors import CartlakeError
from cartlake.llm.batches import Batches, map_batches, splitmix64
from cartlake.llm.corpus import identity, text_or_empty, words
from cartlake.llm.frames import with_row_id, stored, with_prefix_sum
from cartlake.session import shuffle_partitions

Weights = Mapping[str | None, float]

MAX_SOURCES = 100_000
_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class Mix:
    """A sampled mix of sources.

    Attributes:
        layout: One row per document, with its ``size`` and ``start`` offset in its source's stream.
        slots: The output order: ``shard``, ``slot``, ``source_number``, ``epoch`` and ``block``.
    """

    docs: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def spans(self) -> DataFrame:
        """Return each slot's spans: ``n_words`` of ``doc_id`` from the 0-based ``first_word``."""
        return self._in_slots(self._cut(self.layout)).select(
            "shard",
            "slot",
            "source",
            "epoch",
            "row",
            "identity.doc_id",
            "first_word",
            "n_words",
        )

    def usage(self) -> DataFrame:
        """Return ``size``, ``source_size``, ``target`` and words ``taken`` for each ``doc_id``."""
        sampled_counts = (
            self.spans().groupBy("row").agg(F.sum("n_words").alias("taken"))
        )
        return self.layout.join(sampled_counts, "row", "left").select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        )

    def blocks(self) -> DataFrame:
        """Return the sampled blocks as ``shard``, ``slot``, ``source`` and ``words``."""
        docs = self._with_documents(self.layout).withColumn(
            "words", words(F.col("document.text"))
        )
        part = F.slice(
            "words", F.col("first_word").cast("int") + 1, F.col("n_words").cast("int")
        )
        parts = F.sort_array(F.collect_list(F.struct("start", "part")))
        return (
            self._cut(docs.drop("document"))
            .select("source", "source_number", "block", "start", part.alias("part"))
            .groupBy("source", "source_number", "block")
            .agg(F.flatten(parts["part"]).alias("words"))
            .transform(self._in_slots)
            .select("shard", "slot", "source", "words")
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole input rows, for steps that need untruncated texts.

        A document appears once per slot containing its middle word, so it has the same sampling
        probability as any of its words and never exceeds the epoch limit. Documents with no words
        belong to no block and are excluded.
        """
        middle_block = F.floor(
            (F.col("start") + F.floor(F.col("size") / 2)) / self.block_words
        )
        doc_blocks = self.layout.where(F.col("size") > 0).withColumn(
            "block", middle_block
        )
        sampled = self._in_slots(doc_blocks)
        use_counts = sampled.groupBy("identity", "source").agg(
            F.count("*").alias("uses")
        )
        copy_number = F.explode(F.sequence(F.lit(1), "uses"))
        return (
            self._with_documents(use_counts)
            .select("document", copy_number)
            .select("document.*")
        )

    def _in_slots(self, blocks: DataFrame) -> DataFrame:
        """Join ``blocks`` to their slots with a sort-merge join.

        Both sides are generated from few rows, so Spark would underestimate their sizes.
        """
        return blocks.join(self.slots.hint("merge"), ["source_number", "block"])

    def _cut(self, layout: DataFrame) -> DataFrame:
        """Explode each document into one row per block it overlaps."""
        start = F.col("start")
        end = F.col("start") + F.col("size")
        block_ids = F.sequence(
            *(F.floor(offset / self.block_words) for offset in (start, end - 1))
        )
        span_start = F.greatest(start, F.col("block") * self.block_words)
        span_end = F.least(end, (F.col("block") + 1) * self.block_words)
        return (
            layout.where(F.col("size") > 0)
            .withColumn("block", F.explode(block_ids))
            .withColumns(
                {"first_word": span_start - start, "n_words": span_end - span_start}
            )
        )

    def _with_documents(self, df: DataFrame) -> DataFrame:
        """Join in the input row as ``document``, deduplicating inputs by id, text and source."""
        key = F.struct(
            identity().alias("identity"), F.col("source").cast("string").alias("source")
        )
        keyed_docs = self.docs.select(key.alias("key"), F.struct("*").alias("document"))
        if (
            not self.layout.groupBy("identity", "source")
            .count()
            .where("count > 1")
            .isEmpty()
        ):
            representative = F.min_by("document", F.to_json("document")).alias(
                "document"
            )
            keyed_docs = keyed_docs.groupBy("key").agg(representative)
        keyed_df = df.withColumn("key", F.struct("identity", "source"))
        return keyed_docs.join(keyed_df.hint("shuffle_hash"), "key").drop("key")


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 128,
    shard_blocks: int = 65_536,
    seed: int = 0,
) -> Mix:
    """Sample a mix of words from ``docs``, weighted by ``source``. Null counts as its own source.

    Each source's word count is within half a block of its target. Null and empty texts have no
    words, and duplicate rows are counted separately.

    Args:
        weights: A mapping of source to weight (0 if missing), or a function that builds one from
            the source names, passed in code point order with null last.
        budget: The size of the mix as a multiple of the corpus size.
        max_epochs: The maximum number of times a word may be sampled.
    """
    spark = docs.sparkSession
    size = F.size(words(text_or_empty())).cast("long").alias("size")
    source = F.col("source").cast("string")
    doc_sizes = with_row_id(docs.select(identity().alias("identity"), source, size))
    totals = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise CartlakeError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    names = sorted(totals, key=lambda name: (name is None, name))
    sizes = [totals[name] for name in names]
    weights = weights(names) if callable(weights) else weights
    targets = allocate_budget(
        sizes, [weights.get(name, 0) for name in names], budget, max_epochs
    )

    sources = {
        "name": pa.array(names, pa.string()),
        "source_number": pa.array(range(len(names)), pa.int64()),
        "source_size": pa.array(sizes, pa.int64()),
        "source_start": pa.array([*accumulate(sizes, initial=0)][:-1], pa.int64()),
        "target": pa.array(targets, pa.float64()),
    }
    same_source = F.col("source").eqNullSafe(F.col("name"))
    layout = doc_sizes.join(
        F.broadcast(spark.createDataFrame(pa.table(sources))), same_source
    )
    layout = with_prefix_sum(
        layout, ["source_number", "identity", "row"], F.col("size"), "start"
    )
    layout = layout.withColumn("start", F.col("start") - F.col("source_start"))

    quotas = [
        _count_blocks_for_target(target, size, block_words)
        for target, size in zip(targets, sizes)
    ]
    sampler = _SlotSampler(
        np.array(quotas, np.int64), sizes, block_words, shard_blocks, seed
    )
    return Mix(
        docs,
        stored(layout.drop("name", "source_start")),
        sampler.slots(spark),
        block_words,
    )


def allocate_budget(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: int
) -> list[float]:
    """Allocate ``budget * sum(sizes)`` by weight, redistributing any excess over the epoch cap."""
    if min([budget, *weights]) < 0:
        raise ValueError("weights and budget must not be negative")
    remaining_budget = Fraction(budget) * sum(sizes)
    shares = {i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0}
    remaining_weight = sum(shares.values())
    targets = [0.0] * len(sizes)
    for i in sorted(shares, key=lambda i: sizes[i] / shares[i]):
        target = min(
            remaining_budget * shares[i] / remaining_weight, max_epochs * sizes[i]
        )
        targets[i] = float(target)
        remaining_budget -= target
        remaining_weight -= shares[i]
    return targets


def permute(indexes: np.ndarray, size: int, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` defined by its key.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    The permutation is never materialized.
    """
    half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    low_mask = (np.uint64(1) << half_bits) - np.uint64(1)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & low_mask
        for round_index in range(_FEISTEL_ROUNDS):
            round_keys = splitmix64(keys[pending] + np.uint64(round_index))
            left, right = right, left ^ splitmix64(right + round_keys) & low_mask
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _count_blocks_for_target(target: float, size: int, block_words: int) -> int:
    """Return the block count closest to ``target`` words. Each epoch may end in a partial block."""
    if size == 0:
        return 0
    epochs, remainder = divmod(target, size)
    return int(epochs) * math.ceil(size / block_words) + round(remainder / block_words)


@dataclass(frozen=True)
class _SlotSampler:
    """Assigns blocks to the slots of every shard, given each source's total slot quota."""

    quotas: np.ndarray
    sizes: list[int]
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def n_shards(self) -> int:
        return math.ceil(self.quotas.sum() / self.shard_blocks)

    def slots(self, spark: SparkSession) -> DataFrame:
        def fill_shards(batches: Batches) -> Batches:
            return (
                self._fill(shard)
                for batch in batches
                for shard in batch["id"].to_pylist()
            )

        n_tasks = max(1, min(self.n_shards, shuffle_partitions(spark)))
        schema = "shard long, slot long, source_number long, epoch long, block long"
        return map_batches(
            spark.range(self.n_shards, numPartitions=n_tasks), fill_shards, schema
        )

    def _fill(self, shard: int) -> pa.RecordBatch:
        starts, counts = self._source_counts(shard)
        draws = [
            self._blocks(i, starts[i] + np.arange(counts[i]))
            for i in np.flatnonzero(counts)
        ]
        epochs, blocks = map(np.concatenate, zip(*draws))
        return pa.record_batch(
            {
                "shard": np.full(len(blocks), shard),
                "slot": np.random.default_rng([self.seed, 0, shard]).permutation(
                    len(blocks)
                ),
                "source_number": np.repeat(np.arange(len(counts)), counts),
                "epoch": epochs,
                "block": blocks,
            }
        )

    def _source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source slot counts for all preceding shards combined, and for this shard.

        Bisects the shard range down to ``shard``. At each step, the left half samples its slots
        from a multinomial over the range's counts, resampling any that exceed a source's supply.
        Shards therefore vary like random samples while summing exactly to the quotas.
        """
        starts = np.zeros_like(self.quotas)
        counts = self.quotas
        lo, hi = 0, self.n_shards
        while hi - lo > 1:
            mid = (lo + hi) // 2
            rng = np.random.default_rng([self.seed, 1, lo, hi])
            sampled = np.zeros_like(counts)
            while n_missing := (mid - lo) * self.shard_blocks - sampled.sum():
                unused = counts - sampled
                sampled += np.minimum(
                    rng.multinomial(n_missing, unused / unused.sum()), unused
                )
            if shard < mid:
                hi, counts = mid, sampled
            else:
                lo = mid
                starts = starts + sampled
                counts = counts - sampled
        return starts, counts

    def _blocks(
        self, source: int, slot_indexes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map a source's slot indexes to epochs and block numbers."""
        n_full_blocks, remainder = divmod(self.sizes[source], self.block_words)
        epochs, blocks = np.divmod(slot_indexes, n_full_blocks + (remainder > 0))
        source_key = np.random.SeedSequence([self.seed, 2, source]).generate_state(
            1, np.uint64
        )
        is_full = blocks < n_full_blocks
        keys = splitmix64(source_key + epochs[is_full].astype(np.uint64))
        blocks[is_full] = permute(blocks[is_full], n_full_blocks, keys)
        return epochs, blocks
