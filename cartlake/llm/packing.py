"""Parallel best-fit bin packing of documents into as few fixed-size token sequences as possible.

No two pieces longer than half a sequence fit together, so each starts its own sequence. The
remaining pieces are assigned in synchronous passes over all pending pieces and open gaps:

1. Pieces and gaps are range-partitioned and sorted together by descending size.
2. A sweep matches each piece to the smallest free gap that fits it. When pieces compete for a gap,
   the higher-ranked piece gets it and the next piece takes the next larger gap.
3. Gaps shrink by the assigned lengths. The longest pieces that fit no gap start new sequences.

The longest pending piece or the largest gap shrinks by a constant factor every few passes, so the
number of passes depends on the sequence length rather than the corpus size. Only the piece and gap
counts per size are collected to the driver.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.batches import Batches, chunks, map_batches, strings_from_buffers
from cartlake.llm.corpus import select_clean_texts
from cartlake.llm.frames import with_row_id, stored, with_prefix_sum
from cartlake.llm.tokenizing import ID_TYPE, Vocabulary
from cartlake.operators.frames import union_all

SEQUENCE_TOKENS = 1024


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).
    Only documents longer than ``capacity`` are split, and all their pieces but the first are full.
    A null or empty text yields one piece with the end token. Duplicate rows yield duplicate pieces.
    """

    def split_batches(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            ids, doc_offsets = vocabulary.encode(chunk["text"])
            n_pieces = -(-np.diff(doc_offsets) // capacity)
            row_indexes = np.repeat(np.arange(chunk.num_rows), n_pieces)
            n_remaining = (
                np.cumsum(n_pieces)[row_indexes] - 1 - np.arange(len(row_indexes))
            )
            offsets = np.concatenate(
                [[0], doc_offsets[row_indexes + 1] - capacity * n_remaining]
            )
            id_bytes = strings_from_buffers(
                ids.view(np.uint8), offsets * ID_TYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indexes),
                    "piece": (n_pieces[row_indexes] - 1 - n_remaining).astype(np.int32),
                    "start": offsets[:-1] - doc_offsets[row_indexes],
                    "length": np.diff(offsets),
                    "ids": id_bytes.cast(pa.binary()),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_clean_texts(docs), split_batches, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset``, packing contiguously from 0.

    Ties in length are broken by ``doc_id`` and ``piece``, so the result is independent of input
    partitioning. Other columns, such as the token ids, are materialized once and joined back after
    the packing passes.

    Raises:
        ValueError: If a ``length`` is null, below 1 or above ``capacity``.
    """
    rows = with_row_id(
        pieces.drop("sequence_id", "offset").select(F.struct("*").alias("content"))
    )
    sizes = rows.select("row", "content.doc_id", "content.piece", "content.length")
    ranked = with_prefix_sum(
        sizes, ["doc_id", "piece", "length", "row"], F.lit(1), "item"
    )
    items = stored(ranked.select("row", "item", F.col("length").cast("long")))

    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("length"), "item"
    )
    offset = F.sum("length").over(sequence_window) - F.col("length")
    assignments = _place(items, capacity).select(
        "row", "sequence_id", offset.alias("offset")
    )
    return rows.join(assignments, "row").select("content.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the ``offsets`` where attention must reset."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _place(items: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id``: the ``item`` of a piece that started that sequence."""
    length = F.col("length")
    placed = [
        items.where(2 * length > capacity).withColumn("sequence_id", F.col("item"))
    ]
    gaps = placed[0].select("sequence_id", (capacity - length).alias("gap"))
    pending = items.where(F.isnull("length") | (2 * length <= capacity))
    length_counts, gap_counts = _count_sizes(pending, gaps)
    if (
        any(size is None or size < 1 for size in length_counts)
        or min(gap_counts, default=0) < 0
    ):
        raise ValueError(f"every length must be from 1 to {capacity}")

    while length_counts:
        gaps = gaps.where(F.col("gap") >= min(length_counts))
        max_gap = max(gap_counts, default=0)
        if max(length_counts) > max_gap and "rank" in pending.columns:
            # Defer much shorter pieces, since they may fit the gaps in the new sequences.
            cutoff = max(max_gap, 2 * max(length_counts) // 3)
            newly_placed = stored(
                _open_sequences(pending.where(length > cutoff), capacity)
            )
            placed.append(newly_placed)
            free_space = (capacity - F.sum("length")).alias("gap")
            gaps = stored(
                gaps.unionByName(newly_placed.groupBy("sequence_id").agg(free_space))
            )
            n_placed = sum(n for size, n in length_counts.items() if size > cutoff)
            pending = pending.where(length <= cutoff).withColumn(
                "rank", F.col("rank") - n_placed
            )
        else:
            match_results = stored(
                _match_pieces_to_offers(
                    pending, _build_gap_offers(gaps, length_counts, gap_counts)
                )
            )
            placed.append(match_results.where(F.isnotnull("sequence_id")).drop("rank"))
            gap_deltas = gaps.unionByName(
                placed[-1].select("sequence_id", (-length).alias("gap"))
            )
            gaps = stored(
                gap_deltas.groupBy("sequence_id").agg(F.sum("gap").alias("gap"))
            )
            pending = match_results.where(F.isnull("sequence_id")).drop("sequence_id")
        length_counts, gap_counts = _count_sizes(pending, gaps)
    return union_all(placed)


def _count_sizes(pending: DataFrame, gaps: DataFrame) -> tuple[Counter, Counter]:
    """Count pending pieces by length and open gaps by size."""
    sizes = pending.select(F.lit(0), "length").union(gaps.select(F.lit(1), "gap"))
    counts = (Counter(), Counter())
    for is_gap, size, n in (
        sizes.toDF("is_gap", "size").groupBy("is_gap", "size").count().collect()
    ):
        counts[is_gap][size] = n
    return counts


def _build_gap_offers(
    gaps: DataFrame, length_counts: Counter, gap_counts: Counter
) -> DataFrame:
    """Split gaps into offers (``sequence_id``, ``size``) that each accept one piece.

    When pieces outnumber gaps, a gap that fits the longest piece several times is split into
    multiple offers. Filling it with short pieces then takes a few passes instead of one per piece.
    """
    max_length = max(length_counts)
    fit_counts = [
        (size // max_length, n) for size, n in gap_counts.items() if size >= max_length
    ]
    target_offers = min(
        length_counts.total(), sum(n_fit * n for n_fit, n in fit_counts)
    )
    max_parts = 1
    while sum(min(n_fit, max_parts) * n for n_fit, n in fit_counts) < target_offers:
        max_parts *= 2
    n_parts = F.least(F.floor(F.col("gap") / max_length), F.lit(max_parts))
    n_splits = F.greatest(n_parts - 1, F.lit(0)).cast("int")
    remainder = F.col("gap") - n_splits * max_length
    sizes = F.array_append(
        F.array_repeat(F.lit(max_length).cast("long"), n_splits), remainder
    )
    return gaps.select("sequence_id", F.explode(sizes).alias("size"))


def _match_pieces_to_offers(pending: DataFrame, offers: DataFrame) -> DataFrame:
    """Give each piece its best-fit offer's ``sequence_id``, or its ``rank`` among unmatched pieces.

    Simulates a stack over rows sorted by descending size: each offer is pushed, and each piece pops
    the smallest free offer. The stack is never materialized. Its height is a running sum, and a
    piece matches the last offer pushed at the same height. Each size crosses a height at most
    twice, so a height partition has at most two rows per size, however skewed the lengths are.
    """
    pops = pending.select(
        F.col("length").alias("size"),
        F.lit(-1).alias("step"),
        F.col("item").alias("id"),
        "row",
    )
    pushes = offers.select(
        "size", F.lit(1).alias("step"), F.col("sequence_id").alias("id")
    )
    order = [F.desc("size"), F.desc("step"), "id"]
    events = pops.unionByName(pushes, allowMissingColumns=True)
    events = with_prefix_sum(events, order, F.col("step"), "height_before")
    events = events.withColumn(
        "height", F.col("height_before") + F.greatest("step", F.lit(0))
    )
    matched_sequence_id = F.lag("id").over(Window.partitionBy("height").orderBy(*order))
    return (
        events.withColumn("sequence_id", matched_sequence_id)
        .where(F.col("step") < 0)
        .select(
            "row",
            F.col("id").alias("item"),
            F.col("size").alias("length"),
            "sequence_id",
            (-F.col("height")).alias("rank"),
        )
    )


def _open_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Group consecutively ranked pieces into new sequences of up to ``capacity // length`` each."""
    group_size = F.floor(capacity / F.col("length"))
    sequence_window = Window.partitionBy(
        group_size, F.floor(F.col("rank") / group_size)
    )
    return pieces.withColumn("sequence_id", F.min("item").over(sequence_window)).drop(
        "rank"
    )
