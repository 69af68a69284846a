"""Unigram language model, used as a baseline for other models.

The vocabulary grows with the corpus, so it is kept as a DataFrame. Common words would be hot keys
in a join, but are few by definition, so they are broadcast and looked up within each task. Only
rare words go through a shuffle join to get their counts. All counts are exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.batches import (
    Batches,
    preaggregate_counts,
    limit_batch_bytes,
    chunks,
    map_batches,
    split_words,
    sum_segments,
)
from cartlake.llm.corpus import select_clean_texts
from cartlake.llm.frames import with_row_id, stored

SMOOTHING = 0.1

# A common word is short and makes up more than 1 / MAX_COMMON_WORDS of all tokens.
MAX_COMMON_WORDS = 1 << 21
_MAX_COMMON_BYTES = 24


@dataclass(frozen=True)
class WordCounts:
    """Training token counts. A text's tokens are its words (A-Z lower-cased) plus an end token.

    Attributes:
        counts: DataFrame with ``word`` and ``n``.
        n_ends: Number of end tokens, which equals the number of texts.
    """

    counts: DataFrame
    n_ends: int
    n_tokens: int
    n_distinct: int


def count_words(docs: DataFrame) -> WordCounts:
    """Count token occurrences across all texts."""
    partials = map_batches(
        select_clean_texts(docs).select("text"),
        _count_batch_words,
        "word string, n long",
    )
    with limit_batch_bytes(docs.sparkSession):
        counts = stored(partials.groupBy("word").agg(F.sum("n").alias("n")))
    n_words, n_distinct = counts.agg(F.sum("n"), F.count("*")).first()
    n_ends = docs.count()
    return WordCounts(
        counts, n_ends, (n_words or 0) + n_ends, n_distinct + min(n_ends, 1)
    )


def score_words(docs: DataFrame, model: WordCounts, *extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``extra_cols``, ``n_tokens``, ``n_known`` and ``log10_probability``.

    With additive smoothing, a token seen c times among N tokens (V distinct) has probability
    (c + 0.1) / (N + 0.1 (V + 1)). It is known if c > 0. A null or empty text counts as one token.
    """
    is_common = (F.col("n") > model.n_tokens // MAX_COMMON_WORDS) & (
        F.octet_length("word") <= _MAX_COMMON_BYTES
    )
    common = docs.sparkSession.sparkContext.broadcast(
        model.counts.where(is_common).toArrow()
    )
    texts = select_clean_texts(docs, *extra_cols)
    passthrough = texts.drop("text").schema
    schema = f"{passthrough.toDDL()}, n_words long, n_common long, gain double, rare array<string>"
    with limit_batch_bytes(docs.sparkSession):
        scores = with_row_id(
            map_batches(texts, lambda it: _score_common(it, common.value), schema)
        )
    rare_scores = (
        scores.select("row", F.explode("rare").alias("word"))
        .join(model.counts.where(~is_common).hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(1 + F.col("n") / SMOOTHING)).alias("rare_gain"),
        )
    )
    # Each token gets the out-of-vocabulary log probability; known tokens add log10(1 + c / 0.1).
    oov_log_prob = math.log10(
        SMOOTHING / (model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    )
    gain = (
        F.col("gain")
        + F.zeroifnull("rare_gain")
        + math.log10(1 + model.n_ends / SMOOTHING)
    )
    n_tokens = F.col("n_words") + 1
    return scores.join(rare_scores, "row", "left").select(
        *passthrough.names,
        n_tokens.alias("n_tokens"),
        (F.col("n_common") + F.zeroifnull("n_rare") + min(model.n_ends, 1)).alias(
            "n_known"
        ),
        (n_tokens * oov_log_prob + gain).alias("log10_probability"),
    )


def _count_batch_words(batches: Batches) -> Batches:
    def iter_chunk_counts() -> Iterator[pa.Table]:
        for chunk in chunks(batches, size=8 << 20):
            counts = pc.value_counts(split_words(pc.ascii_lower(chunk["text"])).values)
            yield pa.table(
                {"word": counts.field("values"), "n": counts.field("counts")}
            )

    return preaggregate_counts(iter_chunk_counts())


def _score_common(batches: Batches, common_counts: pa.Table) -> Batches:
    gains = np.append(np.log10(1 + common_counts["n"].to_numpy() / SMOOTHING), 0.0)
    for chunk in chunks(batches, size=4 << 20):
        words = split_words(pc.ascii_lower(chunk["text"]))
        offsets = words.offsets.to_numpy().astype(np.int64)
        word_ids = (
            pc.index_in(words.values, common_counts["word"]).fill_null(-1).to_numpy()
        )
        rare_indices = np.flatnonzero(word_ids < 0)
        rare_offsets = np.searchsorted(rare_indices, offsets).astype(np.int32)
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in chunk.column_names if name != "text"},
                "n_words": np.diff(offsets),
                "n_common": np.diff(offsets - rare_offsets),
                "gain": sum_segments(gains[word_ids], offsets),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, words.values.take(rare_indices)
                ),
            }
        )
