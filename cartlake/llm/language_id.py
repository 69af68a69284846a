"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the top character n-grams by descending frequency. A text is assigned the language
whose profile is nearest to its own by out-of-place distance: the sum of the absolute differences
between each n-gram's rank in the text and its rank in the language.

N-grams have one to three lowercase characters. Separators between words are collapsed to a single
space, and each n-gram is packed into one integer using 21 bits per code point.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.errors import CartlakeError
from cartlake.llm.batches import Batches, preaggregate_counts, chunks, map_batches
from cartlake.llm.corpus import select_clean_texts
from cartlake.llm.frames import stored

UNDETERMINED = "und"
MAX_PROFILE_ROWS = 2_000_000

_CODE_POINT_BITS = 21
_LETTERS_AT_ONCE = 1 << 20
_SPACE = ord(" ")


def learn_profiles(docs: DataFrame, size: int = 1000) -> DataFrame:
    """Return the top ``size`` n-grams per language as ``lang``, ``rank`` (0-based) and ``gram``.

    Every text with a non-null ``lang`` is counted in full. Counts are pre-aggregated per task, so a
    dominant language does not skew the shuffle. Ties are broken by the smaller n-gram.
    """
    labelled = select_clean_texts(
        docs.where(F.isnotnull("lang")), F.col("lang").cast("string")
    ).drop("doc_id")
    counts = map_batches(
        labelled, _count_batch_ngrams, "lang string, gram long, n long"
    )
    rank_window = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return stored(
        counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= size)
        .select("lang", (F.col("place") - 1).alias("rank"), "gram")
    )


def identify_languages(
    docs: DataFrame, profiles: DataFrame, top_k: int = 400
) -> DataFrame:
    """Predict each document's language from its ``top_k`` most frequent n-grams.

    Returns ``doc_id``, ``lang_pred`` and ``score``, where ``score`` is 1 minus the distance
    normalized by its maximum. Ties are broken by language name. Texts that are null or have no
    letters get ``und`` and a score of 0, as do all texts when ``profiles`` is empty.
    """
    if profiles.count() > MAX_PROFILE_ROWS:
        raise CartlakeError(
            "too many profiles to broadcast; is lang a column of languages?"
        )
    profiles_bc = docs.sparkSession.sparkContext.broadcast(
        _Profiles.of(profiles.toArrow())
    )

    def predict(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            results = [
                profiles_bc.value.nearest(text, top_k)
                for text in chunk["text"].to_pylist()
            ]
            langs, scores = map(list, zip(*results))
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "lang_pred": langs, "score": scores}
            )

    return map_batches(
        select_clean_texts(docs), predict, "doc_id long, lang_pred string, score double"
    )


@dataclass(frozen=True)
class _Profiles:
    """All profiles merged and sorted by n-gram, so one binary search covers every language."""

    names: list[str]
    grams: np.ndarray
    languages: np.ndarray
    ranks: np.ndarray
    longest: int

    @classmethod
    def of(cls, table: pa.Table) -> "_Profiles":
        table = table.sort_by("gram")
        names, lang_indexes = np.unique(table["lang"].to_numpy(), return_inverse=True)
        ranks = table["rank"].to_numpy()
        max_profile_size = int(ranks.max(initial=0)) + 1
        return cls(
            names.tolist(),
            table["gram"].to_numpy(),
            lang_indexes,
            ranks,
            max_profile_size,
        )

    def nearest(self, text: str, top_k: int) -> tuple[str, float]:
        if not self.names or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_text_ngrams(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[:top_k]]
        starts = np.searchsorted(self.grams, profile, "left")
        n_matches = np.searchsorted(self.grams, profile, "right") - starts
        doc_ranks = np.repeat(np.arange(len(profile)), n_matches)
        indexes = (
            np.arange(len(doc_ranks))
            + (starts + n_matches - np.cumsum(n_matches))[doc_ranks]
        )
        # An n-gram missing from a language's profile gets the maximum out-of-place distance.
        max_distance = max(self.longest, top_k)
        similarities = max_distance - np.abs(self.ranks[indexes] - doc_ranks)
        totals = np.bincount(self.languages[indexes], similarities, len(self.names))
        return self.names[totals.argmax()], float(
            totals.max() / (max_distance * len(profile))
        )


def _count_batch_ngrams(batches: Batches) -> Batches:
    def iter_partial_counts() -> Iterator[pa.Table]:
        for chunk in chunks(batches, size=1 << 19):
            for lang in pc.unique(chunk["lang"]):
                lang_texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
                ngrams, counts = _count_text_ngrams(" ".join(lang_texts.to_pylist()))
                yield pa.table(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )

    return preaggregate_counts(iter_partial_counts())


def _count_text_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams of the space-padded words in ``text``, and their counts.

    Long texts are counted in blocks, since n-grams use many times the memory of the text itself.
    """
    code_points = _build_letter_table()[
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    ]
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    code_points = code_points[keep_mask]
    ngrams, counts = np.unique(
        _extract_first_block_ngrams(code_points), return_counts=True
    )
    for start in range(_LETTERS_AT_ONCE, len(code_points), _LETTERS_AT_ONCE):
        block_ngrams, block_counts = np.unique(
            _extract_first_block_ngrams(code_points[start:]), return_counts=True
        )
        ngrams, inverse = np.unique(
            np.append(ngrams, block_ngrams), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, block_counts)).astype(np.int64)
    return ngrams, counts


def _extract_first_block_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Return the n-grams that start in the first block of ``code_points``."""
    block = slice(_LETTERS_AT_ONCE)
    unigrams = code_points[: _LETTERS_AT_ONCE + 2].astype(np.int64)
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
    is_letter = unigrams != _SPACE
    letters = unigrams[block][is_letter[block]]
    return np.concatenate([letters, bigrams[block], trigrams[is_letter[1:-1]]])


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that keeps letters and combining marks and maps the rest to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.int32)
    categories = map(unicodedata.category, map(chr, range(len(code_points))))
    return np.where(
        np.fromiter((cat[0] in "LM" for cat in categories), bool), code_points, _SPACE
    )
