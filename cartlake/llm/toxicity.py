"""Toxicity scoring based on fuzzy lexicon matches and their context.

The lexicon is learned from the term counts of all labelled documents, so it reflects their
languages and labelling criteria; custom terms can be added. ``compute_abuse_signals`` matches the
terms, including misspellings, and down-weights quoted matches. A small logistic regression model
converts the signals to a probability. Scoring takes a single pass over the texts with no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartlake.errors import CartlakeError
from cartlake.llm.abuse_signals import SIGNALS, Lexicon, Tokens, compute_abuse_signals
from cartlake.llm.batches import (
    Batches,
    preaggregate_counts,
    chunks,
    make_importable,
    map_batches,
    splitmix64,
)
from cartlake.llm.corpus import select_clean_texts, text_or_empty
from cartlake.llm.frames import join_documents, stored

THRESHOLD = 0.5

# Prior intercept and weights for SIGNALS. A single unquoted match, exact or misspelled, flags a
# short text; a long text needs several.
PRIOR_WEIGHTS = (-3.5, 2.0, 5.0, -0.5, -0.5)

# Term priors: the expected number of abusive terms in a vocabulary, and the fraction of documents
# containing such a term that are toxic.
_EXPECTED_TERMS = 100
_ABUSIVE_TERM_PRECISION = 0.95
_MIN_STRENGTH = 0.1
_TERM_LENGTH_RANGE = (2, 40)
_HARMLESS_WORDS_PER_TERM = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its signal weights. ``ToxicityModel(lexicon)`` requires no labels."""

    lexicon: Lexicon
    weights: tuple[float, ...] = PRIOR_WEIGHTS


def train(
    docs: DataFrame,
    labels: DataFrame,
    own_terms: Iterable[str] = (),
    max_fitted_rows: int = 30_000,
    lexicon_size: int | None = None,
) -> ToxicityModel:
    """Train a toxicity model on the labelled documents.

    Null ids and null labels are ignored, and a document with conflicting labels counts as toxic.
    No terms are learned unless both toxic and clean documents are present.

    Args:
        labels: DataFrame with ``doc_id`` and ``toxic`` (0 or 1).
        own_terms: Custom terms to treat as abusive regardless of the labels.
        max_fitted_rows: Maximum number of documents used to fit the five weights, sampled by a
            hash of their ids. The lexicon is always learned from all labelled documents.
        lexicon_size: Optional memory guard for the broadcast model, which holds every learned term
            and every harmless neighbour. Allows at most this many terms and twenty times as many
            neighbours.

    Raises:
        CartlakeError: If the learned terms or neighbours exceed the ``lexicon_size`` limits.
    """
    valid_labels = labels.where(F.isnotnull("doc_id") & F.isnotnull("toxic"))
    any_toxic = F.bool_or(F.col("toxic").cast("boolean"))
    valid_labels = stored(valid_labels.groupBy("doc_id").agg(any_toxic.alias("toxic")))
    counts = _count_terms(_with_labels(docs, valid_labels))
    custom_strengths = {term.lower(): 1.0 for term in own_terms}
    lexicon, leave_one_out_lexicons = _learn_lexicons(
        counts, custom_strengths, lexicon_size
    )
    sample = stored(valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_fitted_rows))
    return ToxicityModel(
        lexicon, _fit_weights(_with_labels(docs, sample), leave_one_out_lexicons)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5, otherwise 0).

    A null or empty text gets the same low score as any text without matches.
    """
    scored = docs.select("doc_id", _score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below 0.5, keeping all columns."""
    return docs.where(_score(docs, model) < THRESHOLD)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    make_importable(docs.sparkSession)
    lexicon = docs.sparkSession.sparkContext.broadcast(model.lexicon)
    intercept, *weights = model.weights

    @F.arrow_udf("double")
    def predict_probability(text: pa.Array) -> pa.Array:
        parts = chunks([pa.record_batch({"text": text})])
        signals = np.concatenate(
            [compute_abuse_signals(part["text"], lexicon.value) for part in parts]
        )
        return pa.array(_sigmoid(intercept + (signals * weights).sum(axis=1)))

    return predict_probability(F.make_valid_utf8(text_or_empty()))


def _with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return join_documents(
        select_clean_texts(docs), labels, "doc_id", "inner", doc_id="doc_id"
    )


def _count_terms(labelled_docs: DataFrame) -> DataFrame:
    """Count the ``clean`` documents and ``toxic`` MinHash buckets that contain each ``term``.

    Near-duplicates usually share a bucket (``family``). Counting them individually would make
    every rare word in a heavily duplicated toxic document look abusive.
    """
    partial_counts = map_batches(
        labelled_docs.select("text", "toxic"),
        lambda batches: preaggregate_counts(_count_batch_terms(batches)),
        "term string, family long, n long",
    )
    return stored(
        partial_counts.where(F.length("term").between(*_TERM_LENGTH_RANGE))
        .groupBy("term")
        .agg(F.count_distinct("family").alias("toxic"), F.sum("n").alias("clean"))
    )


def _count_batch_terms(batches: Batches) -> Iterator[pa.Table]:
    """Yield each term's clean document count ``n``, plus a ``family`` row per toxic document."""
    for chunk in chunks(batches):
        tokens = Tokens(chunk["text"])
        n_clean = np.zeros(len(tokens.terms), np.int64)
        for codes, is_toxic in zip(
            np.split(tokens.codes, tokens.bounds[1:-1]), chunk["toxic"]
        ):
            if not is_toxic.as_py():
                n_clean[codes] += 1
            elif len(codes):
                unique_codes, order = np.unique(codes, return_inverse=True)
                terms = tokens.terms.take(unique_codes)
                minhashes = np.full(len(terms), _compute_minhash(terms, order))
                yield pa.table(
                    {"term": terms, "family": minhashes, "n": np.zeros_like(minhashes)}
                )
        nulls = pa.nulls(len(n_clean), pa.int64())
        yield pa.table({"term": tokens.terms, "family": nulls, "n": n_clean}).filter(
            n_clean > 0
        )


def _compute_minhash(terms: pa.Array, order: np.ndarray) -> np.int64:
    """Return the MinHash over word trigrams, which near-duplicates are likely to share."""
    term_bytes = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.array([xxh64_intdigest(term) for term in term_bytes], np.uint64)[order]
    trigrams = splitmix64(
        splitmix64(splitmix64(hashes) + np.roll(hashes, 1)) + np.roll(hashes, 2)
    )
    return trigrams.view(np.int64).min()


def _learn_lexicons(
    counts: DataFrame, own_terms: dict[str, float], size: int | None
) -> tuple[Lexicon, dict[bool, Lexicon]]:
    """Return the full lexicon and a leave-one-out lexicon per label for the training documents.

    A term's strength is the posterior probability that it is abusive rather than independent of
    the label.
    """
    n_terms, n_toxic, n_clean = counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not n_toxic or not n_clean:
        return Lexicon(own_terms), dict.fromkeys((True, False), Lexicon(own_terms))
    base_rate = min(n_toxic / (n_toxic + n_clean), 0.9 * _ABUSIVE_TERM_PRECISION)
    toxic_log_ratio = math.log(_ABUSIVE_TERM_PRECISION / base_rate)
    clean_log_ratio = math.log((1 - _ABUSIVE_TERM_PRECISION) / (1 - base_rate))
    prior = math.log(min(_EXPECTED_TERMS / n_terms, 0.005))
    log_odds = (
        prior + toxic_log_ratio * F.col("toxic") + clean_log_ratio * F.col("clean")
    )
    min_log_odds = math.log(_MIN_STRENGTH / (1 - _MIN_STRENGTH))

    def score_terms(held_out_toxic: int, held_out_clean: int) -> dict[str, float]:
        posterior = (
            log_odds
            - held_out_toxic * toxic_log_ratio
            - held_out_clean * clean_log_ratio
        )
        candidates = counts.where(
            (posterior >= min_log_odds) & (F.col("clean") >= held_out_clean)
        )
        rows = _collect_bounded(
            candidates.select("term", posterior), size, "abusive terms"
        )
        return {term: float(_sigmoid(logit)) for term, logit in rows} | own_terms

    strengths = score_terms(0, 0)
    loo_toxic = score_terms(1, 0)
    loo_clean = score_terms(0, 1)
    merged = Lexicon(strengths | loo_clean)
    harmless = _find_harmless_neighbours(
        counts, merged, size and size * _HARMLESS_WORDS_PER_TERM
    )
    return Lexicon(strengths, harmless), {
        True: Lexicon(loo_toxic, harmless),
        False: Lexicon(merged.strengths, harmless),
    }


def _find_harmless_neighbours(
    counts: DataFrame, lexicon: Lexicon, size: int | None
) -> frozenset[str]:
    """Return the words that fuzzy-match a term but occur mostly in clean documents (2 or more)."""

    def filter_matches(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.take(np.fromiter(lexicon.matches(batch["term"]), np.int64))

    clean_terms = counts.where(F.col("clean") > F.greatest("toxic", F.lit(1))).select(
        "term"
    )
    matches = stored(map_batches(clean_terms, filter_matches, "term string"))
    return frozenset(
        row.term for row in _collect_bounded(matches, size, "harmless neighbours")
    )


def _collect_bounded(df: DataFrame, limit: int | None, kind: str) -> list[Row]:
    if limit is not None and (n_rows := df.count()) > limit:
        raise CartlakeError(
            f"{n_rows} {kind} exceed the room for {limit}; raise lexicon_size"
        )
    return sorted(df.collect())


def _fit_weights(
    examples: DataFrame, lexicons: dict[bool, Lexicon]
) -> tuple[float, ...]:
    """Fit a logistic regression by Newton's method, regularised towards the prior weights."""
    broadcast_lexicons = examples.sparkSession.sparkContext.broadcast(lexicons)

    def extract_signals(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            for label, lexicon in broadcast_lexicons.value.items():
                part = chunk.filter(
                    chunk["toxic"].to_numpy(zero_copy_only=False) == label
                )
                signals = dict(
                    zip(SIGNALS, compute_abuse_signals(part["text"], lexicon).T)
                )
                yield pa.record_batch(
                    {"doc_id": part["doc_id"], "toxic": part["toxic"]} | signals
                )

    schema = ", ".join(
        ["doc_id long", "toxic boolean", *(f"{name} double" for name in SIGNALS)]
    )
    grouped = map_batches(examples, extract_signals, schema).groupBy("doc_id", "toxic")
    rows = (
        grouped.agg(*(F.max(name).alias(name) for name in SIGNALS))
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.column_stack(
        [np.ones(len(rows)), *(rows[name].to_numpy() for name in SIGNALS)]
    )
    labels = rows["toxic"].to_numpy().astype(float)

    prior = np.array(PRIOR_WEIGHTS)
    weights = prior.copy()
    for _ in range(100):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (labels - predicted) - (weights - prior)
        hessian = (features.T * (predicted * (1 - predicted))) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.tolist())


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
