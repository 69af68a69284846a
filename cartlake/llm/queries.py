"""Queries that run each corpus operator with production parameters on a folder of Parquet tables.

The folder contains ``documents.parquet`` and, for toxicity, ``labels.parquet``. Models are trained
on all but a held-out fold and then score every document, so results also support model evaluation.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import (
    context_mixing,
    exact_dedup,
    language_id,
    mixing,
    packing,
    quality_rules,
    secret_scan,
    simhash,
    token_records,
    toxicity,
    unigram,
)
from cartlake.llm.corpus import identity, is_held_out, read_documents, read_labels
from cartlake.llm.tokenizing import ID_TYPE, Vocabulary
from cartlake.session import scratch_path

CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text measures, whether it fails a base rule and whether it is kept."""
    docs = read_documents(spark, data_dir)
    measures_df = quality_rules.with_measures(docs)
    measures = {
        name: F.col(name) for name in measures_df.drop("doc_id", "text").columns
    }
    sample = quality_rules.with_measures(quality_rules.draw_sample(docs))
    steps = quality_rules.order_rules(sample, quality_rules.standard_rules(measures))
    is_too_short, is_repetitive = (
        rule.rejects for rule in quality_rules.base_rules(measures)
    )
    return quality_rules.apply_rules(measures_df, steps).select(
        "doc_id", *measures, (is_too_short | is_repetitive).alias("base_failed"), "kept"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 80% of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(CLASSIFIER_FOLDS)
    profiles = language_id.learn_profiles(docs.where(~held_out))
    predictions = language_id.identify_languages(docs, profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under context-mixing (``score``) and unigram models."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    train_docs = docs.where(~held_out)
    join_key = identity().alias("identity")
    word_counts = unigram.count_words(train_docs)
    baseline_scores = unigram.score_words(docs, word_counts, join_key)
    context_mixing_scores = (
        context_mixing.score_texts(docs, context_mixing.train(train_docs), join_key)
        .select("identity", F.col("log10_probability").alias("score"), "bits_per_byte")
        .dropDuplicates(["identity"])
    )
    return baseline_scores.join(context_mixing_scores, "identity").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(word_counts.n_tokens).cast("long").alias("train_tokens"),
        F.col("log10_probability").alias("base_score"),
        "score",
        "bits_per_byte",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, using ``source`` as owner and ``doc_id`` as repository."""
    docs = read_documents(spark, data_dir)
    scanned = secret_scan.scan_secrets(docs, owner="source", repository="doc_id")

    def filter_findings(field: str, value: str | bool) -> Column:
        return F.filter("findings", lambda finding: finding[field] == value)

    def format_span(finding: Column) -> Column:
        return F.concat_ws(":", finding["kind"], finding["start"], finding["end"])

    def format_spans(findings: Column) -> Column:
        return F.array_join(F.transform(findings, format_span), ",")

    base_kinds = [kind.name for kind in secret_scan.SECRET_KINDS if kind.base]
    by_kind = {name: filter_findings("kind", name) for name in base_kinds}
    by_verdict = {
        name: filter_findings("verdict", name)
        for name in (secret_scan.LIVE, secret_scan.EXAMPLE)
    }
    return scanned.select(
        "doc_id",
        *(
            F.size(findings).cast("long").alias(f"n_{name}")
            for name, findings in by_kind.items()
        ),
        F.sha2(format_spans(filter_findings("base", True)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        *(
            F.size(findings).cast("long").alias(f"n_{name}")
            for name, findings in by_verdict.items()
        ),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the representative kept from its group of exact duplicates."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))


def build_standard_mix(docs: DataFrame) -> mixing.Mix:
    """Mix 150% of the corpus in at most two epochs, cycling source weights 5, 2, 1 in name order."""
    return mixing.mix_sources(
        docs,
        lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))),
        MIX_BUDGET,
        MIX_EPOCHS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return build_standard_mix(read_documents(spark, data_dir)).usage()


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records to a scratch folder, then read back and checksum them."""
    folder = scratch_path(spark, "token_records")
    vocabulary = Vocabulary.load(spark, "word_bpe_49k.json", end_id=1)
    token_records.write_records(read_documents(spark, data_dir), vocabulary, folder)
    return token_records.read_records(spark, folder).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def train_standard_toxicity_model(
    docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` using 80% of the labels in ``data_dir``."""
    labels = read_labels(docs.sparkSession, data_dir)
    return toxicity.train(docs, labels.where(~is_held_out(CLASSIFIER_FOLDS)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    docs = read_documents(spark, data_dir)
    scored = toxicity.score_toxicity(
        docs, train_standard_toxicity_model(docs, data_dir)
    )
    held_out = is_held_out(CLASSIFIER_FOLDS).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def build_standard_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces of at most 1,024 tokens, with token ids and their checksum."""
    vocabulary = Vocabulary.load(docs.sparkSession, "byte_bpe_50k.json", end_id=2)
    return packing.split_into_pieces(docs, vocabulary).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def build_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack pieces into 1,024-token sequences, returning positions and checksums without token ids."""
    return packing.pack_pieces(
        build_standard_pieces(read_documents(spark, data_dir)).drop("ids")
    )
