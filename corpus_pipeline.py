"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return rows of the documents table. ``sf_dir`` is the directory containing
``documents.parquet`` and ``labels.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlake.llm import exact_dedup, packing, queries, simhash, toxicity
from cartlake.llm.corpus import read_documents, repartition_small_input
from cartlake.llm.frames import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels.

    Null and empty texts are kept.
    """
    return toxicity.drop_toxic(
        docs, queries.train_standard_toxicity_model(docs, sf_dir)
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null and empty texts are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per SimHash cluster, linked by Hamming distance <= 3."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source mix, keeping its id.

    Texts are not truncated, and those without words are never sampled.
    """
    return queries.build_standard_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a sequence. A document sampled twice is packed twice.

    Each chunk keeps its token ``ids``, which ``packing.assemble_sequences`` concatenates.
    """
    return packing.pack_pieces(queries.build_standard_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, repartition_small_input(docs), sf_dir))
    return docs
