"""Shared corpus helpers for reading, text cleaning, tokenisation and the held-out split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIN_PARTITION_BYTES = 1 << 20
_AUTO_SPLIT_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_small_input(
        spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 labels ``quality`` and ``toxic`` for a subset of documents."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition a small single-file input that would otherwise be processed on one core."""
    if len(docs.inputFiles()) != 1:
        return docs
    n_bytes = int(docs._jdf.queryExecution().analyzed().stats().sizeInBytes())
    n_tasks = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        n_bytes // _MIN_PARTITION_BYTES,
    )
    return (
        docs.repartition(n_tasks)
        if n_tasks > 1 and n_bytes < _AUTO_SPLIT_BYTES
        else docs
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_clean_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` as non-null valid UTF-8, and ``extra_cols``."""
    text = F.make_valid_utf8(text_or_empty())
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def identity() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``.

    The key sorts by ``doc_id``, nulls last. Rows with the same id and text have the same key.
    """
    return F.struct(
        F.isnull("doc_id").alias("anonymous"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.make_valid_utf8(text_or_empty())).alias("text_hash"),
    )


def is_held_out(folds: int) -> Column:
    """Return whether ``doc_id`` is null or its string form's CRC-32 is divisible by ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True))
