"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.corpus import identity
from cartlake.operators.skew import SaltedRows
from cartlake.session import scratch_path

MAX_BROADCAST_ROWS = 250_000
MAX_SIEVE_WORDS = 1 << 20

# Bloom filter false positive rate: about 0.5% at 4 ids per 64-bit word, over 50% at 32.
_IDS_PER_WORD = 4
_SATURATING_IDS_PER_WORD = 32
_BITS_PER_ID = 4


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared checkpoint directory.

    Like a checkpoint, the result survives executor loss. It is also compressed, supports column
    pruning, and can be counted from file footers.
    """
    path = scratch_path(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_id(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a unique ``row`` id for joining results back to the input."""
    return stored(df.withColumn("row", F.monotonically_increasing_id()))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count is small enough."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_documents(
    df: DataFrame, table: DataFrame, key: str, how: str, doc_id: str = "identity.doc_id"
) -> DataFrame:
    """Inner, semi or anti join wide rows to a narrow, materialized ``table`` with minimal shuffle.

    A small table is broadcast. For a larger one, a Bloom filter of its ids (at most
    :data:`MAX_SIEVE_WORDS` longs) is broadcast instead, and only rows that pass it are shuffled
    for the exact join. Falls back to a plain join if the table would saturate the filter.

    Args:
        doc_id: A long column or field, present on both sides, that is ``key`` or part of it.
    """
    n_ids = table.count()
    if n_ids <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(table), key, how)
    # Spark underestimates the size of the filtered texts and might otherwise broadcast them.
    hinted_table = table.hint("shuffle_hash")
    if n_ids > MAX_SIEVE_WORDS * _SATURATING_IDS_PER_WORD:
        return df.join(hinted_table, key, how)
    word, mask = _bloom_filter_position(
        doc_id, min(n_ids // _IDS_PER_WORD + 1, MAX_SIEVE_WORDS)
    )
    bloom_filter = stored(
        table.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    in_filter = (word == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    joined = df.join(F.broadcast(bloom_filter), in_filter, "left_semi").join(
        hinted_table, key, how
    )
    if how == "left_anti":
        return joined.unionByName(df.join(F.broadcast(bloom_filter), in_filter, how))
    return joined


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``df`` to a materialized lookup ``table`` with one narrow row per key.

    A small table is broadcast. Otherwise hot keys are salted by ``spread_by``.
    """
    if table.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(table), list(keys), how)
    return SaltedRows(df, keys, spread_by).join(table, how)


def with_prefix_sum(
    df: DataFrame, order: Sequence[Column | str], value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the exclusive prefix sum of ``value``, ordered by ``order``.

    Rows are range-partitioned, and each task offsets its running sum by the total of the preceding
    partitions. Only one total per partition is collected to the driver. ``df`` is read twice.
    """
    ranged = stored(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    totals = sorted(ranged.groupBy("_range").agg(F.sum(value)).collect())
    offsets = {
        "_range": pa.array([partition_id for partition_id, _ in totals], pa.int32()),
        "_carry": pa.array(
            [*accumulate((n for _, n in totals), initial=0)][:-1], pa.int64()
        ),
    }
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged.join(
            F.broadcast(df.sparkSession.createDataFrame(pa.table(offsets))), "_range"
        )
        .withColumn(name, F.col("_carry") + F.sum(value).over(window) - value)
        .drop("_range", "_carry")
    )


def keep_representatives(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row per group, keeping all columns.

    Only the identities of non-leaders and duplicated leaders are joined to the documents.

    Args:
        members: For each row of ``docs``, its ``identity`` and that of its group's ``leader``.
    """
    duplicates = stored(
        members.groupBy(
            "identity", (F.col("identity") == F.col("leader")).alias("leads")
        )
        .count()
        .where(~F.col("leads") | (F.col("count") > 1))
    )
    keyed_docs = docs.select(
        identity().alias("identity"), F.struct("*").alias("document")
    )
    deduped = join_documents(
        keyed_docs, duplicates.select("identity"), "identity", "left_anti"
    )
    duplicate_leaders = duplicates.where("leads").select("identity")
    if not duplicate_leaders.isEmpty():
        leader_copies = join_documents(
            keyed_docs, duplicate_leaders, "identity", "left_semi"
        )
        representative = F.min_by("document", F.to_json("document")).alias("document")
        deduped = deduped.unionByName(
            leader_copies.groupBy("identity").agg(representative)
        )
    return deduped.select("document.*")


def _bloom_filter_position(doc_id: str, n_words: int) -> tuple[Column, Column]:
    """Return an id's word index and bit mask in a blocked Bloom filter."""
    hashed = F.xxhash64(F.col(doc_id).cast("long"))
    one = F.lit(1).cast("long")
    shifts = (
        F.shiftright(hashed, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_ID)
    )
    bits = (F.call_function("shiftleft", one, shift) for shift in shifts)
    word = F.shiftrightunsigned(hashed, 6 * _BITS_PER_ID) % n_words
    return word, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
