"""Reconcile Kafka offsets with bronze to detect gaps, duplicates and consumer lag."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import Feed
from cartlake.functions.counts import fill_default
from cartlake.operators.frames import join_summaries, transform_per_feed
from cartlake.operators.sequences import Sequences
from cartlake.operators.skew import broadcast_if_small
from cartlake.session import materialize
from cartlake.sources.extract import Extract

_PARTITION_KEYS = ("feed", "kafka_partition")


def offset_gaps(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """Summarize the ingested offset range, duplicates and gaps per feed and Kafka partition.

    Offsets are packed into a bitmap of 64-bit words before the shuffle. Gaps within a word are
    runs of zero bits, so ordering is only needed to find the gaps between words.
    """
    offsets_df = transform_per_feed(
        lambda df, _: df.select("kafka_partition", "kafka_offset"), bronze
    )
    bit_mask = F.expr("shiftleft(1L, int(pmod(kafka_offset, 64)))")
    bitmap_words = offsets_df.groupBy(
        *_PARTITION_KEYS, F.shiftright("kafka_offset", 6).alias("word")
    ).agg(
        F.bit_or(bit_mask).alias("bits"),
        F.min("kafka_offset").alias("first"),
        F.max("kafka_offset").alias("last"),
        F.count("*").alias("rows"),
    )
    bitmap_words = Sequences.of(
        materialize(bitmap_words), _PARTITION_KEYS, ["word"]
    ).with_previous(previous="last")

    gaps_within_word = F.transform(
        F.split(F.btrim(F.bin("bits"), F.lit("0")), "1+"), lambda s: F.length(s)
    )
    gap_before_word = F.array(F.col("first") - F.col("previous") - 1)
    gaps = F.filter(
        F.concat(gap_before_word, gaps_within_word), lambda length: length > 0
    )
    distinct_offsets = F.sum(F.bit_count("bits"))
    return (
        bitmap_words.rows()
        .withColumn("gaps", gaps)
        .groupBy(*_PARTITION_KEYS)
        .agg(
            F.min("first").alias("min_offset"),
            F.max("last").alias("max_offset"),
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - distinct_offsets).alias("repeated_rows"),
            F.sum(F.size("gaps")).alias("gap_count"),
            (F.max("last") - F.min("first") - distinct_offsets + 1).alias(
                "missing_offsets"
            ),
            fill_default(F.max(F.array_max("gaps"))).alias("longest_gap"),
        )
    )


def unread_messages(
    bronze: Mapping[Feed, DataFrame], messages: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Compute consumer lag per feed and Kafka partition.

    Counts the messages pending after the last ingested offset and the offsets that expired unread.
    """
    ingested_df = transform_per_feed(
        lambda df, _: df.groupBy("kafka_partition").agg(
            F.max("kafka_offset").alias("landed_offset")
        ),
        bronze,
    )
    ingested_df = materialize(ingested_df)
    messages_df = transform_per_feed(
        lambda df, _: df.withColumnRenamed("msg_partition", "kafka_partition"), messages
    )
    is_pending = F.isnull("landed_offset") | (
        F.col("msg_offset") > F.col("landed_offset")
    )
    pending_df = (
        messages_df.join(broadcast_if_small(ingested_df), list(_PARTITION_KEYS), "left")
        .groupBy(*_PARTITION_KEYS)
        .agg(
            F.max("msg_offset").alias("end_offset"),
            F.count_if(is_pending).alias("pending_messages"),
            F.min(F.when(is_pending, F.col("msg_timestamp"))).alias("oldest_pending"),
            F.min(F.when(is_pending, F.col("msg_offset"))).alias("first_pending"),
        )
    )
    return join_summaries(ingested_df, pending_df, *_PARTITION_KEYS).select(
        *_PARTITION_KEYS,
        "landed_offset",
        "end_offset",
        fill_default("pending_messages").alias("pending_messages"),
        "oldest_pending",
        (F.col("first_pending") - F.col("landed_offset") - 1).alias("expired_offsets"),
    )


def offset_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate offsets for each Kafka partition in the bronze tables."""
    return offset_gaps(Extract(spark, data_dir).raw_rows())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each bronze table lags behind its topic."""
    extract = Extract(spark, data_dir)
    return unread_messages(extract.raw_rows(), extract.messages())
