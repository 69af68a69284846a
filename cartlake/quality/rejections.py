"""Audit and quarantine rows rejected during cleaning, so they can be explained and recovered."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.feeds import BRONZE_ARRIVAL_ORDER, LINEAGE_COLUMNS, Feed
from cartlake.functions.times import parse_event_time, utc_date
from cartlake.operators.cleaning import dedup_by_arrival, first_failed_rule, is_valid
from cartlake.operators.frames import join_summaries, transform_per_feed
from cartlake.operators.skew import salt_bucket_count, split_hot_keys
from cartlake.session import materialize, run_concurrently
from cartlake.sources.extract import Extract
from cartlake.sources.lake import Lake


def rejected_rows(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows rejected by cleaning, with all columns and the first matching ``reason``."""
    null_id_df = bronze.where(F.isnull(feed.key)).withColumn("is_copy", F.lit(False))
    flagged_df = _flag_duplicates(
        bronze.where(F.isnotnull(feed.key)), feed.key
    ).unionByName(null_id_df)
    reason = F.when(F.col("is_copy"), "duplicate").otherwise(first_failed_rule(feed))
    return (
        flagged_df.withColumn("reason", reason)
        .where(F.isnotnull("reason"))
        .drop("is_copy")
    )


def _flag_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Add an ``is_copy`` flag that is false only for the first row to arrive for each key.

    Duplicates are retained, so map-side aggregation cannot reduce them before the shuffle. To
    avoid skew, hot keys are salted and ranked within each salt bucket, and only the earliest row
    of each bucket enters the final ranking.
    """

    def add_duplicate_flag(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        arrival_window = Window.partitionBy(*partition_cols).orderBy(
            *BRONZE_ARRIVAL_ORDER
        )
        return input_df.withColumn("is_copy", F.row_number().over(arrival_window) > 1)

    regular_df, hot_df = split_hot_keys(df, [key])
    if hot_df is None:
        return add_duplicate_flag(regular_df, key)
    salt = F.pmod(
        F.hash(F.monotonically_increasing_id()), salt_bucket_count(df.sparkSession)
    )
    flagged_hot_df = materialize(
        add_duplicate_flag(hot_df.withColumn("heat", salt), key, "heat").drop("heat")
    )
    candidates_df = regular_df.unionByName(
        flagged_hot_df.where(~F.col("is_copy")).drop("is_copy")
    )
    return add_duplicate_flag(candidates_df, key).unionByName(
        flagged_hot_df.where("is_copy")
    )


def store_quarantine(bronze: Mapping[Feed, DataFrame], lake: Lake) -> DataFrame:
    """Overwrite ``quarantine/<feed>`` with the rejected rows and return their IDs and reasons."""

    def quarantine_feed(feed: Feed) -> DataFrame:
        return lake.store("quarantine", feed.name, rejected_rows(bronze[feed], feed))

    steps = {feed.name: partial(quarantine_feed, feed) for feed in bronze}
    quarantined = run_concurrently(lake.spark, "quarantine", steps)
    return transform_per_feed(
        lambda df, feed: df.select(
            F.col(feed.key).alias("record_id"), *LINEAGE_COLUMNS, "reason"
        ),
        {feed: quarantined[feed.name] for feed in bronze},
    )


def cleaning_by_day(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count null-ID, duplicate, invalid and silver rows per ingestion date."""
    ingestion_date = utc_date("ingestion_timestamp").alias("ingestion_date")
    bronze_counts_df = bronze.groupBy(ingestion_date).agg(
        F.count("*").alias("bronze_rows"), F.count(feed.key).alias("rows_with_id")
    )
    has_null_event_time = parse_event_time("timestamp").isNull()
    deduped_counts_df = (
        dedup_by_arrival(bronze, feed)
        .groupBy(ingestion_date)
        .agg(
            F.count("*").alias("ids"),
            F.count_if(is_valid(feed)).alias("silver_rows"),
            F.count_if(is_valid(feed) & has_null_event_time).alias("null_time_rows"),
        )
    )
    return (
        join_summaries(bronze_counts_df, deduped_counts_df, "ingestion_date")
        .fillna(0)
        .select(
            "ingestion_date",
            "bronze_rows",
            (F.col("bronze_rows") - F.col("rows_with_id")).alias("null_id_rows"),
            (F.col("rows_with_id") - F.col("ids")).alias("duplicate_rows"),
            (F.col("ids") - F.col("silver_rows")).alias("invalid_rows"),
            "silver_rows",
            "null_time_rows",
        )
    )


def disagreeing_ids(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Find IDs with conflicting payloads.

    Reports which columns differ and whether cleaning drops the ID despite a valid duplicate.
    """
    regular_df, hot_df = split_hot_keys(bronze.where(F.isnotnull(feed.key)), [feed.key])
    # Repartition regular keys so their duplicates are compared in a single shuffle. Hot keys rely
    # on Spark's partial aggregation instead, at the cost of a second shuffle.
    conflicts_df = _compare_duplicates(regular_df.repartition(feed.key), feed)
    return (
        conflicts_df
        if hot_df is None
        else conflicts_df.unionByName(_compare_duplicates(hot_df, feed))
    )


def _compare_duplicates(df: DataFrame, feed: Feed) -> DataFrame:
    versions_df = df.groupBy(*feed.columns).agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*BRONZE_ARRIVAL_ORDER)).alias("arrival"),
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    differing_columns = [
        F.when(has_conflict(name), name) for name in feed.columns if name != feed.key
    ]
    first_is_valid = F.min_by(is_valid(feed), "arrival")
    return (
        versions_df.groupBy(F.col(feed.key).alias("record_id"))
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.concat_ws(",", *differing_columns).alias("differing_columns"),
            (F.bool_or(is_valid(feed)) & ~first_is_valid).alias("valid_copy_lost"),
        )
        .where(F.col("versions") > 1)
    )


def valid_copies_of_lost_ids(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Find IDs that were dropped for an invalid first row but have a valid duplicate.

    Returns the rejection ``reason`` and the lineage of the earliest valid duplicate.
    """
    arrival_order = F.struct(*BRONZE_ARRIVAL_ORDER)
    id_summary_df = (
        bronze.where(F.isnotnull(feed.key))
        .groupBy(F.col(feed.key).alias("record_id"))
        .agg(
            F.min_by(first_failed_rule(feed), arrival_order).alias("reason"),
            F.min(F.when(is_valid(feed), arrival_order)).alias("repair"),
        )
    )
    recoverable_df = id_summary_df.where(F.isnotnull("reason") & F.isnotnull("repair"))
    return recoverable_df.select(
        "record_id", "reason", *[f"repair.{name}" for name in LINEAGE_COLUMNS]
    )


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw row rejected by cleaning and return its ID, lineage and reason."""
    return store_quarantine(Extract(spark, data_dir).raw_rows(), Lake.scratch(spark))


def daily_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and silver row counts per feed and ingestion date."""
    return transform_per_feed(cleaning_by_day, Extract(spark, data_dir).raw_rows())


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs with conflicting duplicates in each feed."""
    return transform_per_feed(disagreeing_ids, Extract(spark, data_dir).raw_rows())


def recoverable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw rows in each feed from which a dropped ID could be recovered."""
    return transform_per_feed(
        valid_copies_of_lost_ids, Extract(spark, data_dir).raw_rows()
    )
