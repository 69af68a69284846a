"""Ingestion latency and volume monitoring."""

from collections.abc import Mapping
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.feeds import Feed
from cartlake.functions.times import (
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    parse_event_time,
    utc_date,
)
from cartlake.operators.frames import group_count, transform_per_feed
from cartlake.operators.quantiles import exact_quantiles
from cartlake.sources.extract import Extract

_DELAY_QUANTILES = {
    "p50_seconds": Fraction(1, 2),
    "p95_seconds": Fraction(95, 100),
    "max_seconds": Fraction(1),
}


def arrival_delays(
    bronze: Mapping[Feed, DataFrame], late_threshold: timedelta = HOUR
) -> DataFrame:
    """Compute exact quantiles of the event-to-ingestion delay per feed and ingestion date.

    Early rows were ingested before their event time, which suggests producer clock skew.
    """
    delays_df = transform_per_feed(
        lambda df, _: df.select(
            utc_date("ingestion_timestamp").alias("ingestion_date"),
            micros_between(parse_event_time("timestamp"), "ingestion_timestamp").alias(
                "delay"
            ),
        ),
        bronze,
    )
    count_conditions = {
        "row_count": F.lit(True),
        "undated_rows": F.isnull("delay"),
        "early_rows": F.col("delay") < 0,
        "late_rows": F.col("delay") > to_micros(late_threshold),
    }
    report_df = exact_quantiles(
        delays_df,
        ["feed", "ingestion_date"],
        "delay",
        _DELAY_QUANTILES,
        count_conditions,
    )
    return report_df.withColumns(
        {name: F.col(name) / to_micros(SECOND) for name in _DELAY_QUANTILES}
    )


def hourly_volume(
    bronze: Mapping[Feed, DataFrame], baseline_days: int = 7, alert_factor: int = 4
) -> DataFrame:
    """Count ingested rows per feed and hour, including empty hours, and flag volume anomalies.

    The baseline is the average for the same hour over the previous ``baseline_days`` days. An hour
    is a ``drop`` or a ``spike`` if it differs from the baseline by more than a factor of
    ``alert_factor``. After the initial count, group sizes are bounded by the number of hours.
    """
    hour = F.floor(F.unix_seconds("ingestion_timestamp") / HOUR.total_seconds()).alias(
        "hour"
    )
    active_hours_df = group_count(
        transform_per_feed(lambda df, _: df.select(hour), bronze), "feed", "hour"
    )

    next_active_hour = F.lead("hour").over(Window.partitionBy("feed").orderBy("hour"))
    all_hours_df = (
        active_hours_df.withColumn(
            "quiet_until", F.coalesce(next_active_hour - 1, "hour")
        )
        .withColumn("slot", F.explode(F.sequence("hour", "quiet_until")))
        .withColumn(
            "row_count", F.when(F.col("slot") == F.col("hour"), F.col("n")).otherwise(0)
        )
    )

    same_hour_window = Window.partitionBy("feed", F.pmod("slot", 24)).orderBy("slot")
    baseline_window = same_hour_window.rowsBetween(-baseline_days, -1)
    baseline = F.when(
        F.count("*").over(baseline_window) == baseline_days,
        F.avg("row_count").over(baseline_window),
    )
    alert = (
        F.when(F.col("row_count") * alert_factor < F.col("baseline"), "drop")
        .when(F.col("row_count") > F.col("baseline") * alert_factor, "spike")
        .otherwise("ok")
    )
    return all_hours_df.select(
        "feed",
        F.timestamp_micros(F.col("slot") * to_micros(HOUR)).alias("hour_start"),
        "row_count",
        baseline.alias("baseline"),
    ).withColumn("alert", alert)


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion latency statistics per feed and day."""
    return arrival_delays(Extract(spark, data_dir).raw_rows())


def feed_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ingested row counts per feed, with alerts for drops and spikes."""
    return hourly_volume(Extract(spark, data_dir).raw_rows())
