"""Page engagement, page transitions and conversion probabilities."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import SESSIONS
from cartlake.functions.counts import fill_default
from cartlake.functions.times import is_within
from cartlake.operators.cleaning import filter_timestamped
from cartlake.operators.frames import group_count, literal_frame, union_all
from cartlake.operators.graphs import propagate
from cartlake.operators.quantiles import exact_quantiles
from cartlake.operators.sequences import Sequences
from cartlake.operators.skew import SaltedRows
from cartlake.operators.visits import VIEW_ORDER, VISIT_GAP
from cartlake.session import materialize
from cartlake.sources.extract import Extract


def compute_page_engagement(views: DataFrame) -> DataFrame:
    """Compute view counts, exact distinct users and time spent per page and device."""
    keys = ["page_viewed", "device"]
    totals = views.groupBy(*keys).agg(
        F.count("*").alias("view_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.sum("duration_seconds").alias("total_seconds"),
    )
    medians = exact_quantiles(
        views, keys, "duration_seconds", {"median_seconds": Fraction(1, 2)}
    )
    totals = totals.withColumn(
        "avg_seconds", F.col("total_seconds") / F.col("view_count")
    )
    return totals.join(medians, keys)


def count_page_transitions(views: DataFrame) -> DataFrame:
    """Count page-to-page transitions within visits. A null ``to_page`` marks an exit."""
    views = filter_timestamped(views).select(
        "user_id", *VIEW_ORDER, F.col("page_viewed").alias("from_page")
    )
    clickstream = Sequences.of(views, ["user_id"], VIEW_ORDER)
    clickstream = clickstream.with_next(
        next_page="from_page", next_time="timestamp"
    ).rows()
    to_page = F.when(is_within("timestamp", "next_time", VISIT_GAP), F.col("next_page"))
    clickstream = clickstream.withColumn("to_page", to_page)
    transitions = materialize(
        group_count(clickstream, "from_page", "to_page", name="transitions")
    )
    totals = transitions.groupBy("from_page").agg(F.sum("transitions").alias("total"))
    return (
        SaltedRows(transitions, ["from_page"], spread_by="to_page")
        .join(totals)
        .select(
            *transitions.columns, (F.col("transitions") / F.col("total")).alias("share")
        )
    )


def compute_reach_probability(
    views: DataFrame, goal: str = "order_confirmation", max_steps: int = 20
) -> DataFrame:
    """Compute each page's Markov chain probability of reaching ``goal`` within ``max_steps``."""
    spark = views.sparkSession
    transitions = count_page_transitions(views)
    # A page's probability depends on its successors, so propagate along reversed edges.
    reversed_edges = transitions.where(
        F.isnotnull("to_page") & (F.col("from_page") != goal)
    ).select(
        F.col("to_page").alias("node"),
        F.col("from_page").alias("target"),
        F.col("share").alias("weight"),
    )
    self_loop = literal_frame(
        spark, [(goal, goal, 1.0)], "node string, target string, weight double"
    )
    initial_values = literal_frame(spark, [(goal, 1.0)], "node string, value double")
    probabilities = propagate(
        union_all([reversed_edges, self_loop]), initial_values, max_steps
    )
    return (
        transitions.groupBy(F.col("from_page").alias("page"))
        .agg(F.sum("transitions").alias("view_count"))
        .join(probabilities.withColumnRenamed("node", "page"), "page", "left")
        .select(
            "page",
            "view_count",
            F.least(fill_default("value"), F.lit(1.0)).alias("conversion_chance"),
        )
    )


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's views, distinct users and time spent per page and device."""
    views = Extract(spark, data_dir).stored_clean(
        SESSIONS, without=["session_id", "timestamp"]
    )
    return compute_page_engagement(views)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page transition and exit counts for the extract."""
    views = Extract(spark, data_dir).stored_clean(
        SESSIONS, without=["duration_seconds", "device"]
    )
    return count_page_transitions(views)


def page_conversion_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's probability of reaching order confirmation within 20 transitions."""
    views = Extract(spark, data_dir).stored_clean(
        SESSIONS, without=["duration_seconds", "device"]
    )
    return compute_reach_probability(views)
