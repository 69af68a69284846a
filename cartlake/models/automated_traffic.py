"""Bot detection, used to exclude crawlers from user and funnel metrics."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import ORDERS, SESSIONS
from cartlake.functions.times import SECOND, epoch_day, to_micros, micros_between
from cartlake.operators.cleaning import filter_timestamped
from cartlake.operators.frames import group_count, join_summaries
from cartlake.operators.quantiles import column_quantiles
from cartlake.operators.visits import activity_spans, assign_visits
from cartlake.session import materialize
from cartlake.sources.extract import Extract

_PURCHASE_PAGES = ("cart", "checkout", "order_confirmation")
_QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))
# Minimum views for an account to be in the baseline. At this count, its score gets half weight.
_EVIDENCE_VIEWS = 10
# A signal starts at one interquartile range (IQR) above the median and saturates at this many.
_SATURATION_IQRS = 3
_MIN_IQR = 0.25


def compute_automation_scores(
    views: DataFrame, orders: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Score each account from 0 (human-like) to 1 (bot-like).

    There are no labels, so each signal is scaled by its median and interquartile range across
    accounts, which are robust to outliers such as crawlers. The score is the mean signal strength,
    down-weighted for accounts with few views. Volume alone is not a signal: a shared guest login
    has high traffic but human browsing patterns. ``main_signal`` names the strongest signal.
    """
    accounts = materialize(_build_behaviour_features(views, orders))
    signals = {
        "brief_views": -F.log("typical_seconds"),
        "rapid_clicks": -F.log1p("seconds_between_views"),
        "long_visits": F.log("views_per_visit"),
        "long_days": F.log("hours_per_day"),
        "never_buys": F.log((F.col("view_count") + 1) / (F.col("buying_steps") + 1)),
    }
    baseline_accounts = accounts.where(F.col("view_count") >= _EVIDENCE_VIEWS)
    quartiles = column_quantiles(baseline_accounts, signals, _QUARTILES)

    def score_signal(name: str) -> Column:
        q1, median, q3 = quartiles[name]
        if median is None:
            return F.lit(0.0)
        n_iqrs = (signals[name] - median) / max(q3 - q1, _MIN_IQR)
        return F.least(
            F.greatest((n_iqrs - 1) / (_SATURATION_IQRS - 1), F.lit(0.0)), F.lit(1.0)
        )

    confidence = F.col("view_count") / (F.col("view_count") + _EVIDENCE_VIEWS)
    score = F.round(confidence * sum(map(score_signal, signals)) / len(signals), 4)
    strongest_signal = F.array_max(
        F.array(
            *[
                F.struct(score_signal(name), F.lit(name).alias("name"))
                for name in signals
            ]
        )
    )
    return accounts.select(
        *accounts.drop("buying_steps").columns,
        score.alias("score"),
        (score >= threshold).alias("is_automated"),
        F.when(score > 0, strongest_signal["name"]).alias("main_signal"),
    )


def _build_behaviour_features(views: DataFrame, orders: DataFrame) -> DataFrame:
    """Build features per account in either feed. Time-based ones are null without timestamps."""
    view_stats = views.groupBy("user_id").agg(
        F.count("*").alias("view_count"),
        F.count_if(F.col("page_viewed").isin(*_PURCHASE_PAGES)).alias("buying_views"),
        F.round(F.exp(F.avg(F.log("duration_seconds"))), 3).alias("typical_seconds"),
    )
    spans = assign_visits(
        activity_spans(filter_timestamped(views), F.count("*").alias("views"))
    )
    active_seconds = F.sum(micros_between("start", "end")) / to_micros(SECOND)
    visit_count = F.count_if(F.col("start") == F.col("visit_start"))
    timing = spans.groupBy("user_id").agg(
        F.try_divide(active_seconds, F.sum(F.col("views") - 1)).alias(
            "seconds_between_views"
        ),
        (F.sum("views") / visit_count).alias("views_per_visit"),
        (F.count("*") / 2 / F.count_distinct(epoch_day("start"))).alias(
            "hours_per_day"
        ),
    )
    order_stats = group_count(orders, "user_id", name="order_count")
    accounts = join_summaries(
        order_stats, join_summaries(view_stats, timing, "user_id"), "user_id"
    )
    accounts = accounts.fillna(0, ["view_count", "buying_views", "order_count"])
    buying_steps = F.col("buying_views") + F.col("order_count")
    return accounts.withColumn("buying_steps", buying_steps).drop("buying_views")


def automated_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the automation score of every account in the extract."""
    extract = Extract(spark, data_dir)
    views = extract.stored_clean(SESSIONS, without=["session_id", "device"])
    return compute_automation_scores(views, extract.clean(ORDERS))
