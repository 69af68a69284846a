"""User segmentation by ordering, spending and browsing behaviour."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import ORDERS, SESSIONS
from cartlake.functions.counts import fill_default
from cartlake.functions.money import is_finite
from cartlake.operators.marts import user_summary
from cartlake.session import materialize
from cartlake.sources.extract import Extract

_FEATURE_COLUMNS = (
    "total_orders",
    "total_spent",
    "total_sessions",
    "avg_session_duration",
)
# Statistics are rounded because their last digits depend on the order in which tasks finish.
_DECIMALS = 8
_USERS_PER_TASK = 250_000
_MIN_TASKS = 8


def segment_users(users: DataFrame, n_segments: int = 5, seed: int = 1) -> DataFrame:
    """Cluster the user summary with k-means on standardised, log-transformed features.

    Segments are numbered by ascending order count. Users with non-finite spend have no valid
    feature vector and are excluded.
    """
    users = materialize(
        users.where(is_finite("total_spent")).select("user_id", *_FEATURE_COLUMNS)
    )
    log_features = [F.log1p(fill_default(name)) for name in _FEATURE_COLUMNS]
    moments = [
        F.array(
            F.round(F.avg(value), _DECIMALS), F.round(F.stddev_pop(value), _DECIMALS)
        )
        for value in log_features
    ]
    n_users, *feature_stats = users.agg(F.count("*"), *moments).first()
    features = [
        (value - mean) / stddev
        for value, (mean, stddev) in zip(log_features, feature_stats, strict=True)
        if stddev
    ]

    segment = F.lit(0)
    if features:
        # k-means initialisation samples per partition, so partitioning and row order must depend
        # only on the data.
        n_partitions = max(_MIN_TASKS, math.ceil(n_users / _USERS_PER_TASK))
        train_df = users.repartition(n_partitions, "user_id").sortWithinPartitions(
            "user_id"
        )
        kmeans = KMeans(k=n_segments, seed=seed, maxIter=100, tol=1e-3)
        model = kmeans.fit(
            train_df.select(array_to_vector(F.array(*features)).alias("features"))
        )
        centres = sorted(
            centre.round(_DECIMALS).tolist() for centre in model.clusterCenters()
        )
        segment = _nearest_centroid(features, centres)
    return users.select(
        "user_id", "total_orders", "total_sessions", segment.alias("segment")
    )


def _nearest_centroid(features: list[Column], centres: list[list[float]]) -> Column:
    distances = F.array(
        *[
            sum((x - c) ** 2 for x, c in zip(features, centre, strict=True))
            for centre in centres
        ]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user in the extract to one of five segments."""
    extract = Extract(spark, data_dir)
    return segment_users(user_summary(extract.clean(ORDERS), extract.clean(SESSIONS)))
