"""Per-user product recommendations based on co-purchases."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import ORDERS
from cartlake.functions.counts import fill_default
from cartlake.models import TRAINING_END
from cartlake.operators.baskets import distinct_purchases
from cartlake.operators.cleaning import filter_before_date
from cartlake.operators.frames import group_count, top_per_key, union_all
from cartlake.operators.graphs import detect_communities
from cartlake.operators.sequences import Sequences
from cartlake.operators.skew import SaltedRows
from cartlake.session import materialize
from cartlake.sources.extract import Extract

_PRODUCTS_PER_TIER = 16

# Every product also belongs to this catalogue-wide group. Other group names start with a colon.
_CATALOGUE_GROUP = ""

# Pseudocount added to each group's purchases so that tiny groups do not get inflated scores.
_PRIOR_PURCHASES = 10


def recommend(orders: DataFrame, cutoff: date, places: int = 10) -> DataFrame:
    """Return the top ``places`` unpurchased products for each user who ordered before ``cutoff``.

    Products are grouped by community detection on the purchase graph. A product's score is its
    share of all purchases, plus its share of its group's purchases times the user's affinity for
    that group. Within a group, every user's scores therefore follow popularity order. Joining users
    to only the top products of their groups and of the catalogue still gives exact results, and
    the cost is linear in the number of purchases.
    """
    purchases = distinct_purchases(filter_before_date(orders, cutoff))
    communities = detect_communities(purchases, "product_id", "user_id")
    assignments = communities.withColumns(
        {
            "group": F.concat(F.lit(":"), "label"),
            "typical": F.col("support") / F.col("degree"),
        }
    )
    members = union_all(
        [assignments, communities.withColumn("group", F.lit(_CATALOGUE_GROUP))]
    )
    members = members.select("product_id", "group", "degree", "typical")

    def rank_to_tier(rank_col: str) -> Column:
        return F.floor((F.col(rank_col) - 1) / _PRODUCTS_PER_TIER)

    affinities = _compute_group_affinities(purchases, members).withColumn(
        "needed", F.col("owned") + places
    )
    tiers = F.explode(F.sequence(F.lit(0), rank_to_tier("needed")))
    candidate_tiers = materialize(affinities.withColumn("tier", tiers))
    score = F.col("degree") / max(purchases.count(), 1) + F.col("leaning") * F.col(
        "share"
    )
    scores = (
        SaltedRows(candidate_tiers, ["group", "tier"], spread_by="user_id")
        .join(_rank_products_by_group(members).withColumn("tier", rank_to_tier("rank")))
        .where(F.col("rank") <= F.col("needed"))
        .groupBy("user_id", "product_id")
        .agg(F.max(score).alias("score"))
        .join(purchases, ["user_id", "product_id"], "left_anti")
    )
    recommendations = top_per_key(
        scores, ["user_id"], [F.desc("score"), "product_id"], places
    )
    return recommendations.select("user_id", "place", "product_id", "score")


def _compute_group_affinities(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the purchased product count (``owned``) and affinity (``leaning``) by user and group.

    Each product is weighted by the share of its buyers who belong to its group, so universally
    popular products contribute little.
    """
    # Sum as decimals so the result does not depend on row order and ties break deterministically.
    total_weight = fill_default(F.sum(F.col("typical").cast("decimal(7, 6)"))).cast(
        "double"
    )
    user_group_stats = materialize(
        SaltedRows(purchases, ["product_id"], spread_by="user_id")
        .join(members)
        .groupBy("user_id", "group")
        .agg(F.count("*").alias("owned"), total_weight.alias("evidence"))
    )
    return (
        SaltedRows(user_group_stats, ["user_id"], spread_by="group")
        .join(group_count(purchases, "user_id"))
        .withColumn("leaning", F.col("evidence") / (F.col("n") + 1))
        .select("user_id", "group", "owned", "leaning")
    )


def _rank_products_by_group(members: DataFrame) -> DataFrame:
    """Add each product's ``rank`` by buyer count and ``share`` of purchases within its group."""
    totals = members.groupBy("group").agg(
        (F.sum("degree") + _PRIOR_PURCHASES).alias("total")
    )
    shares = SaltedRows(members, ["group"], spread_by="product_id").join(totals)
    shares = shares.withColumns(
        {"share": F.col("degree") / F.col("total"), "unpopularity": -F.col("degree")}
    )
    ranked = Sequences.of(
        materialize(shares), ["group"], ["unpopularity", "product_id"]
    )
    return ranked.with_running_sum(rank=F.lit(1)).rows()


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per buyer, holding out the extract's last four weeks."""
    return recommend(Extract(spark, data_dir).clean(ORDERS), TRAINING_END)
