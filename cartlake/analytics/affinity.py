"""Product affinity reports based on co-purchases and purchase sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import ORDERS
from cartlake.functions.counts import fill_default
from cartlake.operators.baskets import (
    count_common_buyers,
    distinct_purchases,
    find_top_pair_candidates,
)
from cartlake.operators.cleaning import filter_timestamped
from cartlake.operators.frames import group_count
from cartlake.operators.graphs import page_rank, find_tree_roots
from cartlake.operators.sequences import Sequences
from cartlake.operators.skew import SaltedRows
from cartlake.session import materialize
from cartlake.sources.extract import Extract


def compute_product_pair_lift(orders: DataFrame, min_buyers: int = 3) -> DataFrame:
    """Compute lift for product pairs with at least ``min_buyers`` common buyers."""
    purchases = distinct_purchases(orders)
    total_buyers = purchases.agg(F.count_distinct("user_id").cast("double")).scalar()
    lift_denominator = F.col("buyers_a").cast("double") * F.col("buyers_b")
    pairs = count_common_buyers(purchases, min_buyers)
    return pairs.withColumn(
        "lift", F.col("buyers_both") * total_buyers / lift_denominator
    )


def cluster_products_by_buyers(orders: DataFrame, min_buyers: int = 2) -> DataFrame:
    """Cluster products into families: the connected components of the nearest-neighbour graph.

    Similarity is the Jaccard index of two products' buyer sets. It is symmetric and ties are
    broken by id, so every path ends in a pair of mutual nearest neighbours. Breaking that cycle
    leaves one tree per family.
    """
    purchases = distinct_purchases(orders)
    union_size = F.col("buyers_a") + F.col("buyers_b") - F.col("buyers_both")
    most_similar = F.min_by(
        "product_b", F.struct(-F.col("buyers_both") / union_size, "product_b")
    )
    nearest_neighbours = (
        find_top_pair_candidates(purchases, min_buyers)
        .groupBy(F.col("product_a").alias("node"))
        .agg(most_similar.alias("closest"))
    )
    products = purchases.select(F.col("product_id").alias("node")).distinct()
    edges = materialize(products.join(nearest_neighbours, "node", "left"))

    reversed_edges = edges.select(
        F.col("closest").alias("node"),
        F.col("node").alias("closest"),
        F.lit(True).alias("mutual"),
    )
    is_root = F.isnull("closest") | (
        F.col("mutual") & (F.col("node") < F.col("closest"))
    )
    parents = edges.join(reversed_edges, ["node", "closest"], "left").select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("closest")).alias("parent"),
    )
    members = find_tree_roots(parents)
    families = members.groupBy("root").agg(
        F.min("node").alias("family_id"), F.count("*").alias("family_size")
    )
    return (
        SaltedRows(members, ["root"], spread_by="node")
        .join(families)
        .join(edges, "node")
        .select(
            F.col("node").alias("product_id"),
            F.col("closest").alias("closest_product"),
            "family_id",
            "family_size",
        )
    )


def compute_product_pagerank(orders: DataFrame, steps: int = 20) -> DataFrame:
    """Compute product PageRank, with an edge from each purchase to the same buyer's next one."""
    purchases = filter_timestamped(orders).select(
        "user_id", "timestamp", "order_id", "product_id"
    )
    by_user = Sequences.of(purchases, ["user_id"], ["timestamp", "order_id"])
    transitions = (
        by_user.with_previous(node="product_id")
        .rows()
        .withColumnRenamed("product_id", "target")
    )
    transitions = materialize(group_count(transitions, "node", "target", name="weight"))

    is_edge = F.col("node") != F.col("target")
    products = materialize(
        transitions.groupBy("target")
        .agg(fill_default(F.sum(F.when(is_edge, F.col("weight")))).alias("in_weight"))
        .withColumnRenamed("target", "node")
    )
    scores = page_rank(products.select("node"), transitions.where(is_edge), steps)
    return products.join(scores, "node").withColumnRenamed("node", "product_id")


def co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs in the extract with at least three common buyers."""
    return compute_product_pair_lift(Extract(spark, data_dir).clean(ORDERS))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ordered product with its most similar product and its family."""
    return cluster_products_by_buyers(Extract(spark, data_dir).clean(ORDERS))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ordered product's PageRank in the purchase transition graph."""
    orders = Extract(spark, data_dir).stored_clean(ORDERS, without=["amount", "status"])
    return compute_product_pagerank(orders)
