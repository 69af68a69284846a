"""Connected components of an edge list, computed by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.frames import join_lookup, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``label`` for each edge endpoint; a label is one node of the component.

    Each iteration draws a new random node order and labels every node with the minimum of itself
    and its neighbours, then merges nodes with the same label. This removes a constant fraction of
    the nodes even from a long chain, so it takes O(log n) iterations over a shrinking edge list
    (Łącki, Mirrokni and Włodarczyk, 2018). The neighbours of a high-degree node are never
    collected in a single task.

    Args:
        edges: Undirected edges as long columns ``node`` and ``other``. Duplicates are allowed.
    """
    label_mappings: list[DataFrame] = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        mapping = stored(_min_neighbour_labels(edges, seed=len(label_mappings)))
        label_mappings.append(mapping)
        for _ in ("one end", "the other end"):
            labelled = join_lookup(edges, mapping, ["node"], spread_by="other")
            edges = labelled.select(
                F.col("other").alias("node"), F.col("label").alias("other")
            )
        edges = _deduplicate_edges(edges)

    labels = label_mappings.pop() if label_mappings else edges.toDF("node", "label")
    for mapping in reversed(label_mappings):
        joined = join_lookup(
            mapping, labels.toDF("label", "final"), ["label"], "node", how="left"
        )
        labels = stored(
            joined.select("node", F.coalesce("final", "label").alias("label"))
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    return stored(
        edges.where(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    node_has_min_hash = F.xxhash64("node", F.lit(seed)) < F.xxhash64(
        "other", F.lit(seed)
    )
    min_endpoint = F.when(node_has_min_hash, F.col("node")).otherwise(F.col("other"))
    return (
        edges.select(
            min_endpoint.alias("label"), F.array("node", "other").alias("ends")
        )
        .select(F.explode("ends").alias("node"), "label")
        .groupBy("node")
        .agg(F.min_by("label", F.xxhash64("label", F.lit(seed))).alias("label"))
    )
