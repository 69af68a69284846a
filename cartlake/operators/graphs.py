"""Iterative graph algorithms on DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.frames import group_count, union_all
from cartlake.operators.skew import SaltedRows
from cartlake.session import materialize

# Longer plans need fewer checkpoints but take Spark disproportionately longer to optimise.
_STEPS_PER_CHECKPOINT = 5


def propagate(edges: DataFrame, values: DataFrame, steps: int) -> DataFrame:
    """Iteratively set each node's value to the weighted sum of its in-neighbours' values.

    Args:
        edges: ``node``, ``target`` and ``weight``.
        values: ``node`` and ``value``. Missing nodes have value 0, in both input and output.
    """
    salted_edges = SaltedRows(materialize(edges), ["node"], spread_by="target")
    with salted_edges.shuffled_once():
        for step in range(1, steps + 1):
            # Values have one row per node; a shuffle hash join avoids sorting the edges every step.
            values = (
                salted_edges.join(values.hint("shuffle_hash"))
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(F.col("weight") * F.col("value")).alias("value"))
            )
            if step == steps or step % _STEPS_PER_CHECKPOINT == 0:
                values = materialize(values)
    return values


def page_rank(
    nodes: DataFrame, edges: DataFrame, steps: int, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank ``score`` per ``node`` after ``steps`` power iterations.

    Scores start uniform. Each node distributes a ``damping`` fraction of its score along its
    outgoing edges in proportion to their weights. The remainder, and the entire score of dangling
    nodes, is redistributed uniformly (teleportation).

    Teleportation is modelled as a virtual node. Its edges are weighted so that it always holds the
    score to redistribute in the next iteration, which avoids a global aggregation in every step.
    """
    uniform_weight = F.lit(1 / max(nodes.count(), 1))
    # Prefix real node ids to reserve the empty string for the teleport node.
    teleport = F.lit("")
    nodes = nodes.select(F.concat(F.lit(":"), "node").alias("node"))
    edges = edges.withColumns(
        {name: F.concat(F.lit(":"), name) for name in ("node", "target")}
    )

    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    links = SaltedRows(edges, ["node"], spread_by="target").join(out_weights)
    links = links.withColumn("weight", damping * F.col("weight") / F.col("out_weight"))
    from_teleport = nodes.toDF("target").withColumns(
        {"node": teleport, "weight": uniform_weight}
    )
    in_edges = materialize(union_all([links.drop("out_weight"), from_teleport]))

    teleport_probs = nodes.join(out_weights, "node", "left").select(
        F.col("node").alias("target"),
        F.when(F.isnull("out_weight"), 1.0).otherwise(1 - damping).alias("pooled"),
    )
    to_teleport = (
        SaltedRows(in_edges, ["target"], spread_by="node")
        .join(teleport_probs)
        .groupBy("node")
        .agg(
            teleport.alias("target"),
            F.sum(F.col("weight") * F.col("pooled")).alias("weight"),
        )
    )
    initial_teleport = teleport_probs.agg(
        teleport.alias("node"), F.avg("pooled").alias("value")
    )
    initial = union_all([nodes.withColumn("value", uniform_weight), initial_teleport])

    scores = propagate(union_all([in_edges, to_teleport]), initial, steps).where(
        F.col("node") != teleport
    )
    return scores.select(
        F.substr("node", F.lit(2)).alias("node"), F.col("value").alias("score")
    )


def detect_communities(
    edges: DataFrame, side: str, other_side: str, iterations: int = 4
) -> DataFrame:
    """Cluster the nodes on one ``side`` of a materialized bipartite graph by label propagation.

    Every node starts with a unique label. The two sides are then updated alternately: each node
    adopts the label whose count among its neighbours most exceeds the expected count (Barber and
    Clark, 2009), so that hubs do not merge everything into one community. Each iteration uses
    every edge twice and generates no node pairs.

    Returns:
        Each node's ``degree``, ``label`` and ``support`` (number of neighbours with that label).
    """
    edge_count = max(edges.count(), 1)
    directions = {side: other_side, other_side: side}
    labels = materialize(
        group_count(edges, side, name="degree").withColumn("label", F.col(side))
    )
    for src, dst in directions.items():
        degrees = group_count(edges, src, name=f"{src}_degree")
        edges = materialize(SaltedRows(edges, [src], spread_by=dst).join(degrees))
    out_edges = {
        src: SaltedRows(edges, [src], spread_by=dst) for src, dst in directions.items()
    }

    for source, target in [*directions.items()] * iterations:
        shares = labels.groupBy("label").agg(
            (F.sum("degree") / edge_count).alias("share")
        )
        src_labels = SaltedRows(labels.select(source, "label"), ["label"], source).join(
            shares
        )
        messages = (
            out_edges[source]
            .join(src_labels)
            .withColumnRenamed(f"{target}_degree", "degree")
        )
        modularity_cost = F.col("degree") * F.col("share") - F.col("support")
        labels = materialize(
            group_count(messages, target, "degree", "label", "share", name="support")
            .groupBy(target, "degree")
            .agg(F.min(F.struct(modularity_cost, "label", "support")).alias("best"))
            .select(target, "degree", "best.label", "best.support")
        )
    return labels


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``node`` in a forest where a root is its own ``parent``.

    Uses pointer jumping: each iteration points every node to its grandparent, halving tree depth.
    """
    parents = materialize(parents.select("node", "parent"))
    while True:
        lookup = parents.select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent")
        )
        ancestors = materialize(
            SaltedRows(parents, ["parent"], spread_by="node").join(lookup)
        )
        if ancestors.where(F.col("parent") != F.col("grandparent")).isEmpty():
            return ancestors.select("node", F.col("parent").alias("root"))
        parents = ancestors.select("node", F.col("grandparent").alias("parent"))
