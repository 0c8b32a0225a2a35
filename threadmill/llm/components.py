"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.documents import join_totals
from threadmill.sources.scratch import Scratch


def components(links: DataFrame) -> DataFrame:
    """Return `(node, component)` for every integer node that an edge `(left, right)` connects to another node.

    `component` is a representative node of the component. Each round contracts every node into its minimum-hash
    neighbour, so even a path graph converges in a logarithmic number of rounds. High-degree nodes are handled with
    aggregations and joins only; their adjacency lists are never collected.
    """
    with Scratch(links.sparkSession, "contraction") as scratch:
        edges = scratch.keep(_distinct_edges(links))
        mappings = []
        while not edges.isEmpty():
            mapping = scratch.keep(_min_priority_neighbours(edges, seed=len(mappings)))
            mappings.append(mapping)
            previous_edges, edges = edges, scratch.keep(_contract_edges(edges, mapping))
            scratch.release(previous_edges)

        labels = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping in reversed(mappings):
            roots = labels.toDF("component", "root")
            labels = mapping.join(roots, "component", "left").select(
                "node", F.coalesce("root", "component").alias("component")
            )
        return Scratch(links.sparkSession, "components").keep(labels)


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in each component, to distinct `(node, first_id, ...)` rows."""
    labelled = nodes.join(components(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    min_ids = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return join_totals(labelled, min_ids, "component").drop("component")


def _distinct_edges(links: DataFrame) -> DataFrame:
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return links.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()


def _min_priority_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    left_hash, right_hash = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("left", "right")
    )
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.when(left_hash <= right_hash, F.col("left"))
        .otherwise(F.col("right"))
        .alias("neighbour"),
        F.least(left_hash, right_hash).alias("priority"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("neighbour", "priority").alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("left", "new_left"), "left").join(
        mapping.toDF("right", "new_right"), "right"
    )
    return _distinct_edges(
        relabelled.select("new_left", "new_right").toDF("left", "right")
    )
