"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, long paths shrink geometrically, and no node's adjacency list is ever collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, when

from earshot.operators.joins import splittable_join
from earshot.sources.scratch import Scratch


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``: the minimum smaller neighbour of the given endpoint, or null if none."""
    min_neighbours = edges.groupBy(col("high").alias(endpoint_col)).agg(
        F.min("low").alias("lowest")
    )
    return splittable_join(edges, min_neighbours, endpoint_col, "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with its minimum smaller neighbour, if it has one."""
    return _with_min_neighbour(edges, "low").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    needs_rewiring = col("low") != col("lowest")
    return _with_min_neighbour(edges, "high").select(
        when(needs_rewiring, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        (needs_rewiring | col("moved")).alias("moved"),
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire edges until each points directly to the minimum node of its component."""
    previous_scratch = None
    while True:
        grouped_edges = _small_star(_large_star(edges)).groupBy("high", "low")
        scratch = Scratch(edges.sparkSession)
        edges, metrics = scratch.keep_measured(
            grouped_edges.agg(bool_or("moved").alias("moved")), moves=count_if("moved")
        )
        if previous_scratch:
            previous_scratch.remove()
        if not metrics["moves"]:
            return edges
        previous_scratch = scratch


def connected_components(
    nodes: DataFrame, memberships: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` to ``nodes``, holding the minimum node id in each node's component.

    Nodes are connected if they share a ``link`` value in ``memberships``. Each gets an edge only
    to the minimum node with that value, so the cost is linear in the size of the group.
    """
    min_nodes = memberships.groupBy("link").agg(F.min(node_col).alias("low"))
    edges = splittable_join(memberships, min_nodes, "link").select(
        col(node_col).alias("high"), "low"
    )
    with Scratch(nodes.sparkSession) as scratch:
        stars = _contract_to_stars(scratch.keep(edges.filter("high != low")))
    roots = stars.select(col("high").alias(node_col), col("low").alias(output_col))
    return nodes.join(roots, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )
