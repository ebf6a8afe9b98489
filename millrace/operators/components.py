"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the
logarithm of the longest path length, and the number of edges never grows.
"""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from millrace.execution import materialize
from millrace.operators.hot_keys import with_group_aggregates

HOT_DEGREE = 2**12


def _with_lowest_neighbour(edges: DataFrame, salted: bool) -> DataFrame:
    if salted:
        return with_group_aggregates(
            edges, ["node"], F.col("neighbour"), lowest=F.min("neighbour")
        )
    return edges.withColumn(
        "lowest", F.min("neighbour").over(Window.partitionBy("node"))
    )


def _large_star(edges: DataFrame, salted: bool) -> DataFrame:
    """Link each node's higher neighbours to the minimum of its closed neighbourhood. No node gains lower neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    upward_edges = _with_lowest_neighbour(symmetric_edges, salted).filter(
        "neighbour > node"
    )
    star_edges = upward_edges.selectExpr(
        "neighbour AS node", "least(node, lowest) AS neighbour"
    )
    # Deduplicate when salting, since duplicate edges would get the same salt in the next step.
    return star_edges.distinct() if salted else star_edges


def _small_star(edges: DataFrame, salted: bool) -> DataFrame:
    """Link each node and all of its lower neighbours to the lowest of them."""
    with_lowest = _with_lowest_neighbour(edges, salted)
    return with_lowest.selectExpr(
        "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    ).distinct()


def _get_convergence_stats(edges: DataFrame) -> Row:
    """Return the maximum ``degree`` and ``is_loose``, true while any node has a lower neighbour and another edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, is_higher)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.some("is_higher").alias("is_higher")
    )
    return nodes.selectExpr(
        "max(degree) AS degree", "any(is_higher AND degree > 1) AS is_loose"
    ).first()


def find_connected_components(
    edges: DataFrame, hot_degree: int = HOT_DEGREE
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the lowest node in its component.

    Roots themselves get no row. An iteration is salted if any node has more than ``hot_degree`` edges.
    """
    endpoint_columns = edges.columns
    downward_edges = edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("neighbour"),
    )
    downward_edges = materialize(downward_edges.filter("node <> neighbour").distinct())
    while (stats := _get_convergence_stats(downward_edges)).is_loose:
        salted = stats.degree > hot_degree
        downward_edges = materialize(
            _small_star(_large_star(downward_edges, salted), salted)
        )
    return downward_edges.withColumnRenamed("neighbour", "root")
