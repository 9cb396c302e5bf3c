"""Connected components of a graph represented as an edge list.

Edges are rewired by alternating the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), until each component is a star rooted at its minimum
node. For a chain, the number of iterations grows only logarithmically with its length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from starmart.sources.scratch import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node of its ``component``.

    ``edges`` must have two non-null columns of the same orderable type. Edge direction, self-loops
    and duplicates are ignored.
    """
    src, dst = edges.columns
    graph = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("peer")
    )
    graph = materialize_to_parquet(_drop_self_loops(graph))
    while not _is_star_forest(graph):
        graph = materialize_to_parquet(_small_star(_large_star(graph)))
    roots = graph.select(col("peer").alias("node"), "peer").distinct()
    return graph.unionByName(roots).withColumnRenamed("peer", "component")


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("peer")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.toDF("peer", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour to its edges, salting to spread hubs across tasks."""
    num_salts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = edges.withColumn("salt", pmod(F.hash("peer"), lit(num_salts)))
    min_peers = salted.groupBy("node", "salt").agg(F.min("peer").alias("lowest"))
    min_peers = min_peers.withColumn(
        "lowest", F.min("lowest").over(Window.partitionBy("node"))
    )
    return salted.join(min_peers, ["node", "salt"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    to_larger = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("peer") > col("node")
    )
    return to_larger.select(
        col("peer").alias("node"), least("node", "lowest").alias("peer")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_node = when(col("peer") == col("lowest"), col("node")).otherwise(col("peer"))
    rewired = _with_min_neighbour(edges).select(
        new_node.alias("node"), col("lowest").alias("peer")
    )
    return _drop_self_loops(rewired)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    degrees = nodes.agg(
        count("*").alias("all"), count_if(expr("peer < node")).alias("lower")
    )
    return degrees.filter((col("lower") > 0) & (col("all") > 1)).isEmpty()
