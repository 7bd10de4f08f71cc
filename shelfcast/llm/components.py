"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both steps preserve
connectivity, never increase the edge count, and move edges towards each component's smallest node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.results import materialize_to_parquet


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour for a join, since a window would send a hot key's edges to one task.

    AQE skew join optimization splits a hot key only if both sides of the join come directly from a shuffle.
    Passing the join key through an aggregate hides this side's existing partitioning from the planner.
    """
    grouped_edges = edges.groupBy(F.col("high").alias("group"))
    return grouped_edges.agg(
        F.max("high").alias("high"), F.min("low").alias("least")
    ).drop("group")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined_df = edges.join(
        _min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges.join(_min_neighbours(edges), "high").select(
        new_high.alias("high"), F.col("least").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with one edge to a smaller node or a root with only incoming edges."""
    endpoints_df = edges.select(
        F.posexplode(F.array("high", "low")).alias("is_low", "node")
    )
    role_counts_df = endpoints_df.groupBy("node").agg(
        (F.sum(1 - F.col("is_low")) + F.max("is_low")).alias("roles")
    )
    return role_counts_df.filter(F.col("roles") > 1).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (the smallest reachable node) for a two-column edge list.

    Each component's smallest node is omitted. Every iteration is materialized to shared storage to truncate
    lineage and survive executor loss. The iteration count is logarithmic in the length of the longest path.
    """

    def materialize_distinct(df: DataFrame) -> DataFrame:
        return materialize_to_parquet(df.distinct(), "links")

    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    edges = materialize_distinct(oriented_edges.filter(F.col("high") > F.col("low")))
    while not _is_star_forest(edges):
        edges = materialize_distinct(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")
