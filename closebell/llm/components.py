"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.joins import join_lookup
from closebell.scratch import materialize, stored


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the minimum node in its component, for every non-root node with an edge.

    ``edges_df`` has long columns ``high`` and ``low``, with ``high > low``. Each iteration is materialized to shared
    storage, and even a path graph converges in logarithmically many iterations. Neighbours are reduced to their
    minimum before the shuffle and never collected into a list, so node degree is not limited.
    """
    with ExitStack() as stack:
        edges_df = stack.enter_context(stored(edges_df.distinct(), "links"))
        while not _is_star_forest(edges_df):
            large_star_df = stack.enter_context(stored(_large_star(edges_df), "links"))
            edges_df = stack.enter_context(stored(_small_star(large_star_df), "links"))
        return materialize(
            edges_df.select(F.col("high").alias("node"), F.col("low").alias("root")),
            "components",
        )


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("high", "low")
    return join_lookup(edges_df, min_neighbours_df, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_lookup(edges_df, _find_min_neighbours(edges_df), "high")
    return joined_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees_df.filter("is_high = 1 AND degree > 1").isEmpty()
