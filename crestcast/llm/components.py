"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from crestcast.llm.frames import IterationStager
from crestcast.operators.relations import explode_rows
from crestcast.operators.skew import salted_join
from crestcast.runtime import reduce_partitions


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges`` must have two non-null columns of the same sortable type. The edge count never grows,
    the number of iterations is logarithmic in component size, and no task holds all neighbours of a
    node. At most three edge tables are staged at a time.
    """
    endpoint_cols = edges.columns
    stager = IterationStager()
    oriented = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = stager.stage(oriented.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = stager.stage(_small_star(stager.stage(_large_star(edges))))
        stager.keep_only(edges)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots or is both a child and a root."""
    endpoints = edges.select(
        explode_rows({"end": col("node"), "up": 1}, {"end": col("root"), "up": 0})
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("up").alias("n_up"), count("*").alias("n")
    )
    return (
        reduce_partitions(degrees).filter((col("n_up") > 0) & (col("n") > 1)).count()
        == 0
    )


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_roots, ["root"], "left", right_is_unique=True)
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(
        edges, _get_min_roots(edges), ["node"], "inner", right_is_unique=True
    )
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()
