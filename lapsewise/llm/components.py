"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    posexplode,
    when,
)

from lapsewise.execution import checkpoint
from lapsewise.operators.joins import salted_join


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute each node's ``degree``, minimum root (``least``, null if none) and ``is_final`` flag.

    A node is final if it only appears as a root, or has exactly one root and no other edges.
    """
    endpoints = edges.select(
        posexplode(array("node", "root")).alias("end", "node"), "root"
    )
    return endpoints.groupBy("node").agg(
        count("*").alias("degree"),
        F.min(when(col("end") == 0, col("root"))).alias("least"),
        (F.min("root") == F.max("root")).alias("is_final"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``root``.

    Input edges must point from a ``node`` to a smaller ``root``. The smallest node in a component
    has no output row. Each iteration links a node's neighbours to the smallest of them and
    redirects every edge to its target's smallest neighbour (pointer jumping), halving path lengths.
    To limit skew, high-degree nodes only go through partial aggregates and joins salted by degree.
    """
    while True:
        edges = checkpoint(edges)
        nodes = checkpoint(_neighbourhoods(edges))
        min_roots = nodes.filter(isnotnull("least")).select("node", "least")
        if nodes.filter(~col("is_final")).isEmpty():
            return min_roots.toDF("node", "root")
        degrees = nodes.select("node", "degree")
        edges = salted_join(edges, min_roots, ["node"], "inner", degrees)
        edges = salted_join(
            edges, min_roots.toDF("root", "beyond"), ["root"], "left", degrees
        )
        target = coalesce("beyond", "root")
        source = when(col("root") == col("least"), col("node")).otherwise(col("least"))
        edges = edges.filter(source != target).select(
            greatest(source, target).alias("node"), least(source, target).alias("root")
        )
