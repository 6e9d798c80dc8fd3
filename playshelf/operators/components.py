"""Connected components of an undirected graph."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.operators.hierarchy import find_roots
from playshelf.operators.spread import skew_join
from playshelf.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in `edges` (two id columns) with the smallest id in its component.

    Returns id and root for every node except the roots themselves. Each iteration links every node
    to its smallest neighbour and contracts the resulting trees. This at least halves the node count
    every two iterations, regardless of path length.
    """
    edges = _canonicalize_edges(edges)
    contractions = []
    while True:
        parent_links = edges.groupBy(F.col("high").alias("id")).agg(
            F.min("low").alias("parent")
        )
        roots = find_roots(parent_links).select("id", "root")
        contractions.append(roots)
        edges = skew_join(
            edges, roots.toDF("low", "low_root"), ["low"], ["high"], "left"
        )
        edges = skew_join(edges, roots.toDF("high", "high_root"), ["high"], ["low"])
        edges = _canonicalize_edges(
            edges.select(F.coalesce("low_root", "low"), "high_root")
        )
        if edges.isEmpty():
            break
    if len(contractions) == 1:
        return roots
    return find_roots(reduce(DataFrame.union, contractions).toDF("id", "parent")).drop(
        "depth"
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("a", "b").where("a != b")
    return materialize(
        valid_edges.selectExpr(
            "least(a, b) AS low", "greatest(a, b) AS high"
        ).distinct(),
        "edges",
    )
