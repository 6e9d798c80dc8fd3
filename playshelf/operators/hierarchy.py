"""Traverse parent-child hierarchies of any depth, including those with cycles.

Both operators use pointer jumping: each iteration at least doubles the distance a pointer spans, so
a chain of depth d takes about log2(d) iterations, each with at most one row per node. The children
of a parent with high fan-out are distributed across many tasks.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.operators.hot_keys import find_hot_keys
from playshelf.operators.lookups import is_broadcastable
from playshelf.operators.split_windows import WindowAggregate, SplitWindow
from playshelf.operators.spread import skew_join
from playshelf.sources.scratch import MaterializedPartitions, materialize

# When jumps need no shuffle, running three between writes quadruples the distance covered.
_JUMPS_PER_PASS = 3

# Very long cycles are split into segments of this many nodes.
_LOOP_STRETCH = 100_000

# A node is `reached` while it has a descendant at the current jump distance. At convergence, only
# cycle nodes are reached, and only they and their descendants still have a jump pointer.
_PROGRESS_EXPR = """
    CASE WHEN jump IS NULL THEN if(reached, 'changing', 'finished')
         WHEN reached != was_reached OR (reached AND lowest_moved) THEN 'changing'
         ELSE 'steady' END"""


def find_roots(links: DataFrame) -> DataFrame:
    """Follow `links` (id, parent; one row per id) to each node's root, a node with no link.

    Returns id, root and depth for every id in `links`. Root and depth are null if the path leads
    into a cycle.
    """
    paths = materialize(
        links.selectExpr("id", "parent AS root", "1L AS depth", "false AS ended"),
        "walks",
    )
    finished = paths.limit(0)
    while True:
        next_hops = finished.union(paths).toDF("root", "next", "more", "next_ended")
        for _ in range(_JUMPS_PER_PASS if is_broadcastable(next_hops) else 1):
            paths = skew_join(paths, next_hops, ["root"], ["id"], "left").selectExpr(
                "id",
                "coalesce(next, root) AS root",
                "depth + coalesce(more, 0) AS depth",
                "coalesce(next_ended, true) AS ended",
            )
        partitions = MaterializedPartitions(
            paths, "walks", "if(ended, 'ended', 'open')"
        )
        finished = finished.union(partitions.read("ended"))
        paths = partitions.read("open")
        # Depths are contiguous, so if an iteration resolves no path, the rest all lead into cycles.
        if not (partitions.has("open") and partitions.has("ended")):
            return finished.drop("ended").union(paths.selectExpr("id", "NULL", "NULL"))


def aggregate_descendants(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the non-null `measures` columns over each node and all of its descendants.

    `nodes` has one row per id, with a parent that may be null or unknown. Returns, for each node
    with a descendant: id, children, descendants, levels (the distance to the deepest descendant)
    and the totals. Each node in a cycle is counted once.
    """
    sum_cols = ["members", *measures]
    nodes = materialize(
        nodes.selectExpr("id", "parent", "1L AS members", *measures), "nodes"
    )
    # `jump` is the ancestor `stride` links up. `lowest`, the path's minimum id, identifies a cycle.
    state = nodes.selectExpr(
        "*",
        "1L AS stride",
        "parent AS jump",
        "0L AS levels",
        "id AS lowest",
        "0L AS to_lowest",
        "true AS reached",
    )
    finished = []
    while True:
        partitions = MaterializedPartitions(
            _double_aggregation_stride(state, sum_cols), "subtrees", _PROGRESS_EXPR
        )
        finished.append(partitions.read("finished"))
        state = partitions.read("changing", "steady")
        if not partitions.has("changing"):
            break
    if partitions.has("steady"):
        cycle_nodes = state.where("reached")
        tree_nodes = state.where("NOT reached")
        finished += [
            tree_nodes,
            _aggregate_cycles(nodes, cycle_nodes, tree_nodes, sum_cols),
        ]

    totals = reduce(
        DataFrame.union, [df.select("id", "levels", *sum_cols) for df in finished]
    )
    child_counts = (
        nodes.where("parent != id").groupBy(F.col("parent").alias("id")).count()
    )
    return (
        totals.where("members > 1")
        .join(child_counts, "id")
        .selectExpr(
            "id", "count AS children", "members - 1 AS descendants", "levels", *measures
        )
    )


def _double_aggregation_stride(state: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Extend totals over descendants less than `stride` links away to twice that distance."""
    descendant_totals = (
        state.where("jump IS NOT NULL")
        .groupBy(F.col("jump").alias("id"))
        .agg(
            F.max("levels").alias("far_levels"),
            *[F.sum(c).alias(f"far_{c}") for c in sum_cols],
        )
    )
    ancestors = state.selectExpr(
        "id AS jump",
        "jump AS next_jump",
        "lowest AS next_lowest",
        "to_lowest AS next_to_lowest",
    )
    # Most nodes have no jump pointer, so exclude them from this join's shuffle.
    active_nodes = skew_join(
        state.where("jump IS NOT NULL"), ancestors, ["jump"], ["id"], "left"
    )
    return (
        active_nodes.unionByName(state.where("jump IS NULL"), allowMissingColumns=True)
        .join(descendant_totals, "id", "left")
        .selectExpr(
            "id",
            "parent",
            *[f"{name} + coalesce(far_{name}, 0) AS {name}" for name in sum_cols],
            "2 * stride AS stride",
            "next_jump AS jump",
            "coalesce(far_levels + stride, levels) AS levels",
            "least(lowest, next_lowest) AS lowest",
            "if(next_lowest < lowest, next_to_lowest + stride, to_lowest) AS to_lowest",
            "next_lowest < lowest AS lowest_moved",
            "reached AS was_reached",
            "far_levels IS NOT NULL AS reached",
        )
    )


def _aggregate_cycles(
    nodes: DataFrame,
    cycle_nodes: DataFrame,
    tree_nodes: DataFrame,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Compute each cycle node's totals over its whole cycle and all attached subtrees."""
    node_values = nodes.selectExpr("id", "0L AS levels", *sum_cols)
    subtree_totals = tree_nodes.selectExpr(
        "parent AS id", "levels + 1 AS levels", *sum_cols
    )
    trees = materialize(
        node_values.union(subtree_totals)
        .groupBy("id")
        .agg(
            F.max("levels").alias("levels"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        .join(cycle_nodes.select("id", "lowest", "to_lowest"), "id")
        .withColumn("farthest", F.expr("levels + to_lowest")),
        "loops",
    )
    # `farthest` is measured to the cycle's minimum id. A subtree attached closer to that id than
    # the current node lies ahead of it, so its path has to wrap around the cycle.
    segment = f"to_lowest div {_LOOP_STRETCH}"
    window = SplitWindow(
        "lowest", find_hot_keys(trees, "lowest"), segment, order=["to_lowest"]
    )
    return window.aggregate(
        trees,
        length=WindowAggregate("all", "sum", F.lit(1)),
        farthest_of_all=WindowAggregate("all", "max", "farthest"),
        farthest_ahead=WindowAggregate("before", "max", "farthest"),
        **{f"loop_{name}": WindowAggregate("all", "sum", name) for name in sum_cols},
    ).selectExpr(
        "id",
        "greatest(farthest_of_all, farthest_ahead + length) - to_lowest AS levels",
        *[f"loop_{name} AS {name}" for name in sum_cols],
    )
