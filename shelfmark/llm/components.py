"""Connected components for small in-memory graphs within a task and for edge DataFrames."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from shelfmark.bounded import measure
from shelfmark.operators.joins import lookup_join
from shelfmark.workspace import materialize_observed


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each node's component. Nodes are numbered from 0."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its component, given edges with ``root`` < ``node``.

    The minimum nodes themselves have no output row. In each iteration, a node's smallest neighbour
    becomes its parent. The parent edge is redirected to the grandparent (pointer jumping), halving
    each tree's depth. Other edges are redirected to their endpoints' parents, merging trees. The
    loop converges when all trees are stars. Each iteration is one aggregation and two lookup joins,
    so no task has to hold all the edges of a node.
    """
    while True:
        parents = measure(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined = lookup_join(edges, parents.for_join(), ["node"])
        joined = lookup_join(joined, parents.for_join().toDF("root", "next"), ["root"])
        src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
        dst = coalesce("next", "root")
        has_changed = col("next").isNotNull() | (col("root") != col("parent"))
        endpoints = [greatest(src, dst).alias("node"), least(src, dst).alias("root")]
        edges, observed = materialize_observed(
            joined.select(*endpoints, has_changed.alias("has_moved")),
            moved=count_if("has_moved"),
        )
        if not observed["moved"]:
            return parents.table.toDF("node", "root")
        edges = edges.filter(col("node") != col("root")).select("node", "root")
