"""Connected components of a graph too large for one machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftprep.llm.storage import stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root``: each node that is not the smallest of its component, with that smallest node.

    Alternates "large star" and "small star" steps, which link every node's
    neighbours to the smallest of them, until only stars are left; that takes
    a number of rounds logarithmic in the graph's size.  Edges with a null end
    and loops are ignored.  Every step writes its links, so a lost executor
    costs no more than the step at hand, and a node with very many neighbours
    is spread over tasks.
    """
    node, root = F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
    proper = F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    links = stored(edges.where(proper).select(node, root).distinct(), "links")
    while not _only_stars(links):
        both = links.select("node", "root").union(links.select("root", "node"))
        least = stored(both.groupBy("node").agg(F.least("node", F.min("root")).alias("least")), "least_neighbours")
        wide = both.join(least, "node").where(F.col("root") > F.col("node"))
        links = stored(wide.select(F.col("root").alias("node"), F.col("least").alias("root")).distinct(), "links")

        least = stored(links.groupBy("node").agg(F.min("root").alias("least")), "least_neighbours")
        near = links.join(least, "node").where(F.col("root") != F.col("least")).select("root", "least")
        links = stored(near.union(least).toDF("node", "root").distinct(), "links")
    return links


def _only_stars(links: DataFrame) -> bool:
    """Whether each node has one root, and no root has one itself."""
    ends = links.select(F.col("node").alias("end"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("root", F.lit(0), F.lit(1))
    )
    sums = ends.groupBy("end").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return sums.where(F.col("up") + F.col("down") > 1).isEmpty()


def local_roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id reachable from each row and column of a matrix of links between two lists of ids."""
    none = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right, none).min(axis=1, initial=none))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], none).min(axis=0, initial=none))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right
