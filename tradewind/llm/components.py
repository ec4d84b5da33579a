"""Connected components of link tables, within a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.corpus import written


def star_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``a[i]``-``b[i]`` reduced to (node, smallest node of its component), one per other node.

    The result connects what the links connect, with fewer links than nodes,
    so a dense group of n nodes leaves a task as n - 1 rows instead of n * n.
    """
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[: len(a)], at[len(a) :]
    hub = np.arange(len(nodes))
    while True:
        low = np.minimum(hub[i], hub[j])
        new = hub.copy()
        for ends in (i, j, hub[i], hub[j]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, hub):
            break
        hub = new
    other = hub != np.arange(len(nodes))
    return nodes[other], nodes[hub[other]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest node it sees."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("hub"))
    return both.where("dst > src").join(lowest, "src").select(F.col("dst").alias("src"), F.col("hub").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("src").agg(F.min("dst").alias("hub"))
    moved = edges.join(lowest, "src").select(F.col("dst").alias("src"), F.col("hub").alias("dst"))
    return moved.unionByName(lowest.withColumnRenamed("hub", "dst")).where("src <> dst").distinct()


def _state(edges: DataFrame) -> tuple:
    digest = F.xxhash64("src", "dst")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(digest), F.sum(F.pmod(digest, F.lit(2**31)))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with a link; ``component`` is the smallest node reachable.

    ``edges`` has two long columns ``src`` and ``dst``; direction, repeats
    and self-links don't matter, and links with a null end are ignored. Large-star and small-star steps
    alternate until nothing changes, which takes a logarithmic number of
    steps even on long chains. Every step is a grouped minimum and a join,
    and its links are written to the shared folder, so no task and no driver
    holds a component.
    """
    ends = edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    now = written(ends.distinct(), "components")
    state = _state(now)
    while state[0]:
        now = written(_small_star(_large_star(now)), "components")
        before, state = state, _state(now)
        if state == before:
            break
    return now.select(F.col("src").alias("node"), F.col("dst").alias("component"))
