"""Near-duplicate embeddings by an inverted multi-index.

Vectors are cut into halves, and each half has its own codebook. The pairs of
codewords form a grid of cells, and every vector lies in the cell of its nearest
codewords. A query visits cells in the order of their distance, the sum of its
halves' distances to the two codewords, as far as the target recall asks, and
is compared exactly with the vectors there. How far that is comes from trials:
neighbours just at the threshold are drawn around sample vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.components import connected_components, star_forest
from tradewind.llm.corpus import written
from tradewind.sources.tables import read_table

COSINE = 0.93
TARGET_RECALL = 0.99
# Expected number of vectors that the codebooks are fitted to; all vectors are indexed.
FITTED_VECTORS = 10_000
CELL_VECTORS = 256
MOST_CODEWORDS = 256
# Indexed vectors and queries of one cell that are compared at a time; a cell with more of either is divided.
PART_VECTORS = 4_096
PART_QUERIES = 32_768


def _codebook(vectors: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """``size`` codewords by k-means."""
    words = vectors[rng.choice(len(vectors), size, replace=False)]
    for _ in range(12):
        nearest = _distances(vectors, words).argmin(axis=1)
        for k in range(size):
            if (mine := nearest == k).any():
                words[k] = vectors[mine].mean(axis=0)
    return words


def _distances(vectors: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.maximum((words**2).sum(axis=1) - 2 * vectors @ words.T + (vectors**2).sum(axis=1)[:, None], 0)


@dataclass
class MultiIndex:
    """Codebooks of the two halves, and how many cells a query visits."""

    left: np.ndarray
    right: np.ndarray
    visits: int

    def cells(self, vectors: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` nearest cells of each vector, nearest first.

        Before the cell of the i-th and j-th nearest codewords come all cells of
        nearer pairs, at least i * j - 1, so only pairs with i * j <= visits can be among them.
        """
        a, b = _distances(vectors[:, : self.left.shape[1]], self.left), _distances(vectors[:, self.left.shape[1] :], self.right)
        by_a, by_b = a.argsort(axis=1, kind="stable"), b.argsort(axis=1, kind="stable")
        i, j = (n.ravel() for n in np.indices((a.shape[1], b.shape[1])))
        i, j = (n[(i + 1) * (j + 1) <= visits] for n in (i, j))
        total = np.take_along_axis(a, by_a, 1)[:, i] + np.take_along_axis(b, by_b, 1)[:, j]
        order = total.argsort(axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(by_a, i[order], 1) * len(self.right) + np.take_along_axis(by_b, j[order], 1)


def fit_index(sample: np.ndarray, codewords: int, cosine: float, recall: float = TARGET_RECALL) -> MultiIndex:
    """Codebooks for unit vectors, with enough visits that neighbours at ``cosine`` are found with ``recall``."""
    rng = np.random.default_rng(3)
    codewords = max(1, min(codewords, len(sample)))
    half = sample.shape[1] // 2
    index = MultiIndex(_codebook(sample[:, :half], codewords, rng), _codebook(sample[:, half:], codewords, rng), 1)
    trial = sample[rng.choice(len(sample), min(len(sample), 2_000), replace=False)]
    aside = rng.normal(size=trial.shape)
    aside -= (aside * trial).sum(axis=1, keepdims=True) * trial
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    home = index.cells(cosine * trial + np.sqrt(1 - cosine**2) * aside, 1)
    visits = 1
    while visits < codewords**2 and (index.cells(trial, visits) == home).any(axis=1).mean() < recall:
        visits = min(codewords**2, visits + max(1, visits // 4))
    index.visits = visits
    return index


def _unit(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between the queries and the indexed vectors of a cell: count per vector, and a star forest of them.

    A query counts all that it finds. An indexed vector counts the queries whose
    home it doesn't visit itself, so every link is counted once at both ends.
    """
    vectors, node, copies = _unit(rows["embedding"]), rows["node"].to_numpy(), rows["copies"].to_numpy()
    start = np.array([cells[0] for cells in rows["cells"]])
    at_home = rows["home"].to_numpy(bool)
    indexed, queries = np.flatnonzero(at_home), np.flatnonzero(~at_home)
    queries = queries[start[queries].argsort(kind="stable")]
    if not len(indexed) or not len(queries):
        return pd.DataFrame({"src": [], "dst": [], "links": []}, dtype=np.int64)
    visited = np.stack(rows["cells"].to_numpy()[indexed])
    counts, src, dst = np.zeros(len(rows), np.int64), [], []
    for a in range(0, len(queries), 512):
        block = queries[a : a + 512]
        near = (vectors[block] @ vectors[indexed].T >= cosine) & (node[block][:, None] != node[indexed])
        counts[block] = near @ copies[indexed]
        homes, of = np.unique(start[block], return_inverse=True)
        unseen = np.stack([(visited != home).all(axis=1) for home in homes])
        counts[indexed] += copies[block] @ (near & unseen[of])
        i, j = np.nonzero(near)
        s, d = star_forest(node[block[i]], node[indexed[j]])
        src.append(s)
        dst.append(d)
    s, d = star_forest(np.concatenate(src), np.concatenate(dst))
    linked = counts > 0
    return pd.DataFrame({"src": np.r_[s, node[linked]], "dst": np.r_[d, node[linked]], "links": np.r_[0 * s, counts[linked]]})


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between ``vectors`` (vec_id, embedding, label) of the same label with at least ``cosine``.

    Returns per row vec_id, n_links (other vectors linked directly), component_id
    (the smallest vec_id reachable) and kept (whether that is the row itself). Vectors without
    label, null or zero vectors, and those with null or non-finite components link with nothing, and
    neither do vectors of different lengths. Equal vectors are indexed
    once with their number. Rows without vec_id link with nothing either, and are returned.
    """
    usable = F.expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
        " AND exists(embedding, x -> x <> 0)"
    )
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = written(
        rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
        .withColumn("dims", F.size("embedding")),
        "vectors",
    )
    lengths = classes.groupBy("dims", "label").count().groupBy("dims").agg(F.sum("count").alias("n"), F.max("count").alias("most"))
    found = [_links_of_length(classes, r["dims"], r["n"], r["most"], cosine) for r in lengths.collect()]
    alone = rows.where("not usable").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    if not found:
        return alone.withColumn("kept", F.lit(True))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = written(links, "vector_links")
    counts = links.groupBy(F.col("src").alias("node")).agg(F.sum("links").alias("links"))
    members = classes.join(counts, "node", "left").join(connected_components(links), "node", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    linked = rows.where("usable").join(members, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links_of_length(classes: DataFrame, dims: int, count: int, most: int, cosine: float) -> DataFrame:
    """(src, dst, links) among the ``count`` distinct vectors with ``dims`` components; ``most`` share a label."""
    mine = classes.where(F.col("dims") == dims)
    share = min(1.0, FITTED_VECTORS / count)
    sample = mine.sample(share, seed=9).select("embedding").toPandas()
    if sample.empty:
        sample = mine.select("embedding").limit(1).toPandas()
    codewords = int(np.clip(np.sqrt(most / CELL_VECTORS), 1, MOST_CODEWORDS))
    index = fit_index(_unit(sample["embedding"]), codewords, cosine)

    @F.pandas_udf("array<int>")
    def nearest(column: pd.Series) -> pd.Series:
        blocks = [_unit(column[a : a + 1_000]) for a in range(0, len(column), 1_000)]
        return pd.Series([row for block in blocks for row in index.cells(block, index.visits).astype(np.int32)], dtype=object)

    visited = written(mine.withColumn("cells", nearest("embedding")), "vector_cells")
    # The first cell is a vector's home. A crowded cell becomes a grid: each part of its vectors meets each part of its queries.
    loads = visited.select("label", F.posexplode("cells").alias("order", "cell")).groupBy("label", "cell").agg(
        F.ceil(F.count_if(F.col("order") == 0) / PART_VECTORS).cast("int").alias("parts"),
        F.ceil(F.count(F.lit(1)) / PART_QUERIES).cast("int").alias("query_parts"),
    ).where("parts > 0")
    place = lambda parts: F.pmod(F.xxhash64("node"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    columns = ["label", "cell", "node", "copies", "embedding"]
    indexed = visited.withColumn("cell", F.col("cells")[0]).join(loads, ["label", "cell"]).select(
        *columns, "cells", F.lit(True).alias("home"), place("parts").alias("part"), every("query_parts").alias("query_part")
    )
    queries = visited.withColumn("cell", F.explode("cells")).join(loads, ["label", "cell"]).select(
        *columns, F.slice("cells", 1, 1).alias("cells"), F.lit(False).alias("home"), every("parts").alias("part"), place("query_parts").alias("query_part")
    )
    # Dealt out by all four keys: by the joins' two, all parts of a cell would land in one task.
    keys = ["label", "cell", "part", "query_part"]
    groups = indexed.unionByName(queries).repartition(*keys).groupBy(*keys)
    return groups.applyInPandas(lambda r: _compare(r, cosine), "src long, dst long, links long")


def embedding_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Links, components and kept vectors of the embeddings table."""
    return near_vectors(read_table(spark, base, "embeddings"))
