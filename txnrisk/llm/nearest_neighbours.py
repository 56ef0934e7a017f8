"""Nearest neighbours by inner product with an inverted multi-index.

Vectors are cut into two halves and each half is quantised with a codebook of its
own, so that K + K centroids make K * K cells. A query walks the pairs of
centroids from the highest summed inner product down, with a heap over the two
sorted lists, until the cells hold a given share of all vectors. Their entries
are then ranked by the exact inner product.

Vectors without much structure need a large share for good recall; clustered ones
need far less. Equal vectors are stored once, with as many of their ids as an
answer can hold, so a vector repeated a million times costs no more than others.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.sampling import hash_sample
from txnrisk.llm.tables import saved
from txnrisk.sources.tables import read_table

#: Vectors to fit the codebooks on.
FIT_ROWS = 10_000
CENTROIDS = 64
#: Share of all vectors that a query's cells hold; recall is about 0.95 on unstructured vectors.
SHARE = 0.5
#: Vectors and queries that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024


def nearest_centroid(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows @ centroids.T - 0.5 * (centroids**2).sum(axis=1)).argmax(axis=1)


def fit_codebook(rows: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """K-means over the distinct rows; fewer centroids than ``size`` if there are not enough."""
    rows = np.unique(rows, axis=0)
    centroids = np.random.default_rng(0).permutation(rows)[:size]
    for _ in range(rounds):
        nearest = nearest_centroid(rows, centroids)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray | None = None  # vectors in each cell

    def cells(self, rows: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        return nearest_centroid(rows[:, :half], self.first) * len(self.second) + nearest_centroid(rows[:, half:], self.second)

    def walk(self, query: np.ndarray, share: float) -> np.ndarray:
        """Whether the query visits each cell."""
        half, width = self.first.shape[1], len(self.second)
        a, b = self.first @ query[:half], self.second @ query[half:]
        by_a, by_b = np.argsort(-a), np.argsort(-b)
        a, b = a[by_a].tolist(), b[by_b].tolist()
        by_a, by_b = by_a.tolist(), by_b.tolist()
        visited = np.zeros(len(a) * width, bool)
        counts, left = self.counts.tolist(), share * self.counts.sum()
        heap = [(-(a[0] + b[0]), 0, 0)]
        while heap and left > 0:
            _, i, j = heapq.heappop(heap)
            cell = by_a[i] * width + by_b[j]
            visited[cell] = True
            left -= counts[cell]
            if j + 1 < width:
                heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))
        return visited


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of rows with an id and a finite vector that is not zero.

    Vectors of another length than most are left out; of several vectors under one
    id the smallest counts.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(F.col("id").isNotNull() & F.col("vector").isNotNull())
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0)).groupBy("id").agg(F.min("vector").alias("vector"))
    width = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.where(F.size("vector") == F.lit(width))


def fit_index(vectors: DataFrame, centroids: int = CENTROIDS, rows: int = FIT_ROWS) -> MultiIndex:
    sample = np.array(hash_sample(vectors, "id", rows).orderBy("id").toPandas()["vector"].tolist(), float)
    half = sample.shape[1] // 2
    return MultiIndex(fit_codebook(sample[:, :half], centroids), fit_codebook(sample[:, half:], centroids))


def rank_block(queries: pd.DataFrame, entries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` visited entries of a block for each query of a block; equal scores go to the smaller id."""
    entries = entries.iloc[np.argsort([ids[0] for ids in entries["ids"]])].reset_index(drop=True)
    asked, found = np.array(queries["vector"].tolist(), float), np.array(entries["vector"].tolist(), float)
    visited = np.unpackbits(np.array([np.frombuffer(c, np.uint8) for c in queries["cells"]]), axis=1).view(bool)
    scores = np.full((len(asked), len(found)), -np.inf)
    for cell, at in entries.groupby("cell").indices.items():
        who = np.flatnonzero(visited[:, cell])
        scores[np.ix_(who, at)] = asked[who] @ found[at].T
    chosen = np.isfinite(scores)
    if len(found) > k:
        cut = np.partition(scores, len(found) - k, axis=1)[:, len(found) - k, None]
        chosen &= scores >= cut
        for row in np.flatnonzero(chosen.sum(axis=1) > k):
            equal = np.flatnonzero(chosen[row] & (scores[row] == cut[row]))
            chosen[row, equal[len(equal) - (chosen[row].sum() - k) :]] = False
    row, best = np.nonzero(chosen)
    return pd.DataFrame({"query_id": queries["id"].to_numpy()[row], "ids": entries["ids"].to_numpy()[best], "score": scores[row, best]})


def nearest_neighbours(df: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", share: float = SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``df`` found nearest to each query.

    Rows with the query's own id do not count; equal scores go to the smaller id.
    Vectors that are null, zero or not finite take no part on either side.
    """
    empty = df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = saved(usable_vectors(df, id_col, vector_col), "vectors") if df.take(1) else None
    if vectors is None or not vectors.take(1):
        return empty
    index = fit_index(vectors)

    def place(frames):
        for frame in frames:
            yield frame.assign(cell=index.cells(np.array(frame["vector"].tolist(), float)) if len(frame) else [])

    by_id = Window.partitionBy("vector").orderBy("id")
    first_ids = vectors.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
    distinct = first_ids.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    entries = saved(distinct.mapInPandas(place, "vector array<double>, ids array<long>, cell int"), "multi-index")
    counts = np.zeros(len(index.first) * len(index.second), np.int64)
    for cell, n in entries.groupBy("cell").count().collect():  # at most one row per cell
        counts[cell] = n
    index = MultiIndex(index.first, index.second, counts)

    def walk(frames):
        for frame in frames:
            cells = [np.packbits(index.walk(np.asarray(v, float), share)).tobytes() for v in frame["vector"]]
            yield frame.assign(cells=cells)

    asked = usable_vectors(queries, id_col, vector_col) if queries.take(1) else vectors.where("false")
    asked = saved(asked.repartition("id").mapInPandas(walk, "id long, vector array<double>, cells binary"), "queries")
    parts = int(counts.sum()) // BLOCK_VECTORS + 1
    query_parts = asked.count() // BLOCK_QUERIES + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("q", F.pmod(F.xxhash64("id"), F.lit(query_parts)).cast("int")).withColumn("e", every(parts))
    right = entries.withColumn("e", F.pmod(F.xxhash64("vector"), F.lit(parts)).cast("int")).withColumn("q", every(query_parts))
    best = left.groupBy("q", "e").cogroup(right.groupBy("q", "e")).applyInPandas(
        lambda a, b: rank_block(a, b, k + 1) if len(a) and len(b) else pd.DataFrame({"query_id": [], "ids": [], "score": []}, dtype=object),
        "query_id long, ids array<long>, score double",
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = best.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
