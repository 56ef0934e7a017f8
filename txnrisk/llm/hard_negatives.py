"""Hard negatives: for an anchor and a positive, the best rows of another label that score clearly lower.

Anchors are clustered by direction. By the angle to a cluster's centre, a vector's
inner product with any member is bounded: its length times the cosine of that angle
less the cluster's own width. Each cluster's candidates are sorted by this bound
once, and all members walk the shared list together. A member stops as soon as the
bound is below what it still needs, which certifies that nothing further down counts.

Two walks are needed: one for the positives (the best rows of the anchor's label),
one for the negatives within the band of scores that each positive allows. What a
query needs at least is known before the walk, from its band and from a sample of
rows; rows that no member of a cluster can need are not sent to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.nearest_neighbours import fit_codebook, nearest_centroid
from txnrisk.llm.sampling import hash_sample
from txnrisk.llm.tables import forget, saved
from txnrisk.sources.tables import read_table

#: Anchors to fit the clusters on, and rows that give a first bound of what a query needs.
FIT_ROWS, SAMPLE_ROWS = 5_000, 2_000
CLUSTERS = 8
#: Queries and listed vectors that meet in one task.
BLOCK_QUERIES, BLOCK_VECTORS = 4_000, 25_000
#: Vectors that are scored at once.
STEP = 512
#: Room for rounding in angles and lengths.
SLACK = 1e-6

VECTOR = "id long, label string, vector array<double>"
QUERY = "anchor long, positive long, label string, vector array<double>, low double, high double"
FOUND = "anchor long, positive long, id long, score double"
FOUND_TYPES = pa.schema([("anchor", pa.int64()), ("positive", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])


def matrix(vectors) -> np.ndarray:
    return np.array(list(vectors), float).reshape(len(vectors), -1)


def directions(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((rows**2).sum(axis=1))
    return rows / np.where(lengths > 0, lengths, 1)[:, None], lengths


def angles(units: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(units @ centres.T, -1, 1))


class Best:
    """The ``k`` best rows found so far for each of many queries; equal scores go to the smaller id."""

    def __init__(self, need: np.ndarray, k: int):
        self.need, self.k = need.copy(), k
        self.query, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = np.r_[self.query, query], np.r_[self.id, ids], np.r_[self.score, scores]
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        begins = np.searchsorted(query, query)
        place = np.arange(len(query)) - begins
        last = place == self.k - 1
        self.need[query[last]] = scores[last]
        kept = place < self.k
        self.query, self.id, self.score = query[kept], ids[kept], scores[kept]


def score_step(asked: pd.DataFrame, anchors: np.ndarray, owner: np.ndarray, listed: pd.DataFrame, best: Best, same_label: bool, at: np.ndarray) -> None:
    """Score some listed vectors for the queries ``at`` and keep what lies in their bands."""
    used, own = np.unique(owner[at], return_inverse=True)
    scores = (anchors[used] @ matrix(listed["vector"]).T)[own]
    ids = listed["id"].to_numpy()
    fits = (scores >= best.need[at, None]) & (scores <= asked["high"].to_numpy()[at, None]) & (ids != asked["anchor"].to_numpy()[at, None])
    fits &= (listed["label"].to_numpy() == asked["label"].to_numpy()[at, None]) == same_label
    query, column = np.nonzero(fits)
    if len(query):
        best.add(at[query], ids[column], scores[query, column])


def walk_list(asked: pd.DataFrame, lists: Iterator[pd.DataFrame], k: int, same_label: bool) -> pd.DataFrame:
    """Walk a list sorted by falling bound until no query can need what is left of it."""
    _, first, owner = np.unique(asked["anchor"], return_index=True, return_inverse=True)
    anchors = matrix(asked["vector"].iloc[first])
    lengths = directions(anchors)[1][owner]
    best = Best(asked["low"].to_numpy(), k)
    for listed in lists:
        for start in range(0, len(listed), STEP):
            step = listed.iloc[start : start + STEP]
            reach = lengths * step["bound"].iloc[0]
            at = np.flatnonzero(reach + SLACK * (1 + np.abs(reach)) >= best.need)
            if not len(at):
                break
            score_step(asked, anchors, owner, step, best, same_label, at)
    found = asked[["anchor", "positive"]].iloc[best.query].reset_index(drop=True)
    return found.assign(id=best.id, score=best.score)


def walk_groups(batches: Iterator[pa.RecordBatch], k: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by cluster, block and part: first a group's queries, then its list."""
    keys = ["cluster", "block", "part"]

    def pieces() -> Iterator[tuple[tuple, bool, pd.DataFrame]]:
        for batch in batches:
            rows = batch.to_pandas()
            for key, piece in rows.groupby([*keys, "is_listed"], sort=False):
                yield key[:3], key[3], piece

    def result(asked: list[pd.DataFrame], lists: Iterator[pd.DataFrame]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pandas(walk_list(pd.concat(asked, ignore_index=True), lists, k, same_label), FOUND_TYPES)

    stream = pieces()
    ahead = next(stream, None)
    while ahead is not None:
        key, asked = ahead[0], []
        while ahead is not None and ahead[0] == key and not ahead[1]:
            asked.append(ahead[2])
            ahead = next(stream, None)

        def rest() -> Iterator[pd.DataFrame]:
            nonlocal ahead
            while ahead is not None and ahead[0] == key:
                yield ahead[2]
                ahead = next(stream, None)

        lists = rest()
        if asked:
            yield result(asked, lists)
        for _ in lists:
            pass


def search_bands(queries: DataFrame, vectors: DataFrame, centres: np.ndarray, sample: pd.DataFrame, n_vectors: int, k: int, same_label: bool) -> DataFrame:
    """(anchor, positive, id, score, rank): each query's ``k`` best vectors in its band of scores.

    ``same_label`` says whether they must have the anchor's label or must not.
    """

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for asked in frames:
            if not len(asked):
                continue
            rows = matrix(asked["vector"])
            units, lengths = directions(rows)
            best, at = Best(asked["low"].to_numpy(), k), np.arange(len(asked))
            for start in range(0, len(sample), STEP):
                score_step(asked, rows, at, sample.iloc[start : start + STEP], best, same_label, at)
            apart = angles(units, centres)
            cluster = apart.argmin(axis=1)
            need = np.where(lengths > 0, best.need / np.where(lengths > 0, lengths, 1), -np.inf)
            yield asked.assign(low=best.need, cluster=cluster, width=apart[at, cluster], least=need)

    placed = saved(queries.where("low <= high").mapInPandas(place, f"{QUERY}, cluster int, width double, least double"), "anchor-queries")
    clusters = placed.groupBy("cluster").agg(F.max("width").alias("width"), F.min("least").alias("least"), F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("blocks"))
    shape = clusters.toPandas()  # a row per cluster
    parts = -(-n_vectors // BLOCK_VECTORS)

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for listed in frames:
            if not len(listed) or not len(shape):
                continue
            units, lengths = directions(matrix(listed["vector"]))
            inside = np.maximum(angles(units, centres[shape["cluster"]]) - shape["width"].to_numpy() - SLACK, 0)
            bound = lengths[:, None] * np.cos(inside)
            least = shape["least"].to_numpy()
            row, column = np.nonzero(bound + SLACK * (1 + np.abs(bound)) >= least - SLACK * np.where(np.isfinite(least), np.abs(least), 0))
            yield listed.iloc[row].assign(cluster=shape["cluster"].to_numpy()[column], blocks=shape["blocks"].to_numpy()[column], bound=bound[row, column])

    routed = vectors.mapInPandas(route, f"{VECTOR}, cluster int, blocks int, bound double")
    no = F.lit(0)  # fills the columns of the other kind of row: nulls would turn ids into floating-point numbers
    listed = routed.select(
        "cluster", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), F.lit(True).alias("is_listed"),
        "bound", "id", "label", "vector", no.cast("long").alias("anchor"), no.cast("long").alias("positive"), no.cast("double").alias("low"), no.cast("double").alias("high"),
    )
    block = F.pmod(F.xxhash64("anchor"), F.col("blocks")).cast("int").alias("block")
    asked = placed.join(F.broadcast(clusters.select("cluster", "blocks")), "cluster").select(
        "cluster", block, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(False).alias("is_listed"),
        no.cast("double").alias("bound"), no.cast("long").alias("id"), "label", "vector", "anchor", "positive", "low", "high",
    )
    groups = ["cluster", "block", "part"]
    met = asked.union(listed).repartition(*groups).sortWithinPartitions(*groups, "is_listed", F.desc("bound"))
    found = met.mapInArrow(lambda batches: walk_groups(batches, k, same_label), FOUND)
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    best = saved(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "anchor-found")
    forget(placed)
    return best


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are its best rows by inner product with the same label. The
    negatives of a pair are the best rows of another label whose score is ``low`` to
    ``high`` percent of the positive's; equal scores go to the smaller id. Pairs without
    negatives give no row.

    Vectors hold whole numbers, and inner products are exact up to 2^53. Rows with a null
    id, label or vector, with a null or non-finite component, or with a vector of another
    length than most take no part; of rows that share an id the smallest vector counts.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(finite)
    rows = rows.groupBy("id").agg(F.min(F.struct("vector", "label", "is_anchor")).alias("r")).select("id", "r.*")
    width = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    table = saved(rows.where(F.size("vector") == F.lit(width)), "anchor-vectors")
    vectors, anchors = table.select("id", "label", "vector"), table.where("is_anchor")
    n_vectors = vectors.count()

    fit = hash_sample(anchors, "id", FIT_ROWS).orderBy("id").toPandas()
    sample = hash_sample(vectors, "id", SAMPLE_ROWS).orderBy("id").toPandas()
    if not len(fit):
        fit = pd.DataFrame({"vector": [np.ones(width or 1)]})
    centres = directions(fit_codebook(directions(matrix(fit["vector"]))[0], CLUSTERS))[0]

    asked = anchors.select(F.col("id").alias("anchor"), F.lit(0).cast("long").alias("positive"), "label", "vector", F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    best = search_bands(asked, vectors, centres, sample, n_vectors, positives, True)
    pairs = best.select("anchor", F.col("id").alias("positive"), F.col("score").cast("long").alias("positive_score"))
    band = [F.ceil(F.col("positive_score") * low / 100).cast("double").alias("low"), F.floor(F.col("positive_score") * high / 100).cast("double").alias("high")]
    asked = pairs.join(anchors, F.col("anchor") == F.col("id")).select("anchor", "positive", "label", "vector", *band)
    worse = search_bands(asked, vectors, centres, sample, n_vectors, negatives, False)
    return worse.join(pairs, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").cast("long").alias("negative_score")
    )


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every 50th embedding. Every 7th label is shifted, so that close rows of another label exist."""
    rows = read_table(spark, data_dir, "embeddings")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x * 256).cast("double")))
    return mine_hard_negatives(rows.select("vec_id", shifted.alias("label"), whole.alias("embedding")), F.col("vec_id") % 50 == 0)
