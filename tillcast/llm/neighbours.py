"""Nearest vectors by collision counting over query-centred windows.

Vectors are scaled to length one and projected on ``PROJECTIONS`` random lines.  Each
line keeps its projections as one sorted array.  A query opens a window around its own
place on every line; a vector that falls into enough of these windows is verified with
its exact cosine.  Windows widen step by step (virtual rehashing, as in Huang et al.,
"Query-aware locality-sensitive hashing", 2015) until the verified neighbours are closer
than the radius that the windows stand for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.sources.raw import read_table

NEIGHBOURS = 5
PROJECTIONS = 96
#: Half a window's width for a radius, and the share of windows a vector must fall into.
WIDTH, COLLISIONS = 1.2, 0.7
#: Radii of the windows; where none of them is enough, all vectors are verified.
RADII = (0.3, 0.5, 0.7, 0.85, 1.0, 1.07, 1.14, 1.21)
#: Vectors and queries that meet in one task.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 1024


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, v)`` of all vectors that have a direction: not null, not zero, and without
    null, infinite or undefined components."""
    v = F.col(vector_col).cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).filter(
        "v IS NOT NULL").filter(~F.exists("v", bad) & F.exists("v", lambda x: x != 0))


def search(data: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> list[np.ndarray]:
    """Rows of ``data`` to verify for each query; ``own`` is the query's own row or -1.

    ``ranks`` holds each vector's place in every line's sorted array, so a window is a
    range of ranks and collisions are counted by comparing bytes.
    """
    lines = np.random.default_rng(7).standard_normal((data.shape[1], PROJECTIONS))
    places, centres = (data @ lines).T, (queries @ lines).T
    order = np.argsort(places, axis=1)
    kind = np.uint16 if len(data) < 1 << 16 else np.uint32
    ranks = np.empty(places.shape, kind)
    np.put_along_axis(ranks, order, np.arange(len(data), dtype=kind)[None], 1)
    placed = np.take_along_axis(places, order, 1)
    need, wanted = int(np.ceil(COLLISIONS * PROJECTIONS)), k + 1
    edge = lambda shift, side: np.array([np.searchsorted(line, at + shift, side) for line, at in
                                         zip(placed, centres)]).astype(kind)
    windows = [(r, edge(-WIDTH * r, "left"), edge(WIDTH * r, "right")) for r in RADII]
    out = []
    for q, vector in enumerate(queries):
        found = np.arange(len(data))
        for radius, low, high in windows:
            inside = (ranks - low[:, q, None]) < (high - low)[:, q, None]
            near = np.flatnonzero(inside.sum(0, dtype=np.uint8) >= need)
            if len(near) >= wanted:
                distance = np.sqrt(np.maximum(2 - 2 * (data[near] @ vector), 0))
                if np.partition(distance, wanted - 1)[wanted - 1] <= radius:
                    found = near
                    break
        out.append(found[found != own[q]])
    return out


def _block_search(k: int):
    def run(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(asked):
            for size in set(map(len, asked.v)) & set(map(len, rows.v)):
                mine, theirs = (x[x.v.map(len) == size] for x in (rows, asked))
                data, queries = np.stack(mine.v), np.stack(theirs.v)
                lengths, q_lengths = (np.sqrt((x * x).sum(1)) for x in (data, queries))
                ids, places = mine.id.to_numpy(), {i: n for n, i in enumerate(mine.id)}
                own = np.array([places.get(i, -1) for i in theirs.id])
                near = search(data / lengths[:, None], queries / q_lengths[:, None], own, k)
                for q, found in enumerate(near):
                    scores = data[found] @ queries[q] / (lengths[found] * q_lengths[q])
                    best = np.lexsort((ids[found], -scores))[:k]
                    out.append(pd.DataFrame({"query_id": theirs.id.iloc[q],
                                             "vec_id": ids[found][best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return run


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id",
            vector_col: str = "embedding", k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest cosines found for each query
    among all other vectors, ties to the smaller id.

    Vectors and queries meet in blocks of bounded size, and every block is searched.
    Vectors without a direction take no part; only vectors of equal size are compared.
    """
    data, asked = (usable(x, id_col, vector_col) for x in (vectors, queries))
    blocks = max(1, -(-data.count() // BLOCK_ROWS))
    asks = max(1, -(-asked.count() // BLOCK_QUERIES))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = data.select("id", "v", block(blocks).alias("b"), every(asks).alias("q"))
    asked = asked.select("id", "v", every(blocks).alias("b"), block(asks).alias("q"))
    found = data.groupBy("b", "q").cogroup(asked.groupBy("b", "q")).applyInPandas(
        _block_search(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"))
