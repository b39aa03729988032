"""Near copies among vectors, by tile products of int8 codes with rigorous error bounds.

Vectors are scaled to length one and rounded to int8 codes.  What rounding took away is
known exactly for each vector, so the product of two codes gives a lower and an upper bound
of the cosine.  Pairs whose upper bound is below the threshold are no links, those whose
lower bound reaches it are; only the few in between are computed in double precision.

Distinct vectors are dealt into cells around pivots, and cells into home blocks of bounded
size.  A vector visits every cell that can hold a partner: the distance to the boundary
between two cells bounds the distance to all vectors beyond it.  One task holds one home
block and multiplies it with its visitors as they stream in, so memory does not grow with
the data.  Clustered vectors visit few cells; for vectors without any structure every block
meets all others, which no exact method avoids.

Links are never listed pair by pair.  A home vector keeps a count, and each visitor passes on
at most one edge, which is enough to connect the groups.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.common import map_arrow, stored
from tillcast.llm.components import connected_components
from tillcast.sources.raw import read_table

THRESHOLD = 0.95
#: Vectors of a home block, visitors multiplied at a time, and pairs recomputed at a time.
BLOCK, VISITORS, PAIRS = 8192, 256, 1 << 15
#: Most pivots; cells beyond one block's size are split into several.
PIVOTS = 1024
#: Products of so many int8 values add up exactly in 32-bit floats.
EXACT = 1024
#: Far above the rounding errors of the bounds' own arithmetic.
SLACK = 1e-6

_CELLS = "node long, weight long, v {kind}, home int, visits array<int>"
_FOUND = "a long, b long, n_links long"


class Codes:
    """Unit vectors with their int8 codes, scales and rounding errors."""

    def __init__(self, vectors: np.ndarray):
        v = vectors / np.abs(vectors).max(1, keepdims=True)
        self.unit = v / np.sqrt((v * v).sum(1, keepdims=True))
        self.scale = np.abs(self.unit).max(1) / 127
        self.code = np.rint(self.unit / self.scale[:, None]).astype(np.int8)
        lost = self.unit - self.code * self.scale[:, None]
        self.error = np.sqrt((lost * lost).sum(1)) + SLACK

    def products(self, other: Codes) -> np.ndarray:
        """Exact products of all codes with those of ``other``."""
        parts = range(0, self.code.shape[1], EXACT)
        return sum(self.code[:, p:p + EXACT].astype(np.float32)
                   @ other.code[:, p:p + EXACT].astype(np.float32).T for p in parts)

    def links(self, other: Codes, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``self`` and of ``other`` whose cosine reaches the threshold."""
        about = self.products(other)
        about *= other.scale.astype(np.float32)
        most = other.error.max()
        least = (threshold - SLACK - self.error - most * (1 + self.error)) / self.scale
        a, b = np.nonzero(about >= least.astype(np.float32)[:, None])
        value = about[a, b] * self.scale[a]
        error = self.error[a] + other.error[b] * (1 + self.error[a]) + SLACK
        linked = value - error >= threshold
        open_ = np.flatnonzero(~linked & (value + error >= threshold))
        for k in range(0, len(open_), PAIRS):
            at = open_[k:k + PAIRS]
            linked[at] = (self.unit[a[at]] * other.unit[b[at]]).sum(1) >= threshold
        return a[linked], b[linked]


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a[i]`` and ``b[i]``; ``group`` names each row's smallest mate."""
    while True:
        a, b = group[a], group[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(group, up := group[group]):
            group[:] = up


def _matrix(column) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _visits(pivots: list[np.ndarray], threshold: float):
    """Arrow step: each vector's home cell and all cells that can hold a partner of it."""
    reach = np.sqrt(2 - 2 * threshold) + SLACK

    def step(batch):
        import pyarrow as pa

        homes, visits = np.zeros(batch.num_rows, np.int32), [None] * batch.num_rows
        column = batch.column(2)
        sizes = column.value_lengths().to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            cells = [i for i, p in enumerate(pivots) if len(p) == size]
            if not cells:  # vectors of a rare length share the first cell
                for i in rows:
                    visits[i] = [0]
                continue
            points = np.stack([pivots[i] for i in cells])
            near = Codes(_matrix(column.take(pa.array(rows)))).unit @ points.T
            best = near.argmax(1)
            apart = np.sqrt(((points[:, None] - points[None]) ** 2).sum(2))
            meets = near.max(1)[:, None] - near <= reach * apart[best] + SLACK
            homes[rows] = np.array(cells)[best]
            for i, cell in zip(rows, meets):
                visits[i] = [cells[c] for c in np.flatnonzero(cell)]
        return {**dict(zip(("node", "weight", "v"), batch.columns)), "home": homes,
                "visits": pa.array(visits, pa.list_(pa.int32()))}

    return step


def _block_links(threshold: float):
    """Arrow step over rows sorted by block and size, a block's home rows before its visitors."""
    def finish(nodes, group, counts):
        import pyarrow as pa

        away = np.flatnonzero(group != np.arange(len(group)))
        none = np.full(len(away), None)
        return pa.RecordBatch.from_pydict({
            "a": np.concatenate((nodes, nodes[away])),
            "b": pa.array([*[None] * len(nodes), *nodes[group[away]].tolist()], pa.int64()),
            "n_links": pa.array([*counts.tolist(), *none], pa.int64())})

    def run(batches):
        import pyarrow as pa

        block, waiting, home, nodes = None, [], None, None
        for batch in batches:
            key = np.stack([np.asarray(batch.column(0)), batch.column(4).value_lengths()], 1)
            key = np.column_stack((key, np.asarray(batch.column(1).cast(pa.int8()))))
            cuts = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
            for first, end in zip([0, *cuts], [*cuts, len(key)]):
                part = batch.slice(first, end - first)
                name, visitor = tuple(key[first][:2]), bool(key[first][2])
                if name != block:
                    if nodes is not None:
                        yield finish(nodes, group, counts)
                    block, waiting, home, nodes = name, [], None, None
                if not visitor:
                    waiting.append(part)
                    ids = np.concatenate([np.asarray(p.column(2)) for p in waiting])
                    nodes, group = ids, np.arange(len(ids))
                    counts = np.full(len(ids), -1)
                    continue
                if nodes is None:
                    continue  # nobody lives here who has this length
                if home is None:
                    home = Codes(np.concatenate([_matrix(p.column(4)) for p in waiting]))
                    waiting = []
                weights, guests = (np.asarray(part.column(i)) for i in (3, 2))
                vectors, edges = _matrix(part.column(4)), []
                for k in range(0, len(vectors), VISITORS):
                    a, b = Codes(vectors[k:k + VISITORS]).links(home, threshold)
                    if len(a):
                        counts += np.bincount(b, weights[k + a], len(nodes)).astype(np.int64)
                        new = np.concatenate(([True], a[1:] != a[:-1]))
                        host = b[new]
                        join_groups(group, np.repeat(host, np.diff(np.append(
                            np.flatnonzero(new), len(a)))), b)
                        edges.append((guests[k + a[new]], nodes[host]))
                if edges:
                    a, b = (np.concatenate(x) for x in zip(*edges))
                    yield pa.RecordBatch.from_pydict({
                        "a": a, "b": b, "n_links": pa.nulls(len(a), pa.int64())})
        if nodes is not None:
            yield finish(nodes, group, counts)

    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 threshold: float = THRESHOLD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every row.

    ``n_links`` counts the other rows whose vector has a cosine of at least ``threshold``,
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks the row that
    has it.  Null and zero vectors, and those with null, infinite or undefined components,
    link with nothing, and only vectors of equal length are compared.  Equal vectors are
    compared once, however many rows hold them.
    """
    v = F.col(vector_col)
    if vectors.schema[vector_col].dataType.simpleString() != "array<float>":
        v = v.cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce(~F.exists("v", bad) & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).select(
        "id", "v", F.when(usable, F.xxhash64("v")).alias("k"), F.xxhash64(F.lit(1), "v").alias("m"))
    distinct = rows.filter("k IS NOT NULL").groupBy("k", "m").agg(
        F.first("v").alias("v"), F.min("id").alias("least"), F.count("*").alias("weight"))
    nodes = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")
    found = stored(_links(nodes, threshold), "vector-links")

    counts = found.filter("b IS NULL").select(F.col("a").alias("node"), "n_links")
    parts = connected_components(found.filter("b IS NOT NULL").select("a", "b"))
    groups = nodes.select("node", "k", "m", "least").join(counts, "node").join(
        parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    result = groups.join(least, "component").select("k", "m", "n_links", "component_id")
    return rows.select("id", "k", "m").join(result, ["k", "m"], "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links(nodes: DataFrame, threshold: float) -> DataFrame:
    """``(a, b, n_links)``: edges that connect all links, and a row without ``b`` per node."""
    n = nodes.count()
    chosen = nodes.orderBy(F.xxhash64("k"), "m").select("v").limit(min(PIVOTS, -(-n // BLOCK)))
    pivots = [Codes(np.array([r.v], float)).unit[0] for r in chosen.collect()]
    kind = nodes.schema["v"].dataType.simpleString()
    cells = stored(map_arrow(nodes.select("node", "weight", "v"), _visits(pivots, threshold),
                             _CELLS.format(kind=kind)), "vector-cells")

    sizes = dict(cells.groupBy("home").count().collect())  # one row per pivot at most
    blocks = {c: -(-k // BLOCK) for c, k in sizes.items()}
    first = dict(zip(blocks, np.cumsum([0, *blocks.values()]).tolist()))
    total = sum(blocks.values())
    if not total:
        return nodes.sparkSession.createDataFrame([], _FOUND)
    table = lambda d: F.create_map(*[F.lit(x).cast("int") for pair in d.items() for x in pair])
    own = F.try_element_at(table(first), F.col("home")) + F.pmod(
        F.xxhash64("node"), F.try_element_at(table(blocks), F.col("home"))).cast("int")
    begin, many = (F.try_element_at(table(d), F.col("cell")) for d in (first, blocks))
    row = ["node", "weight", "v"]
    at_home = cells.select(own.alias("block"), F.lit(False).alias("visitor"), *row)
    visiting = cells.select(F.explode("visits").alias("cell"), *row).select(
        F.explode(F.sequence(begin, begin + many - 1)).alias("block"),
        F.lit(True).alias("visitor"), *row)
    dealt = at_home.union(visiting).repartitionByRange(total, "block").sortWithinPartitions(
        "block", F.size("v"), "visitor")
    return dealt.mapInArrow(_block_links(threshold), _FOUND)


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of links and group of every embedding, by a cosine of 0.95 or more."""
    return near_vectors(read_table(spark, source_dir, "embeddings"))
