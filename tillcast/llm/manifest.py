"""A Merkle manifest of a dataset, and proofs that single rows belong to it.

Every row is a leaf.  The leaves of one source form a tree in which every three neighbours
have one parent, and the sources' roots form one more tree.  Trees are written as postorder
append logs: a node is appended as soon as its last child is there.  Where a node stands then
follows from the sizes of the subtrees before it (:func:`position`), so a proof finds the
siblings of a leaf without searching.

A log is cut into aligned blocks of ``3 ** BAND`` leaves.  Each is built by one task, and the
blocks' own top nodes are the leaves of the next band.  No task holds more than one block,
however many rows a source has.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.common import shuffle_width, stored

RUN = 3
#: Levels of one block, which thus holds up to 2187 leaves.
BAND = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_HEX = 64
_PATH = "array<struct<before: string, after: string>>"
_LOG = "block long, start long, leaves long, total long, log binary"


def leaf_hash(*fields: Column) -> Column:
    """Digest of a row: each value with its length in bytes, ``-`` where it is null."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in text]), 256)


def position(level: np.ndarray, number: np.ndarray, leaves: int) -> np.ndarray:
    """Place in the log of node ``number`` of ``level`` in a tree over ``leaves`` leaves.

    A full subtree is complete with its last leaf, before which stand all earlier leaves
    and the parents that these completed.  The nodes that lack leaves follow at the end,
    lowest level first.
    """
    level, number = np.broadcast_arrays(level, number)
    width = RUN ** level
    full = (number + 1) * width <= leaves
    last = np.where(full, (number + 1) * width - 1, leaves)
    before, power, lacking = last.copy(), RUN, np.zeros_like(last)
    for k in range(1, BAND + 1):
        before += last // power
        lacking += (leaves % power != 0) & (k < level)
        power *= RUN
    return before + np.where(full, level, lacking)


def _height(leaves: int, total: int) -> int:
    """Levels above the leaves of a block: up to one node, or a whole band where the tree
    has further blocks."""
    if total > RUN ** BAND:
        return BAND
    height = 0
    while RUN ** height < leaves:
        height += 1
    return height


def append_log(leaves: list[bytes], height: int) -> bytes:
    """The digests of a tree's nodes, one after another, in the order of their completion."""
    log: list[bytes] = []
    waiting: list[list[bytes]] = [[] for _ in range(height + 1)]

    def append(level: int, digest: bytes) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if len(waiting[level]) == RUN and level < height:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = b"".join(waiting[level]), []
        append(level + 1, sha256(run).hexdigest().encode())

    for digest in leaves:
        append(0, digest)
    for level in range(height):
        if waiting[level]:
            close(level)
    return b"".join(log)


def _blocks(batches):
    """Rows sorted by block, as one table per block."""
    import pyarrow as pa

    held: list = []
    for batch in batches:
        block = np.asarray(batch.column(0))
        cuts = np.flatnonzero(block[1:] != block[:-1]) + 1
        for first, end in zip([0, *cuts], [*cuts, len(block)]):
            if held and held[0].column(0)[0].as_py() != block[first]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(first, end - first))
    if held:
        yield pa.Table.from_batches(held)


def _build(batches):
    """Arrow step over ``(block, number, start, total, digest)``: the log of each block."""
    import pyarrow as pa

    for part in _blocks(batches):
        leaves, total = [d.encode() for d in part["digest"].to_pylist()], part["total"][0].as_py()
        yield pa.RecordBatch.from_pydict({
            "block": [part["block"][0].as_py()], "start": [part["start"][0].as_py()],
            "leaves": [len(leaves)], "total": [total],
            "log": [append_log(leaves, _height(len(leaves), total))]})


def _extract(batches):
    """Arrow step over the log of each block and then its leaves: the siblings of each leaf
    and its ancestors, level by level, and the roots."""
    import pyarrow as pa

    for part in _blocks(batches):
        head = part.slice(0, 1).select(["leaves", "total", "log", "above", "subroot", "root"])
        leaves, total, log, above, subroot, root = (c[0].as_py() for c in head.columns)
        number = part["number"].to_numpy()[1:].astype(np.int64) % RUN ** BAND
        n, before, after = len(number), [], []
        for level in range(_height(leaves, total)):
            own, count = number // RUN ** level, -(-leaves // RUN ** level)
            first = own - own % RUN
            for k in range(RUN):
                at = position(level, np.minimum(first + k, count - 1), leaves) * _HEX
                known = (first + k < count) & (first + k != own)
                digests = [log[p:p + _HEX].decode() if x else "" for p, x in
                           zip(at.tolist(), known.tolist())]
                earlier = (first + k < own).tolist()
                for side, mine in ((before, earlier), (after, [not e for e in earlier])):
                    if not k:
                        side.append([""] * n)
                    side[-1] = [x + d if m else x for x, d, m in zip(side[-1], digests, mine)]
        for level in above:
            before.append([level["before"]] * n)
            after.append([level["after"]] * n)
        flat = [pa.array([x for row in zip(*side) for x in row], pa.string())
                for side in (before, after)]
        ends = np.arange(n + 1, dtype=np.int32) * len(before)
        yield pa.RecordBatch.from_pydict({
            "data": part["data"].slice(1).combine_chunks(),
            "path": pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
                flat, ["before", "after"])),
            "subroot": pa.array([subroot] * n, pa.string()),
            "root": pa.array([root] * n, pa.string())})


def numbered(df: DataFrame, tree: str, *order: str) -> DataFrame:
    """Add ``number``, the place of a row among those of its ``tree`` in the given order,
    ``total``, the tree's number of rows, and ``start``, a number that names the tree.

    Rows are sorted over all tasks.  Only the count of each tree in each part is put in
    line, so one tree may hold most rows.
    """
    rows = stored(df.repartitionByRange(shuffle_width(df.sparkSession), tree, *order)
                  .sortWithinPartitions(tree, *order)
                  .withColumn("row", F.monotonically_increasing_id()), "manifest-rows")
    part = F.shiftright("row", 33)
    counts = rows.groupBy(F.col(tree).alias("of"), part.alias("part")).agg(
        F.count("*").alias("n"), F.min("row").alias("first"))
    earlier = Window.partitionBy("of").orderBy("part")
    starts = counts.select(
        "of", "part", (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"),
        F.min("first").over(Window.partitionBy("of")).alias("start"),
        F.sum("n").over(Window.partitionBy("of")).alias("total"))
    return rows.join(starts, rows[tree].eqNullSafe(starts["of"]) & (part == starts["part"])).select(
        *df.columns, (F.col("row") + F.col("shift")).alias("number"), "total", "start")


def _by_block(rows: DataFrame) -> DataFrame:
    """Rows of one block side by side, those without a number first."""
    return rows.repartition(shuffle_width(rows.sparkSession), "block").sortWithinPartitions(
        "block", "number")


def _block() -> Column:
    """A tree has no more blocks than rows, so the sum names one block among all trees'."""
    return F.expr(f"start + number DIV {RUN ** BAND}").alias("block")


def _build_trees(nodes: DataFrame) -> tuple[list, DataFrame]:
    """Write the logs of some trees, band by band.

    ``nodes(start, number, total, digest, data)`` are their leaves.  Returns each band's
    nodes and logs, and the top of every tree as ``(band, block, start, digest)``.
    """
    bands, tops = [], []
    while True:
        log = stored(_by_block(nodes.select(_block(), "number", "start", "total", "digest"))
                     .mapInArrow(_build, _LOG), "manifest-log")
        bands.append((nodes, log))
        top = log.select("block", "start", "total", F.expr(
            f"right(CAST(log AS STRING), {_HEX})").alias("digest"))
        more = F.col("total") > RUN ** BAND
        tops.append(top.filter(~more).select(F.lit(len(bands) - 1).alias("band"), "block", "start",
                                             "digest"))
        if (rest := top.filter(more)).isEmpty():
            return bands, reduce(DataFrame.union, tops)
        nodes = rest.select("start", (F.col("block") - F.col("start")).alias("number"),
                            F.ceil(F.col("total") / RUN ** BAND).alias("total"), "digest",
                            F.struct("block").alias("data"))


def _follow(bands: list, upper: DataFrame) -> DataFrame:
    """``(data, path, subroot, root)`` of all leaves.  ``upper(band, block, above, subroot,
    root)`` says how the top of every tree goes on."""
    rows = None
    for band, (nodes, log) in reversed(list(enumerate(bands))):
        up = upper.filter(F.col("band") == band).drop("band")
        if rows is not None:
            up = up.union(rows.select("data.block", "path", "subroot", "root"))
        data = nodes.schema["data"].dataType
        heads = log.join(up, "block").select(
            "block", F.lit(None).cast("long").alias("number"), "leaves", "total", "log", "above",
            "subroot", "root", F.lit(None).cast(data).alias("data"))
        members = nodes.select(_block(), "number", *[
            F.lit(None).cast(heads.schema[c].dataType).alias(c) for c in heads.columns[2:8]], "data")
        rows = _by_block(heads.union(members)).mapInArrow(
            _extract, f"data {data.simpleString()}, path {_PATH}, subroot string, root string")
    return rows


def memberships(leaves: DataFrame, tree: str, order: str, digest: str) -> DataFrame:
    """Add ``path``, ``subroot`` and ``root`` to rows with a digest.

    Each value of ``tree``, null included, is one tree over its rows in the given order;
    equal places are ordered by digest.  The trees' own roots, ordered by ``tree``, form
    the last tree.  ``path`` holds, level by level, the digests before and after a row's
    ancestor among the up to three nodes with the same parent.
    """
    rows = numbered(leaves, tree, order, digest)
    data = F.struct(*leaves.columns).alias("data")
    bands, tops = _build_trees(rows.select("start", "number", "total", F.col(digest).alias("digest"),
                                           data))
    names = rows.filter("number = 0").select("start", F.col(tree).alias("name"))
    forest = numbered(tops.join(names, "start").select(
        F.lit(0).alias("all"), "name", "band", "block", "digest"), "all", "name")
    last, root = _build_trees(forest.select("start", "number", "total", "digest", F.struct(
        "band", "block", "digest").alias("data")))
    ended = root.select("band", "block", F.array().cast(_PATH).alias("above"),
                        F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    upper = _follow(last, ended).select("data.band", "data.block", F.col("path").alias("above"),
                                        F.col("data.digest").alias("subroot"), "root")
    return _follow(bands, upper).select("data.*", "path", "subroot", "root")


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, digest, lambda x, level: F.sha2(
        F.concat(level["before"], x, level["after"]), 256))


def verify_documents(docs: DataFrame, received: str = "text") -> DataFrame:
    """Prove every row of ``docs`` against the manifest of all of them.

    ``received`` names the column with the text as it arrived; the manifest is built from
    ``text``.  Returns ``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)``:
    the digests of the row, its source and the dataset, a digest of all siblings on the
    path, the root that the received row leads to, and whether it is the dataset's.  Rows
    that repeat are leaves of their own.
    """
    seen = [F.col(received if f == "text" else f) for f in FIELDS]
    leaves = docs.select("doc_id", "source", leaf_hash(*map(F.col, FIELDS)).alias("leaf"),
                         leaf_hash(*seen).alias("received"))
    siblings = F.transform("path", lambda x: F.concat(x["before"], x["after"]))
    return memberships(leaves, "source", "doc_id", "leaf").select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded(F.col("received"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
