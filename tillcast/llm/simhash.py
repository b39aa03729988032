"""Near-duplicate texts by SimHash fingerprints and covering bit masks.

A text's fingerprint has 64 bits: bit *i* is 1 when it is set in over half of the
hashes of the text's word shingles.  Two texts link when their fingerprints differ
in at most ``radius`` bits.  The masks of :func:`covering_masks` cover that radius
(Pagh, "Locality-sensitive hashing without false negatives", 2016): for any choice of
at most ``radius`` differing bits some mask leaves out all of them, so every pair
within the radius meets in some table and no link is lost.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.common import map_arrow, stored, texts_of, word_pieces
from tillcast.llm.components import connected_components
from tillcast.sources.raw import read_table

#: Buckets above this size are split again by equal parts of the fingerprint.
SPLIT_ABOVE = 2048

_BYTE_BITS = np.array([[v >> b & 1 for b in range(8)] for v in range(256)])


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """The 2^(radius+1) - 1 masks for ``radius``, as unsigned integers.

    Each bit position gets a non-zero vector of radius + 1 binary digits, and each
    mask keeps the positions whose vector has an odd product with the mask's own
    vector.  At most ``radius`` vectors always have a common even partner.
    """
    size = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(bits) if ((1 + i % size) & v).bit_count() % 2)
            for v in range(1, size + 1)]


def fingerprint(raw: bytes | None, shingle: int = 3) -> int:
    """Fingerprint of one UTF-8 text (A-Z lower-cased, words between white space).

    Fewer words than a shingle: the whole sequence is hashed; no words: zero.
    """
    counts, total, tail, digest = np.zeros((8, 256)), 0, [], xxhash.xxh64_intdigest
    pieces = word_pieces((raw or b"").lower())
    for words in pieces:
        words = tail + words
        tail = words[len(words) - shingle + 1:] if len(words) >= shingle else words
        if len(words) < shingle:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        spans = zip(starts[:len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)
        for k, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            counts[k] += np.bincount(column, minlength=256)
        total += len(hashes)
    if not total:
        return digest(b" ".join(tail), 42) if tail else 0
    ones = (counts @ _BYTE_BITS).reshape(64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3, more: tuple[str, ...] = ()) -> DataFrame:
    """``(id, fp)`` of every text; ``fp`` holds the 64 bits as a signed long.  Columns of
    longs named in ``more`` are passed on."""
    def step(batch):
        raw = batch.column(1).to_pylist()
        fps = np.array([fingerprint(x, shingle) for x in raw], np.uint64)
        passed = {c: batch.column(2 + k) for k, c in enumerate(more)}
        return {"id": batch.column(0), "fp": fps.view(np.int64), **passed}

    return map_arrow(texts_of(docs, id_col, text_col, *more), step,
                     ", ".join(f"{c} long" for c in ("id", "fp", *more)))


def _near(fps: np.ndarray, nodes: np.ndarray, radius: int, out: list) -> None:
    """Append (node, smallest node) arrays that connect all links among distinct fingerprints."""
    order = np.argsort(nodes)
    fps, nodes = fps[order], nodes[order]
    alive = np.arange(len(fps))
    while len(alive) > 1:
        first, frontier, alive = alive[0], [alive[0]], alive[1:]
        while frontier and len(alive):
            close = np.bitwise_count(fps[alive] ^ fps[frontier.pop()]) <= radius
            if close.any():
                found, alive = alive[close], alive[~close]
                frontier.extend(found)
                out.append((nodes[found], np.full(len(found), nodes[first])))


def _bucket_links(radius: int):
    """Arrow step over rows sorted by bucket: links within each bucket, connected
    as trees instead of all pairs."""
    parts = [np.uint64(sum(1 << b for b in range(64) if b * (radius + 1) // 64 == p))
             for p in range(radius + 1)]

    def links(fps, nodes, out):
        if len(fps) <= SPLIT_ABOVE:
            return _near(fps, nodes, radius, out)
        for part in parts:  # a pair within the radius agrees on one of radius + 1 parts
            order = np.argsort(fps & part)
            cuts = np.flatnonzero(np.diff(fps[order] & part)) + 1
            for group in np.split(order, cuts):
                if len(group) > 1:
                    _near(fps[group], nodes[group], radius, out)

    def run(batches):
        import pyarrow as pa

        kept = [np.empty(0, np.int64)] * 4
        for batch in _with_end(batches):
            if batch is not None:
                new = [np.asarray(c) for c in batch.columns]
                kept = [np.concatenate(x) for x in zip(kept, new)]
            tables, keys, fps, nodes = kept
            if not len(keys):
                continue
            cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(tables) != 0)) + 1
            bounds = np.concatenate(([0], cuts, [len(keys)] if batch is None else []))
            bounds = bounds.astype(np.int64)
            out, unsigned = [], fps.view(np.uint64)
            for a, b in zip(bounds[:-1], bounds[1:]):
                if b - a > 1:
                    links(unsigned[a:b], nodes[a:b], out)
            kept = [x[bounds[-1]:] for x in kept]
            if out:
                a, b = (np.concatenate(x) for x in zip(*out))
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return run


def _with_end(batches):
    yield from batches
    yield None


def fingerprint_links(fps: DataFrame, radius: int = 3) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints within ``radius`` bits.

    ``fps(fp long, node long)`` holds each distinct fingerprint once, so copies of a
    text, however many, weigh as one row.
    """
    tables = [F.struct(F.lit(k).cast("long").alias("t"),
                       F.col("fp").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("k"))
              for k, m in enumerate(covering_masks(radius))]
    rows = fps.select(F.explode(F.array(*tables)).alias("x"), "fp", "node")
    return (rows.select("x.t", "x.k", "fp", "node").repartition("t", "k")
            .sortWithinPartitions("t", "k").mapInArrow(_bucket_links(radius), "a long, b long"))


def _grouped(marked: DataFrame, radius: int) -> DataFrame:
    """Add ``group``, a fingerprint that all linked texts share, to rows with ``fp``.

    Fingerprints are the nodes, so missing or repeated ids do not touch the groups.
    """
    nodes = marked.select("fp").distinct().withColumn("node", F.col("fp"))
    parts = connected_components(fingerprint_links(nodes, radius))
    return marked.join(parts, marked["fp"] == parts["node"], "left").select(
        *marked.columns, F.coalesce("component", "fp").alias("group"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per text: ``(doc_id, fingerprint, component_id)``.

    ``fingerprint`` is written as 16 hex digits.  ``component_id`` is the smallest id
    reachable over links, a text's own id included; it is null where no text of the group
    has an id.  Null and empty texts have the fingerprint zero and link like any other.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = _grouped(marked.groupBy("fp").agg(F.min("id").alias("least")), radius)
    least = nodes.groupBy("group").agg(F.min("least").alias("component_id"))
    groups = nodes.join(least, "group").select("fp", "component_id")
    return marked.join(groups, "fp").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id")


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and group of every document: three-word shingles, three bits."""
    return near_duplicates(read_table(spark, source_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of each group, all columns unchanged: the one with the smallest ``doc_id``.

    A row without an id stays only if no row of its group has one.  Of rows that repeat
    with the same id and text, one stays.
    """
    text_mark = lambda text: F.xxhash64(text.cast("binary"))
    texts = docs.select("doc_id", "text", text_mark(F.col("text")).alias("mark"))
    marked = stored(fingerprints(texts, more=("mark",)), "fingerprints")
    rows = _grouped(marked.groupBy("fp", "id", "mark").count(), radius=3)
    first = F.min(F.struct(F.col("id").isNull().alias("bare"), "id", "mark", "count"))
    keep = rows.groupBy("group").agg(first.alias("x")).select(
        F.col("x.id").alias("kept_id"), F.col("x.mark").alias("kept_mark"),
        F.col("x.count").alias("kept_count"))
    keep = stored(keep, "kept-documents")

    def rows_of(chosen: DataFrame) -> DataFrame:
        same = (docs["doc_id"].eqNullSafe(chosen["kept_id"])
                & (text_mark(docs["text"]) == chosen["kept_mark"]))
        return docs.join(chosen, same, "left_semi")

    repeated = rows_of(keep.filter("kept_count > 1")).dropDuplicates(["doc_id", "text"])
    return rows_of(keep.filter("kept_count = 1")).union(repeated)
