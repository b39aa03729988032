"""Benchmark passages in training texts.

Benchmark items are cut into windows of consecutive normalised words.  The windows'
hashes are broadcast as one sorted set, every text is scanned against it, and each hit
is verified word by word.  The set holds a bounded amount of benchmark text; for a larger
benchmark each text is scanned against several sets, one after another in the same task.
"""

from __future__ import annotations

import pickle
import re
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.common import (PLAIN_WORDS, map_arrow, text_mark, texts_of, without_rows,
                                 without_words, word_pieces)
from tillcast.sources.raw import read_table

WINDOW = 13
#: Bytes of benchmark text in one broadcast set.
SLICE_BYTES = 16 << 20
#: Words that are scanned at a time, unless one text has more.
BLOCK = 1 << 20

PLAIN_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BASE = 0x9E3779B97F4A7C15
_HITS = "id long, mark long, n_words long, items array<long>, spans array<struct<first:int,last:int>>"


class WindowIndex:
    """All windows of some benchmark items; shorter items are one window each."""

    def __init__(self, items: list[tuple[int | None, bytes]], window: int = WINDOW):
        self.ids: dict[bytes, int] = {}
        tokens, found = [np.zeros(1, np.int32)], {}
        at = 1
        for item, raw in items:
            words = raw.translate(PLAIN_WORDS).split()
            codes = [self.ids.setdefault(w, len(self.ids) + 1) for w in words]
            size = min(window, len(codes))
            for p in range(len(codes) - size + 1 if size else 0):
                start, owners = found.setdefault(tuple(codes[p:p + size]), (at + p, set()))
                if item is not None:
                    owners.add(item)
            tokens.append(np.array(codes, np.int32))
            at += len(codes)
        self.tokens = np.concatenate(tokens)
        self.by_size = {}
        for size in {len(k) for k in found}:
            mine = [v for k, v in found.items() if len(k) == size]
            starts = np.array([v[0] for v in mine])
            hashes = self.hashes(self.tokens, starts, size)
            order = np.argsort(hashes, kind="stable")
            self.by_size[size] = hashes[order], starts[order], [sorted(mine[i][1]) for i in order]

    @classmethod
    def from_parts(cls, parts: dict) -> WindowIndex:
        """An index from the ``vars`` of another one, the form that is broadcast."""
        index = cls.__new__(cls)
        vars(index).update(parts)
        return index

    @staticmethod
    def hashes(tokens: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        total = np.zeros(len(starts), np.uint64)
        for k in range(size):
            total = (total + tokens[starts + k].astype(np.uint64)) * np.uint64(_BASE)
            total ^= total >> np.uint64(29)
        return total

    def hits(self, tokens: np.ndarray):
        """(start, size, item lists) of all occurrences; zero stands for unknown words."""
        unknown = np.concatenate(([0], np.cumsum(tokens == 0)))
        for size, (hashes, at, owners) in self.by_size.items():
            starts = np.flatnonzero(unknown[size:] == unknown[:-size])
            mine = self.hashes(tokens, starts, size)
            low = np.searchsorted(hashes, mine)
            high = np.searchsorted(hashes, mine, "right")
            starts, low, high = (x[high > low] for x in (starts, low, high))
            while len(starts):  # more than one step only where hashes collide
                same = np.ones(len(starts), bool)
                for k in range(size):
                    same &= tokens[starts + k] == self.tokens[at[low] + k]
                yield starts[same], size, [owners[i] for i in low[same]]
                more = ~same & (low + 1 < high)
                starts, low, high = starts[more], low[more] + 1, high[more]


def _scan(slices: list):
    """Arrow step: hits in every text, from broadcast :class:`WindowIndex` parts.

    Of several slices, which are broadcast pickled, a task unpacks one at a time.
    """
    def block_hits(index, held, first, spans, items):
        gap = np.zeros(1, np.int32)
        tokens = np.concatenate([gap, *(x for t in held for x in (t, gap))])
        begin = 1 + np.concatenate(([0], np.cumsum([len(t) + 1 for t in held])[:-1]))
        for starts, size, owners in index.hits(tokens):
            text = np.searchsorted(begin, starts, "right") - 1
            for i, p, own in zip(text.tolist(), (starts - begin[text]).tolist(), owners):
                spans[first + i].append((p, p + size - 1))
                items[first + i].update(own)

    def slice_hits(index, texts, spans, items):
        """Add the hits of one slice; returns the texts' numbers of words."""
        known, sizes, held, size = index.ids.get, [], [], 0
        for raw in texts:
            parts = [np.fromiter(map(known, words, repeat(0)), np.int32, len(words))
                     for words in word_pieces((raw or b"").translate(PLAIN_WORDS))]
            held.append(np.concatenate(parts) if parts else np.empty(0, np.int32))
            sizes.append(len(held[-1]))
            size += sizes[-1]
            if size > BLOCK:
                block_hits(index, held, len(sizes) - len(held), spans, items)
                held, size = [], 0
        if held:
            block_hits(index, held, len(sizes) - len(held), spans, items)
        return sizes

    def step(batch):
        import pyarrow as pa

        texts = batch.column(1).to_pylist()
        spans, items = [[] for _ in texts], [set() for _ in texts]
        for shared in slices:
            parts = shared.value if len(slices) == 1 else pickle.loads(shared.value)
            sizes = slice_hits(WindowIndex.from_parts(parts), texts, spans, items)
            spans = [_merged(x) for x in spans]
            del parts
        span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
        return {"id": batch.column(0), "mark": batch.column(2),
                "n_words": pa.array(sizes, pa.int64()),
                "items": pa.array([sorted(x) for x in items], pa.list_(pa.int64())),
                "spans": pa.array([[{"first": a, "last": b} for a, b in x] for x in spans],
                                  pa.list_(span))}

    return step


def _merged(spans) -> list[tuple[int, int]]:
    """Sorted spans of word numbers without overlaps."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1] + 1:
            out[-1][1] = max(b, out[-1][1])
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def _slices(benchmark: DataFrame, id_col: str, text_col: str):
    """The benchmark's items, a bounded amount of text at a time."""
    held, size = [], 0
    for row in texts_of(benchmark, id_col, text_col).filter("raw IS NOT NULL").toLocalIterator():
        held.append((row.id, bytes(row.raw)))
        size += len(row.raw)
        if size >= SLICE_BYTES:
            yield held
            held, size = [], 0
    yield held


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, items, spans)`` of every text.

    ``items`` are the benchmark items with a window that occurs in the text, ``spans``
    the word numbers covered by such windows.  Words are runs of ASCII digits and
    letters and of any other characters beyond ASCII, with A-Z lower-cased.  An item
    without an id marks words but is not listed; one without words matches nothing.
    """
    return _hits(docs, benchmark, id_col, text_col, item_col, item_text_col).drop(
        "mark").withColumnRenamed("id", "doc_id")


def _hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The result of :func:`find_contamination` with the ``mark`` of each row's text."""
    context, slices, held = docs.sparkSession.sparkContext, [], None
    for part in _slices(benchmark, item_col, item_text_col):
        if held is not None:
            slices.append(context.broadcast(pickle.dumps(held)))
        held = vars(WindowIndex(part))
    slices.append(context.broadcast(pickle.dumps(held) if slices else held))
    texts = texts_of(docs, id_col, text_col, text_mark(F.col(text_col)).alias("mark"))
    return map_arrow(texts, _scan(slices), _HITS)


def judged(hits: DataFrame) -> DataFrame:
    """Add ``n_hit`` and ``contaminated``: at least a twentieth of the words are hit."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return hits.withColumn("n_hit", n_hit).withColumn(
        "contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    hits = judged(find_contamination(read_table(spark, source_dir, "documents"),
                                     read_table(spark, source_dir, "benchmark")))
    items = F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>")))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(items, 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without the contaminated ones; the rest stays as it is."""
    return without_rows(docs, judged(_hits(docs, benchmark)).filter("contaminated"))


def cut_benchmark_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, text)`` of every document, without the words of benchmark windows."""
    hits = _hits(docs, benchmark).filter("size(spans) > 0").select(
        F.col("id").alias("hit_id"), F.col("mark").alias("hit_mark"), "spans").dropDuplicates(
        ["hit_id", "hit_mark"])

    def cut(batch):
        import pyarrow as pa

        texts = []
        for raw, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if spans:
                drop = np.zeros(sum(1 for _ in PLAIN_WORD.finditer(raw)), bool)
                for s in spans:
                    drop[s["first"]:s["last"] + 1] = True
                raw = without_words(raw, PLAIN_WORD, drop)
            texts.append(raw)
        return {"id": batch.column(0), "raw": pa.array(texts, pa.binary())}

    texts = texts_of(docs, "doc_id", "text", text_mark(F.col("text")).alias("mark"))
    same = texts["id"].eqNullSafe(hits["hit_id"]) & (texts["mark"] == hits["hit_mark"])
    marked = texts.join(hits, same, "left").select("id", "raw", "spans")
    return map_arrow(marked, cut, "id long, raw binary").select(
        F.col("id").alias("doc_id"), F.col("raw").cast("string").alias("text"))
