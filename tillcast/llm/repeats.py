"""Removal of long word passages that repeat across documents, by recompression.

Texts are rewritten in rounds (Jez, "Recompression: a simple and powerful technique for
word equations", 2013).  Each round first replaces runs of one symbol and then pairs
of a left and a right symbol by new symbols.  A new symbol's name and its side are
hashes of what it replaces, so all tasks name equal runs and pairs alike without an
exchange.  For every symbol the code tracks the words that decided it; wherever these
words stand, the same symbol arises.  A passage that occurs in two documents therefore
holds the same interior symbols in both.

1. Every window of ``WINDOW`` words gets at least one key: the words behind a
   high-level symbol inside it or, in the few windows without such a symbol (periodic
   text), the window itself.  Only keys are exchanged, about one per ten words.
2. Only windows whose keys all occur in several documents can repeat.  These are
   verified with 128-bit fingerprints of all their words.
3. Words covered by a window that also starts in a document with a smaller id go.

Texts that equal an earlier text as a whole skip steps 1 and 2.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.common import (map_arrow, shuffle_width, stored, text_mark, texts_of,
                                 without_words, word_pieces)
from tillcast.sources.raw import read_table

WINDOW = 50
ROUNDS = 3
#: One in so many high-level symbols serves as a key.
SPARSE = 4
#: Words that are handled at a time; longer texts are handled whole.
BLOCK = 1 << 16

_U = np.uint64
#: Odd multipliers of the two passage fingerprints.
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
BLANK_WORD = re.compile(rb"[^ \t-\r]+")


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class Passages:
    """Fingerprints of any word ranges of a sequence of word hashes."""

    def __init__(self, words: np.ndarray, base: int):
        n, inverse = len(words) + 1, pow(base, -1, 2**64)
        powers, self.back = np.full(n, base, _U), np.full(n, inverse, _U)
        powers[0] = self.back[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.back, out=self.back)
        self.sums = np.zeros(n, _U)
        np.cumsum(words * powers[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        ranges = (self.sums[end] - self.sums[start]) * self.back[start]
        return _mix(ranges + (end - start).astype(_U))


def recompress(words: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Symbols after some rounds, with the range of words that decided each one."""
    s, lo = words, np.arange(len(words))
    hi = lo + 1
    for r in range(rounds):
        first = np.flatnonzero(np.concatenate(([True], s[1:] != s[:-1])))
        size = np.diff(np.append(first, len(s)))
        last = first + size - 1
        s = np.where(size > 1, _mix(s[first] + size.astype(_U) * _U(_BASES[0])), s[first])
        lo, hi = lo[np.maximum(first - 1, 0)], hi[np.minimum(last + 1, len(hi) - 1)]

        left = _mix(s + _U(r + 1)) >> _U(63) == 1
        pair = np.append(left[:-1] & ~left[1:], False)
        i = np.flatnonzero(~np.concatenate(([False], pair[:-1])))
        after, before = np.minimum(i + 1, len(s) - 1), np.maximum(i - 1, 0)
        named = np.where(pair[i], _mix(s[i] * _U(_BASES[1]) + s[after]), s[i])
        lo, hi = np.where(left[i], lo[i], lo[before]), np.where(left[i], hi[after], hi[i])
        s = named
    return s, lo, hi


class Block:
    """Several texts as one sequence of word hashes; a zero stands before, between and after."""

    def __init__(self, texts: list[np.ndarray]):
        gap = np.zeros(1, _U)
        self.words = np.concatenate([gap, *(x for t in texts for x in (t, gap))])
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.begin = np.concatenate(([1], 1 + np.cumsum(self.sizes + 1)[:-1])).astype(np.int64)
        self.passages = Passages(self.words, _BASES[0])

    def fingerprints(self, starts: np.ndarray) -> list[np.ndarray]:
        """Both halves of the windows' 128-bit fingerprints."""
        return [p.of(starts, starts + WINDOW)
                for p in (self.passages, Passages(self.words, _BASES[1]))]

    def windows(self) -> np.ndarray:
        """Starts of all windows that lie within one text."""
        counts = np.maximum(self.sizes - WINDOW + 1, 0)
        skip = np.repeat(self.begin - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
        return np.arange(counts.sum()) + skip

    def keys(self, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Keys, the place of each one, and for each window the range of its keys."""
        s, lo, hi = recompress(self.words)
        gaps = np.cumsum(self.words == 0)
        chosen = ((_mix(s) % _U(SPARSE) == 0) & (hi - lo <= WINDOW)
                  & (gaps[hi - 1] == gaps[lo]) & (self.words[lo] != 0))
        lo, hi = lo[chosen], hi[chosen]
        first = np.searchsorted(lo, starts)
        end = np.searchsorted(hi, starts + WINDOW, "right")
        bare = np.flatnonzero(end <= first)
        first[bare] = len(lo) + np.arange(len(bare))
        end[bare] = first[bare] + 1
        lo, hi = np.append(lo, starts[bare]), np.append(hi, starts[bare] + WINDOW)
        return self.passages.of(lo, hi), lo, first, end

    def text_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.begin, at, "right") - 1


def hashed_words(raw: bytes | None) -> np.ndarray:
    parts = [np.fromiter(map(xxhash.xxh3_64_intdigest, words), _U, len(words))
             for words in word_pieces(raw or b"")]
    return np.concatenate(parts) if parts else np.empty(0, _U)


def _blocks(texts):
    """(number of the first text, Block) for a list of texts."""
    held, size, first = [], 0, 0
    for i, raw in enumerate(texts):
        held.append(hashed_words(raw))
        size += len(held[-1])
        if size >= BLOCK or i == len(texts) - 1:
            yield first, Block(held)
            held, size, first = [], 0, i + 1


def _by_text(values: np.ndarray, text: np.ndarray, n: int) -> list[np.ndarray]:
    """Distinct values of each of ``n`` texts."""
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    values, text = values[new], text[new]
    return np.split(values, np.searchsorted(text, np.arange(1, n)))


def _lists(parts: list[np.ndarray]):
    import pyarrow as pa

    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(parts).view(np.int64))


def _text_keys(batch):
    """Per text: number of words, a digest of the whole word sequence, and its keys."""
    keys, whole, sizes = [], [], []
    for _, block in _blocks(batch.column(1).to_pylist()):
        found, at, _, _ = block.keys(block.windows())
        text = block.text_of(at)
        long = block.sizes[text] >= WINDOW
        keys += _by_text(found[long], text[long], len(block.sizes))
        sizes.append(block.sizes)
        whole += [xxhash.xxh3_128_digest(block.words[a:a + n].tobytes())
                  for a, n in zip(block.begin, block.sizes)]
    return {"id": batch.column(0), "mark": batch.column(2), "n": np.concatenate(sizes),
            "whole": whole, "keys": _lists(keys)}


def _windows(batch):
    """Per text: fingerprints of the windows whose keys all occur in several texts."""
    shared = [np.array(x, np.int64).view(_U) for x in batch.column(2).to_pylist()]
    halves = [], []
    for number, block in _blocks(batch.column(1).to_pylist()):
        starts = block.windows()
        found, at, first, end = block.keys(starts)
        rare = np.ones(len(found), bool)
        text = block.text_of(at)
        order = np.argsort(text, kind="stable")
        cuts = np.searchsorted(text[order], np.arange(len(block.sizes) + 1))
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            rare[order[a:b]] = ~np.isin(found[order[a:b]], shared[number + i])
        rare = np.concatenate(([0], np.cumsum(rare)))
        starts = starts[rare[end] == rare[first]]
        text = block.text_of(starts)
        prints = block.fingerprints(starts)
        order = np.lexsort((prints[1], prints[0], text))
        a, b, text = prints[0][order], prints[1][order], text[order]
        new = np.ones(len(a), bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (text[1:] != text[:-1])
        cuts = np.searchsorted(text[new], np.arange(1, len(block.sizes)))
        for half, x in zip(halves, (a, b)):
            half.extend(np.split(x[new], cuts))
    return {"id": batch.column(0), "a": _lists(halves[0]), "b": _lists(halves[1])}


def _kept(batch):
    """Per text: its number of words, how many go, and the text without them."""
    raw = batch.column(1).to_pylist()
    earlier = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
    sizes, removed, kept = [], [], []
    for text, all_words, (a, b) in zip(raw, batch.column(4).to_pylist(), earlier):
        size = sum(map(len, word_pieces(text or b"")))
        gone = 0
        if all_words:
            gone = size if size >= WINDOW else 0
            text = b"" if gone else text
        elif a:
            _, block = next(_blocks([text]))
            starts = block.windows()
            prints = [x.view(np.int64) for x in block.fingerprints(starts)]
            known = set(zip(a, b))
            same = np.isin(prints[0], a)
            same[same] = [x in known for x in zip(*(p[same].tolist() for p in prints))]
            cover = np.zeros(size + 1, np.int64)
            np.add.at(cover, starts[same] - 1, 1)
            np.add.at(cover, starts[same] - 1 + WINDOW, -1)
            drop = np.cumsum(cover[:-1]) > 0
            gone = int(drop.sum())
            text = without_words(text, BLANK_WORD, drop)
        sizes.append(size)
        removed.append(gone)
        kept.append(text)
    import pyarrow as pa

    return {"id": batch.column(0), "mark": batch.column(5), "n_words": pa.array(sizes, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary())}


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)`` of every text.

    A word goes when some window of 50 consecutive words covers it whose sequence also
    starts in a text with a smaller id.  Windows are judged on the input, not on what
    is left.  A kept word keeps the white space after it; a text that loses nothing
    stays as it is, and null stays null with no words.  Rows with equal ids do not count
    as earlier than each other.
    """
    return _remaining(docs, id_col, text_col).drop("mark")


def _remaining(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The result of :func:`remove_repeats` with the ``mark`` of each row's text."""
    width = shuffle_width(docs.sparkSession)
    texts = texts_of(docs, id_col, text_col, text_mark(F.col(text_col)).alias("mark"))
    facts = stored(map_arrow(texts, _text_keys, "id long, mark long, n long, whole binary, "
                                                "keys array<long>"), "passage-keys")
    first = facts.groupBy("whole").agg(F.min("id").alias("first"))
    copies = (facts.select("id", "mark", "whole").join(first, "whole").filter("id != first")
              .groupBy("id").agg(F.collect_set("mark").alias("copies")))
    is_copy = F.coalesce(F.array_contains("copies", F.col("mark")), F.lit(False))
    keys = facts.join(copies, "id", "left").filter(~is_copy).select(
        "id", F.explode("keys").alias("key"))
    shared = (keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b"))
              .filter("a < b").select("key"))
    wanted = keys.join(shared, "key").groupBy("id").agg(F.collect_list("key").alias("keys"))

    dealt = texts.repartition(width, "id")
    windows = map_arrow(dealt.join(wanted, "id").select("id", "raw", "keys"), _windows,
                        "id long, a array<long>, b array<long>")
    windows = stored(windows, "passage-windows").select(
        "id", F.explode(F.arrays_zip("a", "b")).alias("w")).select("id", "w.a", "w.b")
    start = windows.groupBy("a", "b").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    again = (windows.join(start.filter("first < last"), ["a", "b"]).filter("first < id")
             .groupBy("id").agg(F.collect_list("a").alias("a"), F.collect_list("b").alias("b")))
    known = dealt.join(again, "id", "left").join(copies, "id", "left").select(
        "id", "raw", "a", "b", is_copy.alias("copy"), "mark")
    return map_arrow(known, _kept, "id long, mark long, n_words long, n_removed long, "
                                   "kept binary").select(
        F.col("id").alias("doc_id"), "mark", "n_words", "n_removed",
        F.col("kept").cast("string").alias("kept_text"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of every document, as a digest of its kept words joined by one space."""
    kept = remove_repeats(read_table(spark, source_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[ \t-\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from ``text``; all rows and columns stay.
    ``n_chars``, where present, follows the changed texts."""
    kept = _remaining(docs).filter("n_removed > 0").select(
        F.col("doc_id").alias("cut_id"), F.col("mark").alias("cut_mark"),
        F.col("kept_text").alias("cut_text")).dropDuplicates(["cut_id", "cut_mark"])
    joined = docs.join(kept, (docs["doc_id"] == kept["cut_id"])
                       & (text_mark(docs["text"]) == kept["cut_mark"]), "left")
    changed, text = kept["cut_id"].isNotNull(), kept["cut_text"]
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return joined.select(*[
        F.when(changed, new[c]).otherwise(docs[c]).alias(c) if c in new else docs[c]
        for c in docs.columns])
