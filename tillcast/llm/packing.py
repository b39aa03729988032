"""Training sequences filled with lexically related documents.

Documents are tokenized once and dealt into shards of bounded size by lexical keys, so
that documents with the same characteristic terms meet however large the corpus is (see
:func:`by_topic`).  Only documents of one shard are compared.  For each shard a task
builds a BM25 inverted index over the shard's token ids, with document frequencies
and lengths counted over the whole corpus, then fills one window after another.  A
window starts with the next unused document, and the unused documents that the index
ranks highest for it follow until the window is full.  The last one is cut and its rest
starts the next window, so windows hold no padding.  What remains at a shard's end is
cut at powers of two, the other lengths that need no padding.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.common import map_arrow, stored
from tillcast.llm.tokens import definition, token_ids
from tillcast.sources.raw import read_table

WINDOW = 4096
#: Most tokens in one index, but for a last document that exceeds them.
SHARD_TOKENS = 1 << 22
K1, B = 1.2, 0.75
#: Terms of a larger share of a shard's documents are kept as dense rows.
DENSE = 0.1
#: Neighbours that are put in order at a time.
FIRST = 64

_PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
           "offset long, ids binary")


def term_counts(tokens: DataFrame) -> DataFrame:
    """``(term, docs, tokens)``: in how many documents each token id occurs, counted
    over all documents; the row of term -1 counts documents and their tokens."""
    def run(batches):
        import pyarrow as pa

        total = np.zeros(2, np.int64)
        for batch in batches:
            for raw in batch.column(0).to_pylist():
                seen = np.frombuffer(raw, "<i4")
                if len(seen) > len(total):
                    total = np.concatenate((total, np.zeros(len(seen) - len(total), np.int64)))
                total[:len(seen)] += seen
        found = np.flatnonzero(total[2:])
        yield pa.RecordBatch.from_pydict({
            "term": np.append(found, -1), "docs": np.append(total[2:][found], total[0]),
            "tokens": np.append(np.zeros(len(found), np.int64), total[1])})

    partial = tokens.filter("seen IS NOT NULL").select("seen").mapInArrow(
        run, "term long, docs long, tokens long")
    return partial.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))


class Shard:
    """BM25 index over some documents' token ids, and which of them are used.

    Terms of many documents are kept as dense rows of weights, one per term, which add up
    faster than postings; the others are posting lists.
    """

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean: float):
        self.docs = docs
        sizes = np.array([len(d) for d in docs])
        owner = np.repeat(np.arange(len(docs)), sizes)
        pairs = np.sort(np.concatenate(docs).astype(np.int64) * len(docs) + owner)
        first = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
        count = np.diff(np.append(first, len(pairs)))
        term, doc = np.divmod(pairs[first], len(docs))
        norm = K1 * (1 - B + B * sizes[doc] / mean)
        weight = idf[term] * count * (K1 + 1) / (count + norm)
        begin = np.searchsorted(term, np.arange(len(idf) + 1))
        self.common = np.flatnonzero(np.diff(begin) > DENSE * len(docs))
        row = np.full(len(idf), -1)
        row[self.common] = np.arange(len(self.common))
        dense, row = row[term] >= 0, row[term]
        self.rows = np.zeros((len(self.common), len(docs)), np.float32)
        self.rows[row[dense], doc[dense]] = weight[dense]
        self.begin = np.searchsorted(term[~dense], np.arange(len(idf) + 1))
        self.doc, self.weight = doc[~dense], weight[~dense]
        self.unused, self.indexed = np.ones(len(docs), bool), np.arange(len(docs))

    def neighbours(self, doc: int):
        """Unused documents that share terms with ``doc``, best first."""
        self._forget_used()
        met = np.zeros(len(self.begin) - 1, bool)
        met[self.docs[doc]] = True
        scores = np.zeros(len(self.docs), np.float32)
        scores[self.indexed] = met[self.common].astype(np.float32) @ self.rows
        terms = np.flatnonzero(met)
        begin = self.begin[terms]
        size = self.begin[terms + 1] - begin
        ends = np.cumsum(size)
        postings = np.arange(ends[-1]) + np.repeat(begin - ends + size, size)
        scores += np.bincount(self.doc[postings], self.weight[postings], len(scores))
        found = np.flatnonzero((scores > 0) & self.unused)
        while len(found):
            least = np.partition(scores[found], -FIRST)[-FIRST] if len(found) > FIRST else 0
            best = scores[found] >= least
            yield from found[best][np.argsort(-scores[found[best]], kind="stable")].tolist()
            found = found[~best]
    def _forget_used(self) -> None:
        """Drop used documents from the index once they are a quarter of it."""
        keep = self.unused[self.indexed]
        if np.count_nonzero(keep) <= 0.75 * len(keep):
            self.rows, self.indexed = self.rows[:, keep], self.indexed[keep]
            keep = self.unused[self.doc]
            self.begin = np.concatenate(([0], np.cumsum(keep)))[self.begin]
            self.doc, self.weight = self.doc[keep], self.weight[keep]

    def pieces(self, window: int):
        """(document, start, length, sequence, offset) of every piece."""
        sequence, room, held = 0, window, []
        following = iter(range(len(self.docs)))
        near, seed = iter(()), None
        while True:
            doc = next(near, None)
            if doc is None and seed is not None:
                near, seed = self.neighbours(seed), None
                continue
            if doc is None:
                doc = next((d for d in following if self.unused[d]), None)
                if doc is None:
                    break
            self.unused[doc], seed = False, doc
            start, size = 0, len(self.docs[doc])
            while start < size:
                length = min(room, size - start)
                held.append((doc, start, length, sequence, window - room))
                start, room = start + length, room - length
                if not room:
                    yield from held
                    held, sequence, room, near = [], sequence + 1, window, iter(())
        yield from _cut_at_powers(held, sequence)


def _cut_at_powers(held, sequence):
    """Deal an unfinished window out to sequences whose lengths are powers of two."""
    left = sum(piece[2] for piece in held)
    room, offset = 1 << left.bit_length() - 1 if left else 0, 0
    for doc, start, length, _, _ in held:
        while length:
            part = min(length, room - offset)
            yield doc, start, part, sequence, offset
            start, length, offset, left = start + part, length - part, offset + part, left - part
            if offset == room and left:
                sequence, room, offset = sequence + 1, 1 << left.bit_length() - 1, 0


def _topic_keys(idf: np.ndarray):
    """A function that gives documents' lexical keys: two min-hashes of a document's terms,
    weighted by their rarity in the whole corpus, one after the other in one number."""
    lots = np.random.default_rng(0).exponential(size=(len(idf), 2))
    order = np.argsort(lots / np.maximum(idf, 1e-9)[:, None] ** 2, axis=0)
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(len(idf))[:, None], axis=0)
    ranks = ranks.T.astype(np.int64)

    def keys(raw: list[bytes]) -> np.ndarray:
        begin = np.cumsum([0, *map(len, raw)])[:-1] // 4
        terms = np.frombuffer(b"".join(raw), "<u4")
        first, second = (np.minimum.reduceat(r[terms], begin) for r in ranks)
        return (first << 32) + second

    return keys


def by_topic(tokens: DataFrame, idf: np.ndarray, docs: int, parts: int) -> DataFrame:
    """The rows of ``tokens`` in ``parts`` partitions, related documents side by side.

    The more weight two documents share, the likelier their first keys are equal.  The
    second key orders documents with equal first keys, so a topic that is too large for one
    partition is split into narrower ones.  Partitions hold about as many tokens each; the
    keys where they begin are estimated from some hundred documents per partition.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(idf)

    def key_of(batch):
        raw = batch.column(0).to_pylist()
        return {"key": _topic_keys(shared.value)(raw), "size": np.array([*map(len, raw)])}

    some = tokens.select("ids").sample(min(1.0, 100 * parts / max(docs, 1)), seed=1)
    keys = map_arrow(some, key_of, "key long, size long").toPandas().sort_values("key")
    share = keys["size"].cumsum().to_numpy() / max(keys["size"].sum(), 1)
    at = np.searchsorted(share, np.arange(1, parts) / parts)
    bounds = tokens.sparkSession.sparkContext.broadcast(keys["key"].to_numpy()[at])

    def step(batches):
        import pyarrow as pa

        keys_of = _topic_keys(shared.value)
        for batch in batches:
            key = keys_of(batch.column(1).to_pylist())
            low, high = (np.searchsorted(bounds.value, key, side) for side in ("left", "right"))
            # A key that fills whole partitions, as copies do, is dealt out to all of them.
            part = low + np.arange(len(key)) % (high - low + 1)
            yield pa.RecordBatch.from_pydict({"part": part.astype(np.int32), "key": key, "id": batch.column(0),
                                              "ids": batch.column(1)})

    keyed = tokens.select("id", "ids").mapInArrow(step, "part int, key long, id long, ids binary")
    return keyed.repartitionById(parts, "part").sortWithinPartitions("key", "id").select("id", "ids")


def pack(tokens: DataFrame, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """One row per piece of a document: where it starts, and its sequence and offset there.

    ``tokens(id, ids, seen)`` comes from :func:`tillcast.llm.tokens.token_ids`.  Each id
    lies in exactly one piece.  ``ids`` holds the piece's own ids as 32-bit numbers; the
    pieces of a sequence, joined in the order of ``offset``, are the training sequence.
    """
    counts = term_counts(tokens).toPandas()  # at most one row per id of the vocabulary
    whole, terms = counts[counts.term < 0], counts[counts.term >= 0]
    n = int(whole.docs.sum())
    idf = np.zeros(int(terms.term.max()) + 1 if len(terms) else 1)
    idf[terms.term] = np.log1p((n - terms.docs + 0.5) / (terms.docs + 0.5))
    total = int(whole.tokens.sum())
    shared = tokens.sparkSession.sparkContext.broadcast((idf, total / max(n, 1)))

    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 32
        for ids, docs in _shards(batches, shard_tokens):
            doc, start, length, sequence, offset = np.array(
                list(Shard(docs, *shared.value).pieces(window)), np.int64).T
            cut = [docs[d][a:a + n].tobytes() for d, a, n in zip(doc, start, length)]
            sizes = np.array([len(d) for d in docs])
            yield pa.RecordBatch.from_pydict({
                "doc_id": np.array(ids)[doc], "start": start, "length": length,
                "doc_tokens": sizes[doc], "sequence_id": sequence + first, "offset": offset,
                "ids": pa.array(cut, pa.binary())})
            first += int(sequence.max()) + 1

    parts = 1 + 5 * total // (4 * shard_tokens)  # most then fit into one shard
    return by_topic(tokens, idf, n, parts).mapInArrow(run, _PIECES)


def _shards(batches, shard_tokens):
    ids, docs, size = [], [], 0
    for batch in batches:
        for i, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids.append(i)
            docs.append(np.frombuffer(raw, "<u4"))
            size += len(docs[-1])
            if size >= shard_tokens:
                yield ids, docs
                ids, docs, size = [], [], 0
    if docs:
        yield ids, docs


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack documents; returns one row per piece with its ids, see :func:`pack`."""
    return pack(stored(token_ids(docs, definition(tokenizer_path)), "token-ids"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as pieces of full training sequences, with a checksum of each piece's ids."""
    return pack_documents(read_table(spark, source_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
