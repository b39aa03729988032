"""Packed sequences: an exact round trip; every text here is made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillcast.llm import packing, tokens

SCHEMA = "doc_id long, text string, ids string"
ODD = [None, "", " ", "Don't, stop... it's 100% fine!", "a.b,c ., ,. x.", "ÉTÉ Ünï, ΣΑΣ. ΣΑΣ,",
       "<|endoftext|> in text, <|endoftext|>.", "é ́x,  nbsp wide.", "🙂🙂, ok."]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def made_up_texts():
    rng = random.Random(4)
    texts = ODD + ["word " * 30_000]
    for topic in range(12):
        vocabulary = [f"{rng.choice('bdfgk')}{rng.choice('aeiou')}{topic}z{i}" for i in range(80)]
        texts += [" ".join(rng.choices(vocabulary, k=rng.randrange(700))) for _ in range(10)]
    rng.shuffle(texts)
    return texts


def test_words_encode_like_whole_texts(tokenizer, monkeypatch):
    words, texts = tokens.WordIds(tokens.definition()), made_up_texts()
    rows = pa.array([None if t is None else t.encode() for t in texts], pa.binary())
    for limit in (tokens.REMEMBERED, 3):
        monkeypatch.setattr(tokens, "REMEMBERED", limit)
        for first in range(0, len(rows), 50):
            part = tokens.encode(rows[first:first + 50], words, 2).to_pylist()
            for text, ids in zip(texts[first:], part):
                assert np.frombuffer(ids, "<u4").tolist() == [
                    *tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_pieces_restore_every_document(spark, tokenizer, tmp_path):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(2)
    rows = packing.pack_documents(docs).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert by_doc.keys() == set(range(len(texts)))
    for i, pieces in by_doc.items():
        ids = np.array(tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for r in sorted(pieces, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids == ids[at:at + r.length].tobytes()
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == 4096 or at.bit_count() == 1
    assert packing.pack_documents(docs.limit(0)).count() == 0
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for r in packing.packed_sequences(spark, str(tmp_path)).collect():
        ids = np.array(tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())


def test_windows_gather_related_documents():
    rng = np.random.default_rng(6)
    topics = rng.permutation(np.repeat(np.arange(20), 10))
    docs = [rng.integers(50 * t, 50 * t + 50, 100).astype("<u4") for t in topics]
    shard = packing.Shard(docs, np.ones(1000), 100.0)
    mates = defaultdict(set)
    for doc, _, _, sequence, _ in shard.pieces(1000):
        mates[sequence].add(topics[doc])
    assert np.mean([len(m) for m in mates.values()]) < 3


def test_neighbours_are_ranked_by_all_terms():
    rng = np.random.default_rng(7)
    docs = [np.unique(rng.integers(0, 300, rng.integers(5, 120))).astype("<u4") for _ in range(60)]
    idf = rng.uniform(1, 5, 300)
    shard, mean = packing.Shard(docs, idf, 50.0), 50.0
    for seed in range(60):
        shard.unused[seed] = False
        norm = {d: packing.K1 * (1 - packing.B + packing.B * len(docs[d]) / mean)
                for d in np.flatnonzero(shard.unused)}
        want = {d: sum(idf[t] for t in np.intersect1d(docs[seed], docs[d])) * (packing.K1 + 1) / (1 + n)
                for d, n in norm.items()}
        want = {d: x for d, x in want.items() if x}
        got = list(shard.neighbours(seed))
        assert sorted(got) == sorted(want)
        assert np.all(np.diff([want[d] for d in got]) < 1e-4)


def test_related_documents_meet_across_many_shards(spark):
    rng = np.random.default_rng(8)
    topics = rng.permutation(np.repeat(np.arange(40), 20))
    rows = [(i, bytearray(np.append(rng.integers(50 * t + 3, 50 * t + 53, 100), 2).astype("<u4")))
            for i, t in enumerate(topics.tolist())]
    rows = [(*row, bytearray(tokens.terms_seen([bytes(row[1])]))) for row in rows]
    docs = spark.createDataFrame(rows, "id long, ids binary, seen binary").repartition(8)
    mates = defaultdict(set)
    for r in packing.pack(docs, window=1000, shard_tokens=4000).collect():
        mates[r.sequence_id].add(topics[r.doc_id])
    assert len({s >> 32 for s in mates}) > 10
    assert np.mean([len(m) for m in mates.values()]) < 3
