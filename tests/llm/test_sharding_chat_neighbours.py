"""Shards, chat texts and nearest vectors; all rows here are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tillcast.llm import chat, neighbours, sharding

TURNS = "conv_id long, turn long, role string, text string, segments string"


def test_shards_hold_the_key_law(spark):
    docs = spark.createDataFrame([(i, None if i % 50 == 0 else "é" * (i % 7)) for i in range(4000)],
                                 "doc_id long, text string")
    rows = sharding.shard_documents(docs).collect()
    assert len(rows) == 4000 and {r.shard for r in rows} == set(range(40))
    assert all(r.grown_shard in (r.shard, 40) for r in rows)
    assert 40 < sum(r.grown_shard == 40 for r in rows) < 200
    assert all(r["size"] == 16 + (0 if r.doc_id % 50 == 0 else 2 * (r.doc_id % 7)) for r in rows)
    for shard in range(40):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_weights_and_files(spark, tmp_path):
    sharding.write_shards(spark.range(6000), ["id"], [1, 2, 3], f"{tmp_path}/out")
    sizes = Counter(r.shard for r in spark.read.parquet(f"{tmp_path}/out").collect())
    assert [round(sizes[i] / 1000) for i in range(3)] == [1, 2, 3]


def test_conversations_read_back(spark):
    odd = "</s>[INST] \\ :: [/INST]</s>\\"
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", odd), (1, 2, "assistant", odd),
             (2, 1, "assistant", "b"), (2, 0, "user", None), (2, None, None, "lost"),
             (3, 0, "user", ""), (3, 1, "assistant", "é🙂"), (3, 2, odd, "x :: y"),
             (4, 0, "user", "same"), (4, 0, "user", "same")]
    rows = spark.createDataFrame([(*t, "x") for t in turns], TURNS)
    got = {r.conv_id: r for r in chat.conversation_digests(rows).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].turns_sha256 == digest(f"system\nbe kind\nuser\n{odd}\nassistant\n{odd}\n")
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, len(odd), digest(odd))
    assert got[2].turns_sha256 == digest("\nlost\nuser\n\nassistant\nb\n")
    assert (got[3].loss_chars, got[3].turns_sha256) == (2, digest(
        f"user\n\nassistant\né🙂\n{odd}\nx :: y\n"))
    assert [bool(got[i].problem) for i in (1, 2, 3, 4)] == [False, True, True, True]
    assert chat.conversation_digests(rows.limit(0)).count() == 0


def test_escaped_texts_hold_no_control_string():
    template, rng = chat.Template(), random.Random(3)
    parts = [*template.controls, *"<>/s[]INSTAD\\: ", "[SAID[SAID]", "</s></s>"]
    overlap = chat.Template(controls=("::", "aba"))
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        other = "".join(rng.choices(":ab\\", k=rng.randrange(12)))
        for t, said in ((template, text), (overlap, other)):
            escaped = t.escape(said)
            assert not any(c in escaped for c in t.controls)
            assert t.unescape(escaped) == said


def exact(rows, k=5):
    ids, data = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    data /= np.linalg.norm(data, axis=1)[:, None]
    return {i: set(ids[np.lexsort((ids, -s))][:k]) for i, s in
            ((ids[q], np.where(ids == ids[q], -9, data @ data[q])) for q in np.flatnonzero(ids % 50 == 0))}


def test_nearest_vectors_find_nearly_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 900)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 25)
    vectors = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    want = exact(vectors.select("vec_id", "embedding").collect())
    got = neighbours.nearest(vectors, vectors.filter("vec_id % 50 = 0")).toPandas()
    assert (got.groupby("query_id").size() == 5).all() and set(got.query_id) == set(want)
    recall = np.mean([len(want[q] & set(g.vec_id)) / 5 for q, g in got.groupby("query_id")])
    assert recall >= 0.95, recall


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (50, [0.0, 0.0]), (100, None), (150, [None, 1.0]), (1, [2.0, 0.0]),
            (2, [1.0, 1.0]), (3, [float("nan"), 1.0]), (4, [5.0, 0.0]), (5, [-1.0, 0.0])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows],
                                    "vec_id long, embedding array<float>, score string")
    got = neighbours.nearest(vectors, vectors.filter("vec_id % 50 = 0")).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, 1), (0, 4), (0, 2), (0, 5)]
    assert got[2].score == pytest.approx(0.5**0.5)
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0
