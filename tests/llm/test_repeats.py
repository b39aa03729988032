"""Passage removal against direct calculation; every text here is made up for the tests."""

import hashlib
import random

import numpy as np

from tillcast.llm import repeats

SCHEMA = "doc_id long, text string, n_chars long, keys string"


def direct(texts, window=50):
    words = {i: (t or "").split() for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][p:p + window]), i)
    out = {}
    for i, ws in words.items():
        gone = set()
        for p in range(len(ws) - window + 1):
            if first[tuple(ws[p:p + window])] < i:
                gone.update(range(p, p + window))
        out[i] = (len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone))
    return out


def made_up_texts():
    rng = random.Random(3)
    new = lambda n, v=5000: [f"w{rng.randrange(v)}" for _ in range(n)]
    shared, few = [new(n) for n in (49, 50, 51, 70, 200)], [new(120, 3) for _ in range(3)]
    texts = [None, "", "   ", "it " * 300, "x " + "it " * 120 + "y", "ab cd " * 90, "q ab cd " * 70,
             "z " + "ab cd " * 40, " ".join(new(40))]
    texts += [texts[-1], " ".join(new(30000))]
    for _ in range(40):
        parts = new(rng.randrange(60))
        for _ in range(rng.randrange(4)):
            parts += rng.choice(shared + few) + new(rng.randrange(60))
        texts.append("\n ".join(parts))
    texts += texts[-5:] * 2
    order = list(range(len(texts)))
    rng.shuffle(order)
    return {7 * i: t for i, t in zip(order, texts)}


def test_removal_matches_direct_calculation(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0, "k") for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: (r.n_words, r.n_removed, " ".join((r.kept_text or "").split()))
           for r in repeats.remove_repeats(docs).collect()}
    assert got == direct(texts)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_digest_and_cut_texts(spark, tmp_path):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, -1, "k") for i, t in texts.items()], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = {i: hashlib.sha256(k.encode()).hexdigest() for i, (_, _, k) in direct(texts).items()}
    assert {r.doc_id: r.kept_sha256 for r in
            repeats.repeated_passages(spark, str(tmp_path)).collect()} == want
    cut = repeats.cut_repeats(docs)
    assert cut.columns == docs.columns
    expected = direct(texts)
    for row in cut.collect():
        if expected[row.doc_id][1]:
            assert row.n_chars == len(row.text)
        else:
            assert (row.text, row.n_chars) == (texts[row.doc_id], -1)


def test_repeated_rows_stay_single(spark):
    rng = random.Random(5)
    new = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    whole, part, own, tail = new(80), new(60), new(70), new(9)
    rows = [(1, whole), (2, f"{part} {tail}")] + [(5, whole)] * 3 + [(6, f"{tail} {part}")] * 2
    rows += [(7, whole), (7, own), (8, own)]  # one id, two texts
    docs = spark.createDataFrame([(i, t, len(t), "k") for i, t in rows], SCHEMA)
    want = [(1, 0), (2, 0)] + [(5, 80)] * 3 + [(6, 60)] * 2 + [(7, 0), (7, 80), (8, 70)]
    assert sorted((r.doc_id, r.n_removed) for r in repeats.remove_repeats(docs).collect()) == want
    left = [(1, whole), (2, f"{part} {tail}")] + [(5, "")] * 3 + [(6, tail)] * 2
    left += [(7, ""), (7, own), (8, "")]
    assert sorted((r.doc_id, r.text.strip()) for r in repeats.cut_repeats(docs).collect()) == sorted(left)


def test_every_window_has_a_key_that_its_words_alone_decide():
    rng = np.random.default_rng(2)
    inner = rng.integers(1, 40, 50).astype(np.uint64)
    found = []
    for size in (0, 7, 60):
        text = np.concatenate((rng.integers(50, 90, size).astype(np.uint64), inner,
                               rng.integers(50, 90, 20).astype(np.uint64)))
        block = repeats.Block([text])
        keys, _, first, end = block.keys(block.windows())
        found.append(sorted(keys[first[size]:end[size]]))
    assert found[0] and found[0] == found[1] == found[2]
