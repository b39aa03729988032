"""The dataset manifest against direct calculation; all rows are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tillcast.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, block int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """Root over digests, and each one's siblings by level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, own in enumerate(owners):
            run = range(i - i % 3, min(i - i % 3 + 3, len(nodes)))
            for o in own:
                paths[o].append(([nodes[k] for k in run if k < i], [nodes[k] for k in run if k > i]))
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        owners = [sum(owners[i:i + 3], []) for i in range(0, len(owners), 3)]
    return nodes[0], paths


def direct(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[3]].append((r[0], leaf(r[0], r[3], r[2], r[4], r[1]), leaf(r[0], r[3], r[2], r[4], r[5])))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: tree([x[1] for x in sorted(groups[s])]) for s in names}
    root, tops = tree([built[s][0] for s in names])
    out = []
    for s, top in zip(names, tops):
        for (i, own, seen), path in zip(sorted(groups[s]), built[s][1]):
            for before, after in path + top:
                seen = h(*before, seen, *after)
            proof = h(*[d for before, after in path + top for d in before + after])
            out.append((i, own, built[s][0], root, proof, seen, seen == root))
    return out


def made_up(n, sources):
    rng = random.Random(n)
    rows = []
    for i in range(n):
        text = rng.choice([None, "", "é\nx", f"text {i}\n"])
        rows.append((i * 7 % 1009, text, rng.choice([None, "en"]), rng.choice(sources), i % 3 or None,
                     text and text.replace("\n", "") if i % 2 else text, 0))
    return rows


@pytest.mark.parametrize("band, n, sources", [
    (1, 100, ["a"] * 8 + [None, "", "é", "z"]), (2, 300, ["a", "b", None]), (7, 100, list("abcdefgh")),
    (7, 1, ["a"]), (1, 27, ["a"]), (1, 28, ["a"])])
def test_proofs_match_direct_calculation(spark, monkeypatch, band, n, sources):
    monkeypatch.setattr(manifest, "BAND", band)  # narrow bands give many blocks
    rows = made_up(n, sources)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = [tuple(r) for r in manifest.verify_documents(docs, "received").collect()]
    assert sorted(got) == sorted(direct(rows))


def test_odd_tables(spark):
    docs = spark.createDataFrame(made_up(9, ["a"]), SCHEMA)
    assert manifest.verify_documents(docs.limit(0)).count() == 0
    twice = manifest.verify_documents(docs.union(docs)).collect()
    assert len(twice) == 18 and all(r.verified for r in twice)


def test_positions_follow_the_order_of_appending():
    for leaves in [*range(1, 60), 243, 244, 700]:
        for height in {manifest._height(leaves, leaves), manifest.BAND}:
            digests = [h(str(i)).encode() for i in range(leaves)]
            log, nodes = manifest.append_log(digests, height), digests
            for level in range(height + 1):
                at = manifest.position(level, np.arange(len(nodes)), leaves).tolist()
                assert [log[64 * p:64 * p + 64] for p in at] == nodes
                nodes = [sha256(b"".join(nodes[i:i + 3])).hexdigest().encode()
                         for i in range(0, len(nodes), 3)]
