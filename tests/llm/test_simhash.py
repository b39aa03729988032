"""SimHash groups against direct calculation; every text here is made up for the tests."""

import itertools
import random

import numpy as np
import xxhash

from tillcast.llm import simhash

SCHEMA = "doc_id long, text string, fp int, node string"


def direct_fingerprint(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_components(fps, radius=3):
    group = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(fps, 2):
            if (fps[a] ^ fps[b]).bit_count() <= radius and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_masks_cover_every_choice_of_bits():
    masks = simhash.covering_masks(3)
    assert len(masks) == 15
    for bits in itertools.combinations(range(64), 3):
        off = sum(1 << b for b in bits)
        assert any(m & off == 0 for m in masks)


def test_groups_match_direct_calculation(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "One", "one", "two words", "A b C", "a B c"]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([5, 80, 300]))
        texts.append(" ".join(words))
        for _ in range(3):
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("\t ".join(words))
    texts.append("long " * 400_000)
    rows = [(10 * i, t, 1, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    fps = {i: direct_fingerprint(t) for i, t, *_ in rows}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{f:016x}" for i, f in fps.items()}
    assert {i: r.component_id for i, r in got.items()} == direct_components(fps)


def test_split_buckets_lose_no_group():
    rng = np.random.default_rng(1)
    center = rng.integers(0, 2**63, dtype=np.uint64)
    fps = {int(center) ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 64, (300, 2))}
    nodes = dict(enumerate(fps))
    split, simhash.SPLIT_ABOVE = simhash.SPLIT_ABOVE, 10
    try:
        import pyarrow as pa
        n = len(nodes)
        batch = pa.RecordBatch.from_pydict({
            "t": np.zeros(n, np.int64), "k": np.zeros(n, np.int64),
            "fp": np.array(list(fps), np.uint64).view(np.int64), "node": np.arange(n)})
        out = list(simhash._bucket_links(3)(iter([batch])))
    finally:
        simhash.SPLIT_ABOVE = split
    links = [(a, b) for part in out for a, b in zip(part["a"].to_pylist(), part["b"].to_pylist())]
    group = {i: i for i in nodes}
    for _ in range(n):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == direct_components(nodes)


def test_pipeline_keeps_columns_and_one_row_a_group(spark):
    docs = spark.createDataFrame([(1, "a b c d e", 7, "p"), (2, "a b c d e", 8, "q"),
                                  (3, "other words stand here now", 9, None)], SCHEMA)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.fp for r in kept.collect()) == [7, 9]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_rows_leave_one_row_a_group(spark):
    docs = spark.createDataFrame([
        (1, "a b c d e", 1, "p"), (1, "a b c d e", 1, "p"), (1, "another text with the same id", 2, "p"),
        (8, "other words stand here now", 6, None)], SCHEMA)
    assert sorted(r.fp for r in simhash.drop_near_duplicates(docs).collect()) == [1, 2, 6]


def test_one_row_a_group_with_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([
        (1, "a b c d e", 1, "p"), (1, "a b c d e", 1, "p"), (1, "another text with the same id", 2, "p"),
        (None, "a b c d e", 3, "p"), (None, "only here and without id", 4, "p"),
        (None, "twice and without any id", 5, "p"), (None, "twice and without any id", 5, "p"),
        (8, "other words stand here now", 6, None)], SCHEMA)
    assert sorted(r.fp for r in simhash.drop_near_duplicates(docs).collect()) == [1, 2, 4, 5, 6]
    got = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    key = lambda x: tuple(-1 if v is None else v for v in x)
    assert sorted(got, key=key) == sorted(
        [(1, 1)] * 3 + [(None, 1)] + [(None, None)] * 3 + [(8, 8)], key=key)
