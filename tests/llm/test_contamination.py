"""Benchmark overlap against direct calculation; every text here is made up for the tests."""

import random
import re

from tillcast.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def direct(texts, items):
    out = {}
    for i, text in texts.items():
        ws, hit, found = words(text), set(), set()
        for item, passage in items:
            own = words(passage)
            size = min(13, len(own))
            for p in range(len(own) - size + 1 if size else 0):
                for q in range(len(ws) - size + 1):
                    if ws[q:q + size] == own[p:p + size]:
                        hit.update(range(q, q + size))
                        found |= {item} - {None}
        out[i] = (len(ws), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(ws))
    return out


def made_up():
    rng = random.Random(8)
    new = lambda n, v=300: [f"Wörd{rng.randrange(v)}" for _ in range(n)]
    items = [(i, " ".join(new(n))) for i, n in enumerate([30, 13, 12, 14, 60, 25])]
    items += [(6, None), (7, "?!"), (8, "Rare-one"), (9, items[0][1] + " more"), (None, "no id"),
              (11, "it " * 20)]
    texts = [None, "", "- -", "only RARE one here", "has no ID", "it " * 15, "it " * 12]
    for _ in range(40):
        parts = new(rng.randrange(200))
        for _ in range(rng.randrange(3)):
            passage = words(rng.choice(items[:6])[1])
            a = rng.randrange(len(passage))
            parts += passage[a:a + rng.randrange(40)] + new(3)
        texts.append(", ".join(parts))
    return dict(enumerate(texts)), items


def test_overlap_matches_direct_calculation(spark, monkeypatch):
    texts, items = made_up()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()],
                                 "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = direct(texts, items)
    for slice_bytes in (1 << 20, 200):
        monkeypatch.setattr(contamination, "SLICE_BYTES", slice_bytes)
        got = contamination.judged(contamination.find_contamination(docs, bench)).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == want
    kept = contamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, x in want.items() if not x[3]}
    for row in contamination.cut_benchmark_spans(docs, bench).collect():
        assert len(words(row.text)) == want[row.doc_id][0] - want[row.doc_id][1]


def test_rows_with_equal_or_missing_ids_stay_apart(spark, monkeypatch):
    texts, items = made_up()
    want = direct(texts, items)
    ids = {i: (None, 1, i)[i % 3] for i in texts}
    docs = spark.createDataFrame([(ids[i], t) for i, t in texts.items()], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for slice_bytes in (1 << 20, 200):
        monkeypatch.setattr(contamination, "SLICE_BYTES", slice_bytes)
        got = contamination.judged(contamination.find_contamination(docs, bench)).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got) == sorted(
            (str(ids[i]), *x[:3]) for i, x in want.items())


def test_rows_are_dropped_and_cut_one_by_one(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = [(1, passage), (1, "a clean text"), (None, passage), (None, "another one"),
            (2, "x " + passage), (2, "x " + passage), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = contamination.drop_contaminated(docs, bench).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[1], rows[3], rows[6]]))
    cut = contamination.cut_benchmark_spans(docs, bench).collect()
    assert sorted(str((r.doc_id, r.text and r.text.strip())) for r in cut) == sorted(map(str, [
        (1, ""), rows[1], (None, ""), rows[3], (2, "x"), (2, "x"), (3, None)]))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    bench = docs.withColumnRenamed("doc_id", "item_id")
    assert contamination.find_contamination(docs.limit(0), bench).count() == 0
    assert not contamination.judged(
        contamination.find_contamination(docs, bench.limit(0))).first().contaminated
