"""Toxicity scores; all texts, insults and disguises here are made up for the tests."""

import os
import random

import numpy as np
import pytest

from tillcast.llm import toxicity

SCHEMA = "doc_id long, text string, toxic int, score double"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(9)
    parts = ["la", "mi", "ron", "tes", "ka", "vel", "dor", "un", "si", "po"]
    word = lambda: "".join(rng.choices(parts, k=rng.choice([1, 2, 3])))
    rows = []
    for i in range(900):
        words = [word() for _ in range(rng.randrange(20, 90))]
        bad = i % 7 == 0
        if bad:
            for w in rng.choices(["snorgle", "grumpfish", "blatherskite"], k=4):
                words.insert(rng.randrange(len(words)), w)
        rows.append((i, " ".join(words), int(bad), None))
    return rows


def test_disguised_words_score_like_plain_ones(spark, corpus):
    docs = spark.createDataFrame(corpus, SCHEMA).drop("toxic")
    labels = spark.createDataFrame([(i, y) for i, _, y, _ in corpus if i % 3], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    plain = "la miron tes snorgle ka vel grumpfish dor unsi blatherskite"
    odd = {
        1: plain, 2: "la miron tes sn0rgl3 ka vel grumpf1sh dor unsi bl4thersk1te",
        3: "la miron tes s n o r g l e ka vel g r u m p f i s h dor unsi b l a t h e r s k i t e",
        4: "la miron tes snorrrrgle ka vel gruuuumpfish dor unsi blaaaatherskite",
        5: "la### miron$$$ snorgle*** GRUMPFISH!!! ka%%% blatherskite&&&",
        10: "la miron tes s.n.o.r.g.l.e ka vel g-r-u-m-p-f-i-s-h dor unsi b_l_a_t_h_e_r_s_k_i_t_e!",
        6: "la miron tes ka vel dor unsi", 7: None, 8: "", 9: "la vel " * 200_000}
    got = dict(toxicity.score(spark.createDataFrame(list(odd.items()), "doc_id long, text string"),
                              model).collect())
    assert all(got[i] >= 0.7 for i in (*range(1, 6), 10)), got
    assert all(got[i] < 0.3 for i in range(6, 10)), got
    held = [r for r in toxicity.score(docs, model).collect() if r.doc_id % 3 == 0]
    wrong = [r for r in held if (r.score >= 0.7) != bool(corpus[r.doc_id][2])]
    assert len(wrong) <= 0.03 * len(held)


def test_separators_and_leading_signs_are_read(spark):
    docs = spark.createDataFrame([("the idiot said an idiom is like a moron in law " * 20,)], "text string")
    model = toxicity.character_model(docs)
    for token in ("i.d.i.o.t", "i-d-i-o-t,", "(i_d_i_o_t)", "!diot", "|diot!", "!.d.i.o.t", "!idiot"):
        assert b"idiot" in toxicity.restore(token.encode(), model), token
    assert b"moron" in toxicity.restore(b"law/m-o-r-o-n", model)
    assert toxicity.restore(b"idiot!", model) == [b"idiot"]


def test_rows_are_dropped_one_by_one_and_long_tokens_are_read(spark, corpus):
    docs = spark.createDataFrame(corpus, SCHEMA).drop("toxic")
    labels = spark.createDataFrame([(i, y) for i, _, y, _ in corpus], "doc_id long, toxic int")
    bad, clean = "la snorgle grumpfish ka blatherskite snorgle", "la miron tes ka vel"
    more = [(1000, bad, None), (1000, clean, None), (None, bad, None), (None, clean, None),
            (1001, "l4m1" * 100_000, None)]
    kept = toxicity.drop_toxic(docs.union(spark.createDataFrame(more, docs.schema)), labels)
    assert sorted((str(r.doc_id), r.text[:20]) for r in kept.filter(
        "doc_id IS NULL OR doc_id >= 1000").collect()) == [
        ("1000", clean[:20]), ("1001", "l4m1" * 5), ("None", clean[:20])]


def test_no_labels_and_no_rows(spark, corpus):
    docs = spark.createDataFrame(corpus[:5], SCHEMA)
    none = docs.select("doc_id", "toxic").limit(0)
    assert {r.score for r in toxicity.score(docs, toxicity.fit(docs, none)).collect()} == {0.5}
    assert toxicity.drop_toxic(docs.limit(0), none).count() == 0
    assert toxicity.drop_toxic(docs, none).columns == docs.columns


def test_accuracy_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.toxicity_scores(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    caught = rows[rows.toxic == 1].predicted.mean()
    clean = 1 - rows[rows.toxic == 0].predicted.mean()
    assert caught > 0.9 and clean > 0.98
    assert np.isfinite(rows.score).all()
