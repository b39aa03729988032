"""Licence notices and quality scores; texts here are made up for the tests."""

import os
import re

import numpy as np

from tillcast.llm import licenses, quality

PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2",
           "cc-by-nc": "cc by nc"}


def test_notices_match_direct_search(spark, tmp_path):
    texts = [None, "", "mit mit mit", "Under the MIT License, under the mit LICENSE!", "License",
             "x CC-BY-NC 4.0 cc by cc by nc", "é Apache License, Version 2.0. under-the-mit-license",
             "apache license version", "Licensed under the GNU General Public License, version 3.",
             "licensed by the gnu general public license version 3", "gnu general private license",
             "under the mit license " * 500, "Redistribution and use in source and binary forms"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, words string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in licenses.license_labels(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(p, label) for label, phrase in PHRASES.items() for p in range(len(words))
                  if words[p:p + len(phrase.split())] == phrase.split()]
        r, starts = got[i], [p for p, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places)), text
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r["labels"].split(","))
        assert 0 <= r.score <= 1 and (not places or r.score == 1)
    assert [got[i]["labels"] for i in (8, 9, 10, 12)] == ["gpl-3", "gpl-3", "", ""]
    assert licenses.find_notices(docs.limit(0)).count() == 0


def test_standard_notices_are_labelled(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms "
           "of the GNU {}General Public License as published by the Free Software Foundation, "
           "either version {} of the License, or (at your option) any later version.")
    work = "This work is licensed under a Creative Commons {} International License."
    texts = {
        gnu.format("", 3): "gpl-3", gnu.format("", 2): "gpl-2", gnu.format("Lesser ", 3): "lgpl",
        gnu.format("Affero ", 3): "agpl-3",
        "Licensed, with our kind thanks, under the GNU General Public License, version 2": "gpl-2",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice appear": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        work.format("Attribution 4.0"): "cc-by", work.format("Attribution-ShareAlike 4.0"): "cc-by-sa",
        work.format("Attribution-NonCommercial-NoDerivatives 4.0"): "cc-by-nc-nd",
        "We read the GNU General Public License yesterday, version 3 I think": ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: {n.label for n in r.notices} for r in licenses.find_notices(docs).collect()}
    assert got == {i: {x} - {""} for i, x in enumerate(texts.values())}


def test_sparse_sites_shrink_toward_the_corpus(spark):
    rng = np.random.default_rng(3)
    rows = [(i, float(rng.beta(8, 2) if i % 40 else 0.5), f"s{i % 10}", "") for i in range(2000)]
    rows += [(3000 + i, float(rng.beta(2, 8)), "poor", None or "") for i in range(200)]
    rows += [(5000, 0.1, "tiny", ""), (5001, 0.1, "tiny", ""), (5002, 0.1, "alone", "")]
    table = spark.createDataFrame(rows, "id long, p double, site string, section string")
    got = {r.id: r for r in quality.with_reputation(table).collect()}
    assert got[3000].site_rate < 0.3 < got[5000].site_rate < got[5002].site_rate
    assert got[5002].site_rate > 0.6 and len(got) == len(rows)
    assert quality.with_reputation(table.limit(0)).count() == 0


def test_accuracy_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.document_quality(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    good, bad = rows[rows.quality == 1].score, rows[rows.quality == 0].score
    area = (good.to_numpy()[:, None] > bad.to_numpy()[None]).mean()
    assert area > 0.9, area
    assert rows[rows.quality == 1].predicted.mean() > 0.95
