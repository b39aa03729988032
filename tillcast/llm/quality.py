"""Text quality from a document classifier and the reputation of its site.

A logistic model on shape features (word lengths, repetition, signs) gives each document
its own evidence.  Sites and their sections get posteriors from the mean evidence of all
their other documents, shrunk toward the level above: a section toward its site, a site
toward the corpus.  How strongly comes from the data: the more sites differ among each
other beyond chance, the less they are shrunk (empirical Bayes).
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.common import map_arrow, stored, texts_of, word_pieces
from tillcast.llm.toxicity import held_out
from tillcast.sources.raw import read_table

#: Labelled texts that the classifier is fitted on, drawn by a hash of their ids.
TRAINING_ROWS = 20_000
#: Documents from this score on are kept as good.
GOOD_FROM = 0.5

_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
_FEATURES = 10


def shape(raw: bytes | None) -> list[float]:
    """Shape features of a text; an empty text has zeros and the constant."""
    raw = raw or b""
    counts: Counter = Counter()
    for words in word_pieces(raw):
        counts.update(words)
    n, size = sum(counts.values()), len(raw)
    if not n:
        return [0.0] * (_FEATURES - 1) + [1.0]
    letters = size - len(raw.translate(None, _LETTERS))
    lines = raw.split(b"\n")
    bare = sum(k for w, k in counts.items() if not w.strip(b"|-=*#_.,;:"))
    signed = sum(k for w, k in counts.items() if w[-1:] in b"#$%&*@" and len(w) > 1)
    return [np.log1p(n), letters / size * 5, size / n / 5, len(counts) / n * 5 / np.log1p(n),
            counts.most_common(1)[0][1] / n * 5, 5 * (1 - len(set(lines)) / len(lines)),
            bare / n * 5, signed / n * 5, sum(raw.count(b"%d" % d) for d in range(10)) / size * 5, 1.0]


def fit_shape(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights of the classifier, from ``labels(doc_id, quality)`` and their texts; null
    labels are left out.  Without labels all weights are zero."""
    chosen = (labels.filter("quality IS NOT NULL").select(
        F.col("doc_id").alias("id"), F.col("quality").cast("double").alias("y"))
        .orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS))
    rows = map_arrow(texts_of(docs, "doc_id", "text").join(F.broadcast(chosen), "id"),
                     lambda b: {"y": b.column(2), "x": [shape(r) for r in b.column(1).to_pylist()]},
                     "y double, x array<double>").collect()
    weights = np.zeros(_FEATURES)
    if rows:
        x, y = np.array([r.x for r in rows]), np.array([r.y for r in rows])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(_FEATURES)
            weights += np.linalg.solve(slope, x.T @ (y - p) - 0.1 * weights)
    return weights


def text_evidence(docs: DataFrame, weights: np.ndarray, site: Column, section: Column) -> DataFrame:
    """``(id, p, site, section)``: each text's own chance to be good."""
    def step(batch):
        x = np.array([shape(r) for r in batch.column(1).to_pylist()])
        return {"id": batch.column(0), "p": 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))),
                "site": batch.column(2), "section": batch.column(3)}

    named = docs.select("doc_id", "text", F.coalesce(site, F.lit("")).alias("site"),
                        F.coalesce(section, F.lit("")).alias("section"))
    return map_arrow(texts_of(named, "doc_id", "text", "site", "section"), step,
                     "id long, p double, site string, section string")


def _strength(groups: DataFrame, within: float) -> float:
    """Documents that the level above counts for, by the method of moments: chance within
    groups against the spread between them."""
    row = groups.filter("n > 1").agg(
        F.sum(F.expr("n * pow(s / n - above, 2)")).alias("spread"), F.count("*").alias("k"),
        F.sum("n").alias("n")).first()
    between = ((row.spread or 0) - row.k * within) / max(row.n or 1, 1)
    return within / max(between, within / 1000)


def with_reputation(evidence: DataFrame) -> DataFrame:
    """Add ``site_rate``, ``section_rate`` and ``score`` to the texts' own evidence.

    Every text's own evidence is left out of its groups' rates.  Groups are summed before
    they are exchanged, so a site of any size weighs as one row.
    """
    sections = evidence.groupBy("site", "section").agg(
        F.count("*").alias("n"), F.sum("p").alias("s"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("s").alias("site_s"))
    total = evidence.agg(F.avg("p").alias("mean"), F.var_pop("p").alias("spread")).first()
    mean, within = total.mean or 0.5, max(total.spread or 0, 1e-6)
    a = _strength(sites.selectExpr("site_n AS n", "site_s AS s", f"{mean}D AS above"), within)
    levels = sections.join(sites, "site")
    b = _strength(levels.selectExpr("n", "s", "site_s / site_n AS above"), within)
    odds = lambda p: F.log(p / (1 - p))
    p = F.least(F.greatest("p", F.lit(1e-6)), F.lit(1 - 1e-6))
    rated = (evidence.join(levels, ["site", "section"])
             .withColumn("site_rate", (F.col("site_s") - F.col("p") + a * mean) / (F.col("site_n") - 1 + a))
             .withColumn("section_rate", (F.col("s") - F.col("p") + b * F.col("site_rate"))
                         / (F.col("n") - 1 + b)))
    near = F.least(F.greatest("section_rate", F.lit(1e-6)), F.lit(1 - 1e-6))
    total_odds = odds(p) + odds(near) - float(np.log(mean / (1 - mean))) if 0 < mean < 1 else odds(p)
    return rated.withColumn("score", 1 / (1 + F.exp(-total_odds)))


def score_quality(docs: DataFrame, labels: DataFrame, site: Column, section: Column) -> DataFrame:
    """``(doc_id, text_score, site_rate, section_rate, score)`` of every document."""
    weights = fit_shape(docs, labels)
    evidence = stored(text_evidence(docs, weights, site, section), "quality-evidence")
    return with_reputation(evidence).select(F.col("id").alias("doc_id"), F.col("p").alias("text_score"),
                                            "site_rate", "section_rate", "score")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; its source is the site and its language the section.
    The labels of a fixed third of all ids are held out."""
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").filter(~held_out(F.col("doc_id")))
    scores = score_quality(docs, labels, F.col("source"), F.col("lang"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
                         "text_score", "site_rate", "section_rate")
