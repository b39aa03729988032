"""Licence notices in texts, by a positional index of rare words.

Every notice has a key phrase that always stands in it word for word.  The index lists,
for each notice, the word of that phrase that is rarest in the corpus, with its place.  A
text's words are looked up there; where a hit completes the key phrase, the notice's other
words are sought near their places, so inserted words do no harm.  All of this is plain
column expressions on each row, so nothing is exchanged but the word counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.raw import read_table


@dataclass(frozen=True)
class Notice:
    """``exact`` notices need every word in place; others the whole key phrase, the phrase
    ``version`` after its start and ``SHARE`` of all words, each near its place."""

    label: str
    text: str
    key: str
    exact: bool = False
    version: str = ""


#: Phrases that must stand word for word.
PHRASES = (
    Notice("mit", "under the mit license", "mit license", True),
    Notice("apache-2", "apache license version 2", "apache license", True),
    Notice("cc-by-nc", "cc by nc", "cc by nc", True),
)


def _gnu_notices():
    """The short and the standard notice of each GNU licence."""
    kinds = [("gpl-2", "", "2"), ("gpl-3", "", "3"), ("lgpl", "lesser ", ""),
             ("lgpl", "library ", ""), ("agpl-3", "affero ", "")]
    for label, kind, number in kinds:
        name = f"gnu {kind}general public license"
        for version in (f"version {number}", f"v{number}") if number else ("",):
            yield Notice(label, f"licensed under the {name} {version}".strip(), name, version=version)
            yield Notice(label, f"under the terms of the {name} as published by the free software "
                                "foundation", name, version=version)
            yield Notice(label, f"under the terms of the {name} {version}".strip(), name,
                         version=version)


def _creative_commons_notices():
    """Names of the licences; what follows a name keeps it apart from longer ones."""
    parts = {"nc": ("noncommercial", "non commercial"), "sa": ("sharealike", "share alike"),
             "nd": ("noderivatives", "noderivs", "no derivatives")}
    for kind in ("", "nc", "sa", "nd", "nc sa", "nc nd"):
        names = ["creative commons attribution"]
        for part in kind.split():
            names = [f"{name} {word}" for name in names for word in parts[part]]
        for name in (*names, f"cc by {kind}".strip()):
            for end in ("4 0", "3 0", "2 5", "2 0", "1 0", "license", "international"):
                yield Notice("-".join(["cc-by", *kind.split()]), f"{name} {end}", f"{name} {end}")


#: Public licence notices; a few words may differ or be put in.
NOTICES = (
    *_gnu_notices(),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0",
           "mozilla public license", version="2 0"),
    Notice("apache-2", "licensed under the apache license 2 0", "apache license", version="2 0"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy",
           "hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification",
           "source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose "
                  "with or without fee is hereby granted provided that the above copyright notice",
           "with or without fee is hereby granted", version="provided that the above"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
    *_creative_commons_notices(),
    Notice("cc0", "cc0 1 0", "cc0 1 0"),
    Notice("cc0", "creative commons zero", "creative commons zero"),
)
SHARE = 0.8
#: How many words a word of a notice may stand away from its place.
NEAR = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Runs of ASCII digits and letters and of characters beyond ASCII, A-Z lower-cased."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_rarity(words: DataFrame, notices: tuple[Notice, ...]) -> dict[str, int]:
    """In how many texts each word of the key phrases occurs, counted over all texts."""
    wanted = sorted({w for n in notices for w in n.key.split()})
    listed = F.array(*[F.lit(w) for w in wanted])
    counts = (words.select(F.explode(F.array_intersect("words", listed)).alias("word"))
              .groupBy("word").count().collect())  # one row per word of the phrases at most
    return dict.fromkeys(wanted, 0) | {r["word"]: r["count"] for r in counts}


def rarest_word(notice: Notice, rarity: dict[str, int]) -> str:
    """The word of a notice's key phrase that the index lists."""
    return min(notice.key.split(), key=lambda w: (rarity[w], w))


def positional_index(notices: tuple[Notice, ...], rarity: dict[str, int]) -> Column:
    """One posting per notice, ``(word, place, notice...)`` of its key phrase's rarest word,
    as one literal array."""
    rows = []
    listed = lambda words: F.array(*map(F.lit, words)).cast("array<string>")
    for n in notices:
        own, key, rare = n.text.split(), n.key.split(), rarest_word(n, rarity)
        start = next(i for i in range(len(own)) if own[i:i + len(key)] == key)
        rows.append(F.struct(
            F.lit(rare).alias("word"), F.lit(key.index(rare)).alias("place"),
            F.lit(n.label).alias("label"), F.lit(n.exact).alias("exact"), listed(own).alias("own"),
            listed(key).alias("key"), F.lit(start).alias("key_place"),
            listed(n.version.split()).alias("version")))
    return F.array(*rows)


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, notices)`` of every text; ``notices`` lists each place where one
    stands: ``label``, ``exact``, ``start`` (word number) and ``share`` of its words found."""
    words = docs.select(F.col(id_col).alias("doc_id"), plain_words(F.col(text_col)).alias("words"))
    rarity = word_rarity(words, notices)
    index = positional_index(notices, rarity)
    rare = F.array(*map(F.lit, sorted({rarest_word(n, rarity) for n in notices})))
    w = F.col("words")
    spots = F.when(F.arrays_overlap(w, rare), F.filter(
        F.sequence(F.lit(0), F.size(w) - 1), lambda i: F.array_contains(rare, F.get(w, i))))

    def part(start: Column, size: Column) -> Column:
        """Words from ``start`` on; places before the text hold none."""
        return F.slice(w, F.greatest(start, F.lit(0)) + 1,
                       F.greatest(size + F.least(start, F.lit(0)), F.lit(0)))

    def share(p: Column, start: Column) -> Column:
        near = F.filter(F.sequence(F.lit(0), F.size(p["own"]) - 1), lambda k: F.array_contains(
            part(start + k - NEAR, F.lit(2 * NEAR + 1)), F.get(p["own"], k)))
        whole = (part(start, F.size(p["own"])) == p["own"]).cast("double")
        return F.when(p["exact"], whole).otherwise(F.size(near) / F.size(p["own"]))

    def versioned(p: Column, start: Column) -> Column:
        return (F.size(p["version"]) == 0) | F.exists(
            F.sequence(start + p["key_place"], start + F.size(p["own"]) + 2 * NEAR),
            lambda k: part(k, F.size(p["version"])) == p["version"])

    def placed(i: Column) -> Column:
        here = F.filter(index, lambda p: (p["word"] == F.get(w, i)) & (
            part(i - p["place"], F.size(p["key"])) == p["key"]))
        start = lambda p: i - p["place"] - p["key_place"]
        return F.transform(F.filter(here, lambda p: versioned(p, start(p))), lambda p: F.struct(
            p["label"].alias("label"), p["exact"].alias("exact"), start(p).alias("start"),
            share(p, start(p)).alias("share")))

    found = F.filter(F.flatten(F.transform("spots", placed)), lambda x: x["share"] >= F.when(
        x["exact"], 1.0).otherwise(SHARE))
    return words.withColumn("spots", spots).select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.coalesce(F.array_distinct(found), F.array().cast(
            "array<struct<label:string,exact:boolean,start:int,share:double>>")).alias("notices"))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels of every document, and where the exact phrases stand."""
    found = find_notices(read_table(spark, source_dir, "documents"))
    exact = F.filter("notices", lambda x: x["exact"])
    labels = lambda x: F.concat_ws(",", F.array_sort(F.array_distinct(
        F.transform(x, lambda y: y["label"]))))
    starts = F.transform(exact, lambda x: x["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: x["share"])), F.lit(0.0))
        .alias("score"))
