"""Toxicity of texts, scored after obfuscated words are restored.

1. A character model (trigrams) is counted over all texts.
2. Disguised words (``1d10t``, ``i d i o t``, ``i.d.i.o.t``, ``idiiiiot``) pass a noisy channel: each
   character opens a lattice of the letters it may stand for, and the best path under
   the character model is the restored word.
3. The evidence of a restored word is how much more often it, or a word with the same
   beginning, occurs in texts labelled toxic.  A logistic model weighs a text's
   strongest words.

The evidence of a training text's own words is taken without that text, so words that
occur once do not count as proof.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from heapq import nlargest

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.common import (map_arrow, text_mark, texts_of, without_rows, word_pieces,
                                 worker_store)
from tillcast.sources.raw import read_table

#: Labelled texts that the classifier is fitted on, drawn by a hash of their ids.
TRAINING_ROWS = 6000
#: Texts from this score on count as toxic.
TOXIC_FROM = 0.7

#: Letters that digits and signs stand for in disguised words.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
    "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
#: Log probabilities of the channel: a letter written as a sign, a sign or repeated letter
#: that was put in, and a blank that was put in between letters.
AS_SIGN, PUT_IN, SPACED = -0.5, -3.0, -0.2

STRONGEST = 4
PRIOR_TEXTS = 4.0
PREFIXES = (4, 5, 6, 7, 8, 9)
REMEMBERED = 1_000_000

#: Character classes of UTF-8 bytes: 1-26 a-z, 27 beyond ASCII, 0 all else.
_CLASS = np.array([c - 96 if 97 <= c <= 122 else 27 if c > 127 else 0 for c in range(256)])
_SPELLED = re.compile(rb"(?<!\S)(?:[^\s\x80-\xff] ){2,}[^\s\x80-\xff](?!\S)")
_SIGN_RUN = re.compile(rb"([^a-z0-9\x80-\xff])\1\1+")
_DISGUISED = re.compile(rb"[a-z\x80-\xff][0-9@$!|+]|[0-9@$!|+][a-z\x80-\xff]|([a-z])\1\1|\x1f")
_AROUND = b".,;:!?\"'()[]{}<>*#%&-_/|=~`^\\"
_SPACED_OUT = bytes(c if _CLASS[c] else 32 for c in range(256))
_BLANK = 0x1F  # stands for a blank or other separator between single letters
_BETWEEN = re.compile(rb"[^a-z0-9@$!|+\x80-\xff]+")
_SEPARATED = re.compile(rb"(?<![a-z0-9\x80-\xff])(?:[a-z0-9@$!|+][^a-z0-9@$!|+\x80-\xff]+){2,}"
                        rb"[a-z0-9@$!|+](?![a-z0-9\x80-\xff])")
_LETTER = re.compile(rb"[a-z\x80-\xff]")


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probabilities of a character after two others, counted over all texts.

    The table has 28 x 28 x 28 entries, whatever the size of the corpus.
    """
    def run(batches):
        import pyarrow as pa

        counts = np.zeros(28**3, np.int64)
        for batch in batches:
            for raw in batch.column(0).to_pylist():
                for start in range(0, len(raw or b""), 1 << 22):
                    part = raw[max(start - 2, 0):start + (1 << 22)].lower()
                    c = _CLASS[np.frombuffer(b"  " * (not start) + part, np.uint8)]
                    counts += np.bincount(c[:-2] * 784 + c[1:-1] * 28 + c[2:], minlength=28**3)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"code": found, "n": counts[found]})

    rows = (docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "code long, n long")
            .groupBy("code").agg(F.sum("n").alias("n")).collect())
    counts = np.full(28**3, 0.5)
    for code, n in rows:
        counts[code] += n
    counts = counts.reshape(28, 28, 28)
    return np.log(counts / counts.sum(2, keepdims=True))


def decode(word: bytes, model: np.ndarray) -> list[bytes]:
    """The most likely words behind a disguised one (Viterbi over its lattice)."""
    states: dict = {(0, 0): (0.0, None)}  # what was read is a chain of (before, letter)
    for i, char in enumerate(word):
        repeated = word[i - 1:i] == word[i:i + 1] and word[i:i + 1] * 3 in word
        if char == _BLANK:
            options = [(b"", 0, SPACED), (b" ", 0, 0.0)]
        elif signs := STANDS_FOR.get(chr(char)):
            options = [(s.encode(), ord(s) - 96, AS_SIGN) for s in signs] + [(b"", 0, PUT_IN)]
        elif _CLASS[char]:
            options = [(bytes([char]), int(_CLASS[char]), 0.0)] + repeated * [(b"", 0, PUT_IN)]
        else:
            options = [(b"", 0, 0.0)]
        reached: dict = {}
        for (a, b), (score, text) in states.items():
            for out, c, cost in options:
                to = (b, c) if out else (a, b)
                total = score + cost + (model[a, b, c] if out else 0.0)
                if to not in reached or total > reached[to][0]:
                    reached[to] = total, (text, out) if out else text
        states = reached
    ends = [(s + model[a, b, 0], t) for (a, b), (s, t) in states.items()]
    best = max(s for s, _ in ends)
    return max(_spelled(t) for s, t in ends if s == best).split()


def _spelled(chain: tuple | None) -> bytes:
    letters = []
    while chain:
        chain, letter = chain
        letters.append(letter)
    return b"".join(reversed(letters))


def restore(token: bytes, model: np.ndarray) -> list[bytes]:
    """The plain words of one lower-cased token between blanks."""
    token, words, at = _SIGN_RUN.sub(b"", token), [], 0
    for spelled in _SEPARATED.finditer(token):
        if _LETTER.search(spelled[0]):
            words += _read(token[at:spelled.start()], model)
            words += _read(_BETWEEN.sub(b"\x1f", spelled[0]), model)
            at = spelled.end()
    return words + _read(token[at:], model)


def _read(part: bytes, model: np.ndarray) -> list[bytes]:
    """Words of a token's part; a sign before its first letter is read as a letter too."""
    rest = part.lstrip(_AROUND + b"\x1f")
    core = rest.rstrip(_AROUND + b"\x1f")
    words = decode(core, model) if _DISGUISED.search(core) else core.translate(_SPACED_OUT).split()
    sign = part[:len(part) - len(rest)].rstrip(b"\x1f")[-1:]
    if sign and chr(sign[0]) in STANDS_FOR and _LETTER.match(core):
        words += decode(sign + core, model)
    return words


def tokens_of(raw: bytes | None) -> set[bytes]:
    """Distinct tokens of a text; letters spelled out with blanks form one token."""
    found: set[bytes] = set()
    text = _SPELLED.sub(lambda m: m[0].replace(b" ", b"\x1f"), (raw or b"").lower())
    for words in word_pieces(text):
        found.update(words)
    return found


def traits(word: bytes) -> list[int]:
    """Hashes of a word and its beginnings, which related words share."""
    parts = [word + b"$", *(word[:k] for k in PREFIXES if len(word) > k)]
    return [xxhash.xxh32_intdigest(p) for p in parts]


@dataclass
class ToxicityModel:
    characters: np.ndarray
    weights: np.ndarray
    evidence: dict[int, float] = field(default_factory=dict)

    def strongest(self, raw: bytes | None, memory: dict) -> list[float]:
        """Evidence of a text's strongest distinct words, and the log of its length.
        ``memory["tokens"]`` keeps what tokens were found to say."""
        known, tokens = memory["tokens"], tokens_of(raw)
        if len(known) > REMEMBERED:
            known.clear()
        for token in tokens.difference(known):
            words = restore(token, self.characters)
            best = max(((max(self.evidence.get(t, 0.0) for t in traits(w)), w) for w in words),
                       default=(0.0, b""))
            known[token] = best if best[0] else None
        hits = {known[t] for t in tokens} - {None}
        return _inputs([e for e, _ in nlargest(STRONGEST, hits)], len(tokens))


def _inputs(evidence, size: int) -> list[float]:
    return [*evidence, *[0.0] * (STRONGEST - len(evidence)), np.log1p(size), 1.0]


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``labels(doc_id, toxic)`` and the texts of ``docs``.

    At most ``TRAINING_ROWS`` labelled texts are used.  Null labels and labels without a
    text are left out; with no labels at all every text scores one half.
    """
    characters = character_model(docs)
    shared = docs.sparkSession.sparkContext.broadcast(characters)
    chosen = (labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS))

    def step(batch):
        import pyarrow as pa

        found = []
        for raw in batch.column(1).to_pylist():
            words = {w for t in tokens_of(raw) for w in restore(t, shared.value)}
            rows = [traits(w) for w in words]
            found.append(np.array([r + r[:1] * (1 + len(PREFIXES) - len(r)) for r in rows],
                                  np.uint32).tobytes())
        return {"toxic": batch.column(2), "traits": pa.array(found, pa.binary())}

    texts = texts_of(docs, "doc_id", "text").join(F.broadcast(chosen), "id")
    rows = map_arrow(texts, step, "toxic int, traits binary").collect()
    toxic = np.array([r.toxic for r in rows], float)
    words = [np.frombuffer(r.traits, np.uint32).reshape(-1, 1 + len(PREFIXES)) for r in rows]
    return _fitted(characters, toxic, words)


def _fitted(characters, toxic, words) -> ToxicityModel:
    if not len(toxic):
        return ToxicityModel(characters, np.zeros(STRONGEST + 2))
    ids = np.empty(0, np.uint32)
    for k in range(0, len(words), 500):
        ids = np.union1d(ids, np.concatenate([w.ravel() for w in words[k:k + 500]]))
    texts, bad = np.zeros(len(ids)), np.zeros(len(ids))
    for w, y in zip(words, toxic):
        own = np.unique(np.searchsorted(ids, w))
        texts[own] += 1
        bad[own] += y
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)

    def evidence(bad, texts):
        odds = (bad + PRIOR_TEXTS * rate) / (texts - bad + PRIOR_TEXTS * (1 - rate))
        return np.maximum(np.log(odds) - np.log(rate / (1 - rate)), 0)

    x = []
    for w, y in zip(words, toxic):
        p = np.searchsorted(ids, w)
        own = evidence(bad[p] - y, texts[p] - 1).max(1, initial=0)
        x.append(_inputs(np.sort(own)[::-1][:STRONGEST], len(p)))
    x = np.array(x)
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps of a logistic regression with a weak prior
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(slope, x.T @ (toxic - p) - 0.1 * weights)
    seen = bad > 0  # traits of clean texts alone are no evidence
    found = evidence(bad[seen], texts[seen])
    return ToxicityModel(characters, weights, dict(zip(ids[seen].tolist(), found.tolist())))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``(doc_id, score)``: the chance that each text is toxic; null counts as empty."""
    return _scored(docs, model, id_col, text_col).select(F.col("id").alias("doc_id"), "score")


def _scored(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """``(id, mark, score)`` with the mark of each row's text."""
    shared, name = docs.sparkSession.sparkContext.broadcast(vars(model)), uuid.uuid4().hex

    def step(batch):
        own, memory = ToxicityModel(**shared.value), worker_store("toxicity")
        if memory.get("model") != name:
            memory.update(model=name, tokens={})
        x = np.array([own.strongest(raw, memory) for raw in batch.column(1).to_pylist()])
        return {"id": batch.column(0), "mark": batch.column(2),
                "score": 1 / (1 + np.exp(-np.clip(x @ own.weights, -30, 30)))}

    texts = texts_of(docs, id_col, text_col, text_mark(F.col(text_col)).alias("mark"))
    return map_arrow(texts, step, "id long, mark long, score double", memory="toxicity")


def held_out(doc_id: Column) -> Column:
    """A fixed third of all ids, whose labels are never used for fitting."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labels that are not held out."""
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").filter(~held_out(F.col("doc_id")))
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``TOXIC_FROM``, unchanged."""
    model = fit(docs, labels.filter(~held_out(F.col("doc_id"))))
    return without_rows(docs, _scored(docs, model).filter(F.col("score") >= TOXIC_FROM))
