"""Token ids of whole texts, by a public tokenizer file."""

from __future__ import annotations

import os
import re
import string

import numpy as np
from pyspark.sql import DataFrame

from tillcast.llm.common import map_arrow, texts_of, worker_store

#: Words after which a Python worker forgets those that it met only long ago.
REMEMBERED = 400_000

_LATIN = re.compile("[a-zß-öø-ÿ]+")


class WordIds(dict):
    """Token ids of words as 32-bit numbers; a word is encoded when it is first looked up.

    Signs after a word are pieces of their own.  Words of Latin letters reach the
    vocabulary letter by letter, so they skip the tokenizer's general text steps.  Words that
    were not met again since the memory was last full are forgotten.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.earlier = Tokenizer.from_str(definition), {}
        shown = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.model, self.letters = self.tokenizer.model, {
            ord(c): shown(c)[0][0] for c in map(chr, range(256)) if _LATIN.fullmatch(c)}

    def make_room(self) -> None:
        if len(self) > REMEMBERED:
            self.earlier = dict(self)
            self.clear()

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = self._learn(word)
        self[word] = ids
        return ids

    def _learn(self, word: str) -> bytes:
        core = word.rstrip(string.punctuation)
        if not _LATIN.fullmatch(lower := core.lower()):
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif core != word:
            return self[core] + self[word[len(core):]]
        else:
            found = [token.id for token in self.model.tokenize(lower.translate(self.letters))]
        return np.array(found, "<u4").tobytes()


def terms_seen(ids: list[bytes]) -> bytes:
    """The number of texts, of all their token ids, and of the texts that hold each id."""
    texts = [np.frombuffer(raw, "<u4") for raw in ids]
    seen = np.zeros(3 + max((int(t.max()) for t in texts if len(t)), default=0), "<i4")
    met = np.zeros(len(seen) - 2, bool)
    for text in texts:
        met[text] = True
        terms = np.flatnonzero(met)
        met[terms] = False
        seen[2 + terms] += 1
    seen[:2] = len(texts), sum(map(len, texts))
    return seen.tobytes()


def encode(texts, words: WordIds, end: int | None = None):
    """Token ids of each text of an Arrow array, as 32-bit numbers in an Arrow array.

    Each distinct word is looked up once.  This holds for tokenizers whose pieces never
    span white space, such as BPE with word ends.  ``end`` follows every text; null and
    empty texts have no other id.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    try:
        texts = texts.cast(pa.string())
    except pa.ArrowInvalid:  # bytes that are no characters
        texts = pa.array([(raw or b"").decode("utf-8", "replace") for raw in texts.to_pylist()],
                         pa.string())
    # A text that starts or ends with white space yields empty words, which have no ids.
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    coded = split.flatten().dictionary_encode()
    words.make_room()
    found = [words[w] for w in coded.dictionary.to_numpy(zero_copy_only=False)]
    found.append(b"" if end is None else np.array([end], "<u4").tobytes())
    size = np.fromiter(map(len, found), np.int64, len(found)) // 4
    begin, ids = np.cumsum(size) - size, np.frombuffer(b"".join(found), "<u4")
    ends = split.offsets.to_numpy() - split.offsets[0].as_py()
    word = np.insert(coded.indices.to_numpy(), ends[1:], len(found) - 1)
    lengths = size[word]
    total = np.concatenate(([0], np.cumsum(lengths)))
    out = ids[np.arange(total[-1]) + np.repeat(begin[word] - total[:-1], lengths)]
    offsets = total[ends + np.arange(len(ends))] * 4
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(out)])


def definition(path: str | None = None) -> str:
    """The tokenizer file's content; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        return f.read()


def token_ids(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
              end_id: int = 2) -> DataFrame:
    """``(id, ids binary, seen binary)``: each text's ids and then ``end_id``, as 32-bit
    numbers.  Some rows also have in ``seen`` the counts of :func:`terms_seen` over
    themselves and the rows after them.

    ``tokenizer`` is the content of a tokenizer file.  Null and empty texts have the end
    id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def step(batch):
        import pyarrow as pa

        words = worker_store("tokens").setdefault(shared.value, WordIds(shared.value))
        ids = encode(batch.column(1), words, end_id).cast(pa.binary())
        seen = [terms_seen(ids.to_pylist()), *[None] * (len(ids) - 1)]
        return {"id": batch.column(0), "ids": ids, "seen": pa.array(seen, pa.binary())}

    return map_arrow(texts_of(docs, id_col, text_col), step, "id long, ids binary, seen binary",
                     memory="tokens")
