"""Helpers shared by the text operators: words of UTF-8 bytes, Arrow maps, stored steps."""

from __future__ import annotations

import re
import sys
import types
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.session import storage_path, storage_root

#: A-Z become a-z; every other ASCII character but digits and letters becomes a space.
PLAIN_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256))

#: Rows that a Python step holds at a time.
ROWS = 1000

_BLANK = re.compile(rb"[ \t-\r]")


def word_pieces(raw: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Words between ASCII white space, in lists from about ``size`` bytes each, so
    that a text of any length is never held as one list of words."""
    start = 0
    while start < len(raw):
        end = start + size
        if end < len(raw):
            blank = _BLANK.search(raw, end)
            end = blank.start() if blank else len(raw)
        yield raw[start:end].split()
        start = end


def without_words(raw: bytes, word: re.Pattern, drop: Sequence[bool]) -> bytes:
    """The text without the words marked in ``drop``; each takes along what follows it
    up to the next word."""
    starts = [m.start() for m in word.finditer(raw)]
    ends = [*starts[1:], len(raw)]
    kept = [raw[a:b] for a, b, gone in zip(starts, ends, drop) if not gone]
    return raw[:starts[0]] + b"".join(kept) if starts else raw


def map_arrow(df: DataFrame, step: Callable, schema: str, memory: str | None = None) -> DataFrame:
    """Run ``step`` on ``ROWS`` rows at a time; it takes a RecordBatch and returns columns
    (a dict of arrays or lists) in the order of ``schema``.

    ``memory`` names the :func:`worker_store` that ``step`` uses.  A worker that served
    another step before gives up what it remembered for that one.
    """
    def run(batches):
        import pyarrow as pa

        release_stores(memory)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                yield pa.RecordBatch.from_pydict(step(batch.slice(first, ROWS)))

    return df.mapInArrow(run, schema)


def texts_of(df: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """Just the id (as ``id``) and the text (as UTF-8 ``raw``; null stays null)."""
    return df.select(F.col(id_col).cast("long").alias("id"),
                     F.col(text_col).cast("binary").alias("raw"), *more)


def text_mark(text: Column) -> Column:
    """Tells texts with the same id apart."""
    return F.xxhash64(text.cast("binary"))


def without_rows(docs: DataFrame, bad: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id and text are not in ``bad(id, mark)``.

    Both decide, so a row goes or stays whatever other rows share its id, and rows
    without an id are judged like any other.
    """
    bad = bad.select(F.col("id").alias("bad_id"), F.col("mark").alias("bad_mark"))
    same = docs["doc_id"].eqNullSafe(bad["bad_id"]) & text_mark(docs["text"]).eqNullSafe(
        bad["bad_mark"])
    return docs.join(bad, same, "left_anti")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs no earlier step, and branches that
    use the table do not compute it again.
    """
    path = storage_path(df.sparkSession, "corpus-steps", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of a small table; Spark's cleaner removes it."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(storage_root(df.sparkSession))
    return df.checkpoint()


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


_STORE = "_tillcast_store_"


def worker_store(name: str) -> dict:
    """A dict that lives as long as its Python worker and is shared by the worker's tasks."""
    return vars(sys.modules.setdefault(_STORE + name, types.ModuleType(name)))


def release_stores(keep: str | None = None) -> None:
    """Forget what this worker remembers under any other name."""
    for module in [m for m in sys.modules if m.startswith(_STORE) and m != f"{_STORE}{keep}"]:
        del sys.modules[module]
