"""Stable assignment of records to weighted shards by rendezvous hashing.

Every shard draws a number for a record from a hash of the record's key and the shard's
number, scaled by the shard's weight; the highest number wins.  A new shard can only win
records for itself, and a removed one only gives its own away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.sources.raw import read_table

SHARDS = 40
#: Parts of a shard that are numbered side by side.
PARTS = 1024


def shard_of(keys: Sequence[str], weights: Sequence[float]) -> Column:
    """Number of the shard that wins a record.  Weights are positive; null keys hash like
    any other value, and equal keys always share a shard."""
    def draw(weight: Column, shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(*keys, shard), 11)
        return F.struct((-weight / F.log((bits + 0.5) / 2.0**53)).alias("draw"),
                        shard.alias("shard"))

    drawn = F.transform(F.array(*[F.lit(float(w)) for w in weights]), draw)
    return F.array_max(drawn)["shard"].cast("int")


def with_slots(df: DataFrame, shard: str, keys: Sequence[str]) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as column ``slot``.

    A shard is numbered in ``PARTS`` parts at once, each from the number of rows in the
    parts before it, so no task sorts a whole shard.
    """
    part = F.pmod(F.xxhash64(*keys), F.lit(PARTS)).alias("_part")
    sizes = df.select(shard, part).groupBy(shard, "_part").count()
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(F.col(shard).alias("_shard"), F.col("_part").alias("_of"),
                         F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(*keys))
    numbered = df.withColumn("_part", part).withColumn("_row", within)
    # one row per shard and part, whatever the number of records
    joined = numbered.join(F.broadcast(sizes), (F.col(shard) == F.col("_shard"))
                           & (F.col("_part") == F.col("_of")))
    return joined.withColumn("slot", F.col("_before") + F.col("_row") - 1).drop(
        "_part", "_row", "_shard", "_of", "_before")


def write_shards(df: DataFrame, keys: Sequence[str], weights: Sequence[float], path: str) -> None:
    """Write the records as Parquet, one folder ``shard=<n>`` per shard."""
    (df.withColumn("shard", shard_of(keys, weights)).hint("rebalance", "shard")
     .write.partitionBy("shard").parquet(path))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more.

    ``size`` counts the text's UTF-8 bytes (null: none) and 16 for the record itself.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", (F.octet_length(raw) + 16).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(["doc_id"], [1.0] * shards).alias("shard"),
        shard_of(["doc_id"], [1.0] * (shards + 1)).alias("grown_shard"))
    return with_slots(rows, "shard", ["doc_id"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents over 40 equal shards."""
    return shard_documents(read_table(spark, source_dir, "documents"))
