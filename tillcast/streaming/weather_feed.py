"""Incremental loading of the weather feed with Structured Streaming.

* :func:`sync_weather_feed` appends newly arrived envelope files to the raw
  weather table exactly once.  The file source records consumed files in the
  checkpoint and the file sink commits each batch in its own log, so a stop
  at any point followed by a restart, or a rerun with no new files, neither
  loses nor duplicates rows.
* :func:`upsert_weather_revisions` keeps a table keyed by state and date in
  which the latest emission wins.  The merge is a streaming aggregation whose
  state lives in the checkpoint; taking the maximum of
  ``(emitted_at, record id, values)`` is idempotent and order-free, so replays
  and any arrival order give the same table.  Each batch publishes the full
  keyed table (bounded by states x days).

Both run with ``trigger(availableNow=True)``: they drain what has arrived and
stop, which suits a scheduled weekly job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.staging import latest_by_key, weather_rows
from tillcast.sources.raw import WEATHER_RAW_SCHEMA

LATEST_COLUMNS = ["state_id", "weather_date", "temperature_max", "precipitation_sum",
                  "emitted_at"]


def record_stream(spark: SparkSession, source_dir: str, file_pattern: str | None,
                  max_files_per_trigger: int | None) -> DataFrame:
    """Weather envelopes as their files arrive.

    ``file_pattern`` picks the files of ``source_dir``, or folders with all files in them.
    """
    reader = spark.readStream.schema(WEATHER_RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(source_dir, file_pattern) if file_pattern else source_dir)


def sync_weather_feed(spark: SparkSession, source_dir: str, table_dir: str,
                      checkpoint_dir: str, file_pattern: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly arrived weather envelopes to ``table_dir`` and return the table.

    All four envelope columns are copied unchanged (the payload byte for
    byte); a record that landed twice stays twice.
    """
    stream = record_stream(spark, source_dir, file_pattern, max_files_per_trigger)
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start(table_dir))
    query.awaitTermination()
    return spark.read.schema(WEATHER_RAW_SCHEMA).parquet(table_dir)


def upsert_weather_revisions(spark: SparkSession, source_dir: str, table_dir: str,
                             checkpoint_dir: str, file_pattern: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving envelopes into a state-and-date table; latest emission wins.

    An existing key is replaced only by a record with a later emission time,
    or the same time and a greater record id.  Returns the published table.
    """
    stream = record_stream(spark, source_dir, file_pattern, max_files_per_trigger)
    staged = weather_rows(stream, ["_airbyte_emitted_at", "_airbyte_ab_id"])
    merged = latest_by_key(staged)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(*LATEST_COLUMNS).write.mode("overwrite").parquet(table_dir)

    query = (merged.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(table_dir).select(*LATEST_COLUMNS)
