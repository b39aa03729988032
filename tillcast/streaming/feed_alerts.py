"""Alerts for weather feeds that fall silent, kept up to date from the stream of records.

A feed is silent when more than 14 days pass without a record, by the records' own times.
The stream may bring records late and in any order, so an alert can turn out to be wrong or
to end.  Each batch therefore adds its times to those known and publishes them together with
the alerts that follow from all of them.  A batch that is done again adds nothing, and
readers find the alerts before or after a batch, each silence once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.sources import snapshots
from tillcast.streaming.weather_feed import record_stream

SILENCE_MS = 14 * 24 * 3600 * 1000
_TIMES = "feed_state string, emitted_at long"
_ALERTS = "feed_state string, silent_since long, alert_at long, resumed_at long"


def silences(times: DataFrame, limit: int = SILENCE_MS) -> DataFrame:
    """``(feed_state, silent_since, alert_at, resumed_at)`` of every silence.

    ``times(feed_state, emitted_at)`` may repeat.  A feed's last record is followed by the
    latest time of all feeds; exactly ``limit`` milliseconds are no silence.
    """
    end = times.agg(F.max("emitted_at").alias("end"))
    following = F.lead("emitted_at").over(Window.partitionBy("feed_state").orderBy("emitted_at"))
    rows = times.where("emitted_at IS NOT NULL").distinct().withColumn("resumed_at", following)
    return rows.join(F.broadcast(end)).where(
        F.coalesce("resumed_at", "end") - F.col("emitted_at") > limit).select(
        "feed_state", F.col("emitted_at").alias("silent_since"),
        (F.col("emitted_at") + limit).alias("alert_at"), "resumed_at")


def watch_feeds(spark: SparkSession, source_dir: str, root: str, checkpoint_dir: str,
                file_pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read what has arrived since the last call and return the alerts table."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        before, run = snapshots.latest(spark, root), uuid.uuid4().hex
        times = before.read(spark, "times", _TIMES).union(
            batch.select("feed_state", F.col("_airbyte_emitted_at"))).distinct()
        parts = {"times": snapshots.write_parts(times.coalesce(1), root, "times", run)}
        known = snapshots.Snapshot(root, parts=parts).read(spark, "times", _TIMES)
        parts["alerts"] = snapshots.write_parts(silences(known).coalesce(1), root, "alerts", run)
        snapshots.commit(spark, before, run, parts)

    stream = record_stream(spark, source_dir, file_pattern, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return snapshots.latest(spark, root).read(spark, "alerts", _ALERTS)
