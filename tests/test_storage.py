"""Landing, registering, storing and incremental loading."""

import io
import json
import os
import zipfile

import pytest

from reference import data_dir
from tillcast.streaming import weather_feed


def test_sync_weather_feed_adds_nothing_on_rerun(spark, small_dir, tmp_path):
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    raw = spark.read.parquet(os.path.join(small_dir, "weather_raw.parquet"))
    first = weather_feed.sync_weather_feed(spark, small_dir, table, ckpt,
                                           file_pattern="weather_raw*")
    assert sorted(first.collect()) == sorted(raw.collect())
    again = weather_feed.sync_weather_feed(spark, small_dir, table, ckpt,
                                           file_pattern="weather_raw*")
    assert again.count() == raw.count()


def test_upsert_matches_batch_latest_in_any_split(spark, small_dir, tmp_path):
    from tillcast.operators.staging import stage_weather_latest

    raw = spark.read.parquet(os.path.join(small_dir, "weather_raw.parquet"))
    rows = raw.collect()
    src = tmp_path / "arriving"
    # Deliver the records newest first, in three files, one file per batch.
    rows.sort(key=lambda r: -r._airbyte_emitted_at)
    for i in range(3):
        part = rows[i::3]
        spark.createDataFrame(part, raw.schema).coalesce(1).write.parquet(str(src / f"b{i}"))
    for i in range(3):
        for name in os.listdir(src / f"b{i}"):
            if name.endswith(".parquet"):
                os.rename(src / f"b{i}" / name, src / f"part{i}.parquet")
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    got = weather_feed.upsert_weather_revisions(spark, str(src), table, ckpt,
                                                file_pattern="part*.parquet",
                                                max_files_per_trigger=1)
    want = stage_weather_latest(raw)
    assert sorted(got.collect()) == sorted(want.collect())
    replay = weather_feed.upsert_weather_revisions(spark, str(src), table, ckpt,
                                                   file_pattern="part*.parquet")
    assert sorted(replay.collect()) == sorted(want.collect())


def test_published_views_follow_the_raw_folders(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from tillcast.plans import jobs, layers
    from tillcast.sources.raw import RAW_TABLES, read_table

    def copy(name, rows, mode="overwrite"):
        rows.write.mode(mode).parquet(str(tmp_path / f"{name}.parquet"))

    for name in RAW_TABLES:
        copy(name, read_table(spark, small_dir, name))
    folder = str(tmp_path)
    layers.publish_gold(spark, folder)
    jobs_of = {"stg_calendar": jobs.stage_calendar, "stg_sell_prices": jobs.stage_sell_prices,
               "stg_sales": jobs.unpivot_sales, "stg_weather": jobs.stage_weather,
               "fct_daily_sales": jobs._fact, "fct_demand_features": jobs._features}

    def digest(table):
        windows = ("sales_lag", "rolling_")  # rows tied on a date take any order there
        columns = [c for c in table.columns if not c.startswith(windows)]
        return table.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()

    def check():
        counts = {}
        for view, job in jobs_of.items():
            want, got = job(spark, folder), spark.table(view)
            assert got.columns == want.columns and got.dtypes == want.dtypes, view
            assert digest(got) == digest(want), view
            counts[view] = got.count()
        return counts

    before = check()
    wide = read_table(spark, small_dir, "sales_wide").limit(2)
    copy("sales_wide", wide.withColumn("id", F.concat(F.lit("new"), "id")), "append")
    for name in ("sell_prices", "weather_raw"):
        copy(name, read_table(spark, small_dir, name).limit(3), "append")
    copy("calendar_days", read_table(spark, small_dir, "calendar_days").limit(1).withColumn(
        "date", F.lit("2030-01-01")), "append")
    after = check()
    assert all(after[view] > before[view] for view in jobs_of)

    copy("calendar_days", read_table(spark, small_dir, "calendar_days").limit(1).withColumn(
        "date", F.lit("2011")), "append")
    with pytest.raises(Exception, match="2011"):
        layers.build_silver_layer(spark, folder)
