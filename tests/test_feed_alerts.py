"""Alerts for silent weather feeds; all records here are made up."""

import itertools

from tillcast.sources.raw import WEATHER_RAW_SCHEMA
from tillcast.streaming import feed_alerts

DAY = 24 * 3600 * 1000
RECORDS = {"CA": [0, 14, 28, 43], "TX": [0, 0, 20, 60], "WI": [30]}
WANTED = {("CA", 28, 42, 43), ("CA", 43, 57, None), ("TX", 0, 14, 20), ("TX", 20, 34, 60), ("WI", 30, 44, None)}


def test_alerts_do_not_depend_on_order_or_restarts(spark, tmp_path):
    records = [(s, d) for s, days in RECORDS.items() for d in days]
    for number, step in enumerate((1, -1, 3)):
        folder, out = tmp_path / f"in{number}", tmp_path / f"out{number}"
        watch = lambda files: feed_alerts.watch_feeds(
            spark, str(folder), f"{out}/tables", f"{out}/checkpoint", max_files_per_trigger=files)
        order = records[::step] if abs(step) == 1 else [*itertools.chain(*(records[k::3] for k in range(3)))]
        for half in (order[:4], order[4:]):
            for state, day in half:
                spark.createDataFrame([("id", day * DAY, "{}", state)], WEATHER_RAW_SCHEMA).coalesce(
                    1).write.mode("append").parquet(str(folder))
            alerts = watch(2)
        for _ in range(2):
            got = [(r.feed_state, *[x if x is None else x // DAY for x in r[1:]]) for r in alerts.collect()]
            assert len(got) == len(WANTED) and set(got) == WANTED
            alerts = watch(None)  # again, without new records
