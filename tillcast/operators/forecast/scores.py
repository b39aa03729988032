"""Forecast errors at all levels of the product-store hierarchy.

Sums over series are additive, so packed series rows are added up per level and key: their
daily sales in one array, and their revenue and forecasts in a short one.  Day-to-day
changes and misses follow from these sums, so single days are never shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import HISTORY_DAYS, SALES_EPOCH, SERIES_KEYS, day_number
from tillcast.operators.reports import HIERARCHY_LEVELS, hierarchy_cells

_ATTRIBUTES = ["item_id", "dept_id", "cat_id", "store_id", "state_id"]


def _scaled_errors(horizon: int, rows_at_once: int = 1000):
    """Weight and errors of each key from its daily sales in ``cells`` and its revenue and
    forecasts in ``ahead``."""
    def matrix(column) -> np.ndarray:
        values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        return np.where(np.isnan(values), 0.0, values)

    def run(batches):
        import pyarrow as pa

        for whole in batches:
            for at in range(0, whole.num_rows, rows_at_once):
                batch = whole.slice(at, rows_at_once)
                sales, ahead = matrix(batch.column("cells")), matrix(batch.column("ahead"))
                past, actual = sales[:, :-horizon], sales[:, -horizon:]
                first = np.where((past > 0).any(axis=1), (past > 0).argmax(axis=1), past.shape[1])
                changes = np.diff(past) ** 2
                changes[np.arange(changes.shape[1]) < first[:, None]] = 0.0
                scale = changes.sum(axis=1) / np.maximum(changes.shape[1] - first, 1)
                kept = (ahead[:, 0] > 0) & (scale > 0)
                last_week = past[:, -7:][:, np.arange(horizon) % 7]
                errors = [np.sqrt(np.mean((f - actual)[kept] ** 2, axis=1) / scale[kept])
                          for f in (ahead[:, 1:], last_week)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("level").filter(pa.array(kept)), pa.array(ahead[kept, 0]),
                     *map(pa.array, errors)], ["level", "revenue", "error", "naive_error"])
    return run


def hierarchy_forecast_score(cells: DataFrame, calendar: DataFrame, prices: DataFrame,
                             forecasts: DataFrame, horizon: int = 28,
                             n_days: int = HISTORY_DAYS, epoch: str = SALES_EPOCH) -> DataFrame:
    """Revenue-weighted scaled error per level, beside that of the repeated last week.

    ``cells`` are packed series rows (copies of an id count once), ``calendar`` has
    ``day_num`` and ``wm_yr_wk``, and ``forecasts`` covers the last ``horizon`` days by
    ``item_id, store_id, calendar_date``.  A key's error is the root of its mean squared
    miss over the mean squared day-to-day change of its earlier sales, from its first
    sale on.  Its weight is the revenue of the ``horizon`` days before.  A missing value
    counts as 0; keys without revenue or without any change are left out.
    """
    start = n_days - horizon + 1
    weighed = range(start - horizon, start)
    # The rows of an item stay together, so most of its sums are complete before a shuffle.
    width = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sales = hierarchy_cells(cells.repartition(width, "item_id").dropDuplicates(["item_id", "id"]))

    # Only these days are read for the revenue.
    recent = F.array(*[F.get("cells", F.lit(day - 1)) for day in weighed])
    units = cells.select("id", *_ATTRIBUTES, recent.alias("units")).dropDuplicates(["id"]).select(
        *_ATTRIBUTES, F.posexplode("units").alias("pos", "units")).where("units <> 0")
    weeks = calendar.select((F.col("day_num") - weighed[0]).alias("pos"), "wm_yr_wk").where(
        F.col("pos").between(0, horizon - 1))
    lowest = prices.join(weeks, "wm_yr_wk", "left_semi").groupBy(
        "item_id", "store_id", "wm_yr_wk").agg(F.min("sell_price").alias("price"))
    revenue = units.join(weeks, "pos").join(lowest, ["item_id", "store_id", "wm_yr_wk"]).groupBy(
        *_ATTRIBUTES).agg(F.sum(F.col("units") * F.col("price")).alias("revenue"))

    day = day_number(F.col("calendar_date"), epoch)
    steps = [F.sum(F.when(day == d, F.col("forecast_value"))) for d in range(start, n_days + 1)]
    owners = cells.select(*_ATTRIBUTES).dropDuplicates(list(SERIES_KEYS))
    forecast = forecasts.groupBy(*SERIES_KEYS).agg(F.array(F.lit(0.0), *steps).alias("cells")).join(
        owners, list(SERIES_KEYS))
    ahead = hierarchy_cells(forecast.select(*_ATTRIBUTES, "cells").unionByName(revenue.select(
        *_ATTRIBUTES, F.array("revenue", *[F.lit(0.0)] * horizon).alias("cells"))))

    keys = sales.join(ahead.withColumnRenamed("cells", "ahead"), ["level", "key"]).select(
        "level", "cells", "ahead").mapInArrow(
        _scaled_errors(horizon), "level string, revenue double, error double, naive_error double")

    def weighted(error: str):
        return F.sum(F.col("revenue") * F.col(error)) / F.sum("revenue")

    scores = keys.groupBy("level").agg(
        F.count(F.lit(1)).alias("n"), weighted("error").alias("score"),
        weighted("naive_error").alias("naive_score"))
    levels = cells.sparkSession.createDataFrame([(n,) for n, _ in HIERARCHY_LEVELS],
                                                "level string")
    return levels.join(scores, "level", "left").select(
        "level", F.coalesce("n", F.lit(0)).cast("long").alias("n_keys"), "score", "naive_score")
