"""Sales reports over the daily fact and the demand features.

Every report is one or two aggregations.  Aggregations run partial
(map-side) first, so a store or state that holds a large share of the rows
costs one partial row per task, not a hot reducer.  Results that are ranked or
compared across periods are small by construction (bounded by stores, states,
months or weeks) before any window runs over them.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import SALES_EPOCH, SNAP_STATES, date_of_day
from tillcast.operators.facts import DAILY_SALES_FACT_SQL, DEMAND_FEATURES_SQL
from tillcast.operators.staging import STAGE_CALENDAR_SQL, UNPIVOT_SALES_SQL, explode_cells


def _revenue(sales="sales", price="sell_price"):
    """Sum of units x price over priced rows, 0 when no row has a price."""
    return F.coalesce(
        F.sum(F.when(F.col(price).isNotNull(), F.col(sales) * F.col(price))),
        F.lit(0.0))


def sales_kpis(fact: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Total units and number of selling series between two dates (inclusive).

    Rows without a calendar date are excluded; rows repeated by the fact's
    joins count each time.  The defaults cover the whole history.
    """
    rows = fact.where(F.col("calendar_date").isNotNull())
    if start is not None:
        rows = rows.where(F.col("calendar_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("calendar_date") <= F.lit(end).cast("date"))
    selling = F.when(F.col("sales") > 0, F.struct("item_id", "store_id"))
    return rows.agg(
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_units"),
        F.count_distinct(selling).cast("long").alias("active_series"))


def sales_trend(fact: DataFrame) -> DataFrame:
    """Units per calendar month and the change from the previous month present."""
    monthly = (fact.where(F.col("calendar_date").isNotNull())
               .groupBy(F.trunc("calendar_date", "month").alias("period_start"))
               .agg(F.sum("sales").alias("units")))
    # One row per month: the ordering window runs over a few dozen rows.
    w = Window.orderBy("period_start")
    return monthly.select("period_start", "units",
                          (F.col("units") - F.lag("units").over(w)).alias("change"))


def daily_sales_by_state(fact: DataFrame) -> DataFrame:
    """Units per (state_id, calendar_date); null values form their own groups."""
    return fact.groupBy("state_id", "calendar_date").agg(F.sum("sales").alias("units"))


def product_performance(fact: DataFrame) -> DataFrame:
    """Units, mean daily units and revenue by item, by department and by store.

    One grouping-sets aggregation reads the fact once for all three levels.
    """
    agg = fact.groupingSets(
        [["item_id"], ["dept_id"], ["store_id"]], "item_id", "dept_id", "store_id"
    ).agg(
        F.grouping("item_id").alias("g_item"), F.grouping("dept_id").alias("g_dept"),
        F.sum("sales").alias("units"), F.count(F.lit(1)).alias("n"), _revenue().alias("revenue"))
    level = (F.when(F.col("g_item") == 0, F.lit("item"))
             .when(F.col("g_dept") == 0, F.lit("dept")).otherwise(F.lit("store")))
    key = (F.when(F.col("g_item") == 0, F.col("item_id"))
           .when(F.col("g_dept") == 0, F.col("dept_id")).otherwise(F.col("store_id")))
    return agg.select(level.alias("level"), key.alias("key"), "units",
                      (F.col("units") / F.col("n")).alias("mean_daily"), "revenue")


def _pearson(y: str, x: str):
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0),
                  sxy / F.sqrt(sxx * syy))


def weather_correlation(fact: DataFrame) -> DataFrame:
    """Per state, correlation of daily units with temperature and precipitation.

    Units are summed and the weather averaged per state and day first; a
    correlation is null with fewer than two days or no variance, never an
    error.  A state without weather gets counts of 0.
    """
    daily = (fact.where(F.col("state_id").isNotNull() & F.col("calendar_date").isNotNull())
             .groupBy("state_id", "calendar_date")
             .agg(F.sum("sales").alias("units"), F.avg("temperature_max").alias("temp"),
                  F.avg("precipitation_sum").alias("precip")))
    return daily.groupBy("state_id").agg(
        F.count("temp").alias("n_temp"), _pearson("units", "temp").alias("r_temp"),
        F.count("precip").alias("n_precip"), _pearson("units", "precip").alias("r_precip"))


FEATURE_SUMS = ["sales", "sales_lag_7", "sales_lag_14", "sales_lag_28",
                "rolling_avg_7d", "rolling_avg_28d"]


def feature_trends(features: DataFrame) -> DataFrame:
    """Daily totals of sales, lagged sales and moving averages over all series."""
    return features.groupBy("calendar_date").agg(
        *[F.sum(c).alias(f"sum_{c}") for c in FEATURE_SUMS])


def actuals_with_forecast(fact: DataFrame, forecast: DataFrame) -> DataFrame:
    """Actual daily total units followed by forecast daily totals.

    Forecast totals add point forecasts only; interval bounds do not add up
    across series and are left out.
    """
    actual = (fact.where(F.col("calendar_date").isNotNull()).groupBy("calendar_date")
              .agg(F.sum("sales").alias("units")).withColumn("kind", F.lit("actual")))
    ahead = (forecast.groupBy(F.to_date("forecast_timestamp").alias("calendar_date"))
             .agg(F.sum("forecast_value").alias("units")).withColumn("kind", F.lit("forecast")))
    return actual.unionByName(ahead).select("calendar_date", "kind", "units")


# Levels of the product-store hierarchy and the columns that key them, in order.
HIERARCHY_LEVELS = [
    ("total", []), ("state", ["state_id"]), ("store", ["store_id"]), ("cat", ["cat_id"]),
    ("dept", ["dept_id"]), ("state_cat", ["state_id", "cat_id"]),
    ("state_dept", ["state_id", "dept_id"]), ("store_cat", ["store_id", "cat_id"]),
    ("store_dept", ["store_id", "dept_id"]), ("item", ["item_id"]),
    ("item_state", ["item_id", "state_id"]), ("item_store", ["item_id", "store_id"]),
]
_HIERARCHY_COLUMNS = ["state_id", "store_id", "cat_id", "dept_id", "item_id"]


def hierarchy_sums(rows: DataFrame, by: str, values: list[str]) -> DataFrame:
    """``level, key, <by>`` and the sums of ``values`` at all levels of the hierarchy.

    Levels without the item are added up from sums per store, department and ``by``;
    only the three item levels read the single rows.  ``key`` joins the level's columns
    with ``'|'``, a null part written as the empty string, and the total's key is
    ``'all'``.
    """
    filled = rows.select(*[F.coalesce(c, F.lit("")).alias(c) for c in _HIERARCHY_COLUMNS],
                         by, *values)
    sums = [F.sum(v).alias(v) for v in values]

    def totals(source: DataFrame, levels: list) -> DataFrame:
        columns = [c for c in _HIERARCHY_COLUMNS if c in source.columns]
        agg = source.groupingSets([cols + [by] for _, cols in levels], *columns, by).agg(
            *[F.grouping(c).alias(f"g_{c}") for c in columns], *sums)
        level, key = F.lit(None), F.lit(None)
        for name, cols in levels:
            hit = reduce(lambda a, b: a & b,
                         [F.col(f"g_{c}") == (0 if c in cols else 1) for c in columns])
            level = F.when(hit, F.lit(name)).otherwise(level)
            key = F.when(hit, F.concat_ws("|", *cols) if cols else F.lit("all")).otherwise(key)
        return agg.select(level.alias("level"), key.alias("key"), by, *values)

    items = [x for x in HIERARCHY_LEVELS if "item_id" in x[1]]
    others = [x for x in HIERARCHY_LEVELS if "item_id" not in x[1]]
    groups = filled.groupBy(*[c for c in _HIERARCHY_COLUMNS if c != "item_id"], by).agg(*sums)
    return totals(filled, items).unionByName(totals(groups, others))


def _level_cells(rows_at_once: int = 4000):
    """Add up the day cells of the rows that share a key, per level; null where none has a
    value."""
    def run(batches):
        import pyarrow as pa

        for whole in batches:
            for first in range(0, whole.num_rows, rows_at_once):
                batch = whole.slice(first, rows_at_once)
                cells = batch.column("cells").flatten().to_numpy(zero_copy_only=False).reshape(
                    batch.num_rows, -1)
                missing = np.isnan(cells)
                filled = np.where(missing, 0.0, cells)
                for level, _ in HIERARCHY_LEVELS:
                    coded = batch.column(level).dictionary_encode()
                    codes = coded.indices.to_numpy()
                    order = np.argsort(codes, kind="stable")
                    starts = np.searchsorted(codes[order], np.arange(len(coded.dictionary)))
                    sums = np.add.reduceat(filled[order], starts)
                    sums[np.logical_and.reduceat(missing[order], starts)] = np.nan
                    offsets = np.arange(len(sums) + 1, dtype=np.int32) * cells.shape[1]
                    yield pa.RecordBatch.from_pydict({
                        "level": pa.array([level] * len(sums)), "key": coded.dictionary,
                        "cells": pa.ListArray.from_arrays(
                            pa.array(offsets), pa.array(sums.ravel(), from_pandas=True))})
    return run


def hierarchy_cells(cells: DataFrame) -> DataFrame:
    """``level, key, cells``: packed sales rows added up at all levels of the hierarchy.

    Rows are added up where they are read, so that only packed sums are shuffled.
    """
    keys = [(F.concat_ws("|", *[F.coalesce(c, F.lit("")) for c in columns]) if columns
             else F.lit("all")).alias(level) for level, columns in HIERARCHY_LEVELS]
    parts = cells.select(*keys, "cells").mapInArrow(
        _level_cells(), "level string, key string, cells array<double>")

    def add(total: Column, part: Column) -> Column:
        return F.zip_with(total, part, lambda a, b: F.coalesce(a + b, a, b))

    sums = parts.groupBy("level", "key").agg(F.collect_list("cells").alias("parts"))
    return sums.select("level", "key", F.aggregate(
        F.slice("parts", 2, F.size("parts")), F.get("parts", F.lit(0)), add).alias("cells"))


def hierarchy_daily_totals(sales: DataFrame, epoch: str = SALES_EPOCH) -> DataFrame:
    """Daily units at all twelve levels of the product-store hierarchy.

    ``sales`` has the id columns and either packed ``cells`` or ``day_num`` and ``sales``
    (one row per series, day and value).
    """
    if "cells" in sales.columns:
        return explode_cells(hierarchy_cells(sales)).select(
            "level", "key", date_of_day(F.col("day_num"), epoch).alias("calendar_date"),
            F.col("sales").alias("units"))
    rows = sales.select(*_HIERARCHY_COLUMNS,
                             date_of_day(F.col("day_num"), epoch).alias("calendar_date"),
                             F.col("sales").alias("units"))
    return hierarchy_sums(rows, "calendar_date", ["units"])


def weekly_store_revenue(fact: DataFrame) -> DataFrame:
    """Units, revenue and units sold without a known price per store and week."""
    return (fact.where(F.col("wm_yr_wk").isNotNull()).groupBy("store_id", "wm_yr_wk").agg(
        F.sum("sales").alias("units"), _revenue().alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("sell_price").isNull(), F.col("sales"))),
                   F.lit(0.0)).alias("unpriced_units")))


def weekly_units_and_prices(cells: DataFrame, calendar: DataFrame, prices: DataFrame
                            ) -> DataFrame:
    """Weekly units and shelf prices per item and store, each series counted once.

    ``cells`` are packed series rows (copies of an id are dropped), ``calendar`` has
    ``day_num`` and ``wm_yr_wk``.  Repeated price or weather rows do not repeat units.
    """
    # Copies share their series: rows dealt out by series are not shuffled again.
    once = explode_cells(cells.dropDuplicates(["item_id", "store_id", "id"]),
                         ["item_id", "store_id", "dept_id"])
    units = (once.join(calendar.select("day_num", "wm_yr_wk"), "day_num")
             .where(F.col("wm_yr_wk").isNotNull()).groupBy("item_id", "store_id", "wm_yr_wk")
             .agg(F.min("dept_id").alias("dept_id"), F.sum("sales").alias("units")))
    priced = prices.groupBy("item_id", "store_id", "wm_yr_wk").agg(
        F.min("sell_price").alias("min_price"), F.max("sell_price").alias("max_price"))
    return units.join(priced, ["item_id", "store_id", "wm_yr_wk"], "left")


def weekly_series_sales(fact: DataFrame) -> DataFrame:
    """Weekly units, price range and revenue per item and store."""
    return (fact.where(F.col("wm_yr_wk").isNotNull())
            .groupBy("item_id", "store_id", "wm_yr_wk").agg(
                F.count(F.lit(1)).alias("n_rows"), F.sum("sales").alias("units"),
                F.min("sell_price").alias("min_price"), F.max("sell_price").alias("max_price"),
                _revenue().alias("revenue")))


def store_yoy_growth(weekly_store: DataFrame) -> DataFrame:
    """Each store's weekly units against the same retail week a year earlier.

    ``wm_yr_wk - 100`` is the same week number one retail year earlier.  The
    input is already one row per store and week.
    """
    cur = weekly_store.select("store_id", "wm_yr_wk", "units")
    prev = weekly_store.select(F.col("store_id").alias("p_store"),
                               (F.col("wm_yr_wk") + 100).alias("p_week"),
                               F.col("units").alias("prev_units"))
    joined = cur.join(prev, (F.col("store_id") == F.col("p_store"))
                      & (F.col("wm_yr_wk") == F.col("p_week")), "left")
    return joined.select("store_id", "wm_yr_wk", "units", "prev_units",
                         F.when(F.col("prev_units") != 0,
                                F.col("units") / F.col("prev_units") - 1).alias("growth"))


def state_rolling_units(daily_state: DataFrame, days: int = 28) -> DataFrame:
    """Rolling units per state over the last ``days`` calendar days (not rows).

    ``n_days`` counts the dates in that span that have a row.  The input is
    one row per state and day, so each state's window is bounded by the
    calendar.
    """
    rows = daily_state.where(F.col("state_id").isNotNull() & F.col("calendar_date").isNotNull())
    w = (Window.partitionBy("state_id").orderBy(F.unix_date("calendar_date"))
         .rangeBetween(-(days - 1), 0))
    return rows.select("state_id", "calendar_date", "units",
                       F.sum("units").over(w).alias("rolling_28d"),
                       F.count(F.lit(1)).over(w).alias("n_days"))


def top_items_by_revenue(fact: DataFrame, k: int = 10, buckets: int = 16) -> DataFrame:
    """The ``k`` items with the highest revenue in each store.

    Ties are broken by ``item_id`` in byte order.  Ranking is done in two
    steps - first within a store and a hash bucket of items, then within the
    store over the bucket winners - so a store holding a large share of the
    items never lands in one task whole.
    """
    priced = fact.where(F.col("sell_price").isNotNull())
    revenue = priced.groupBy("store_id", "item_id").agg(
        F.sum(F.col("sales") * F.col("sell_price")).alias("revenue"))
    order = [F.col("revenue").desc(), F.col("item_id").asc()]
    bucket = F.pmod(F.xxhash64("item_id"), F.lit(buckets))
    local = (revenue.withColumn("bucket", bucket)
             .withColumn("r", F.row_number().over(
                 Window.partitionBy("store_id", "bucket").orderBy(*order)))
             .where(F.col("r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(
        Window.partitionBy("store_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "store_id", F.col("rank").cast("long").alias("rank"), "item_id", "revenue")


def price_elasticity(weekly_series: DataFrame) -> DataFrame:
    """Per department, how weekly units respond to shelf price within each item and store.

    Uses the weeks in which a pair sold at a single price (``min_price =
    max_price``).  ``elasticity`` is the pooled within-pair least-squares slope
    of log units on log price: each pair is centred on its own means, so items
    with different price levels and volumes are compared only with
    themselves.  Null when no pair varied its price.  Two aggregations: pair
    sums, then department sums of the centred cross products.
    """
    weeks = weekly_series.where((F.col("units") > 0) & (F.col("min_price") > 0)
                                & (F.col("min_price") == F.col("max_price")))
    x, y = F.log(F.col("min_price")), F.log(F.col("units"))
    pairs = weeks.groupBy("item_id", "store_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"))
    depts = weekly_series.select("item_id", "store_id", "dept_id").distinct()
    centred = pairs.join(depts, ["item_id", "store_id"]).select(
        "dept_id", "n",
        (F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")).alias("cxx"),
        (F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")).alias("cxy"))
    agg = centred.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.sum("n").alias("n_weeks"),
        F.sum("cxx").alias("cxx"), F.sum("cxy").alias("cxy"))
    return agg.select("dept_id", "n_pairs", "n_weeks",
                      F.when(F.col("cxx") > 1e-12, F.col("cxy") / F.col("cxx"))
                      .alias("elasticity"))


def price_coverage(fact: DataFrame) -> DataFrame:
    """Per store, the share of selling fact rows without a weekly price."""
    return (fact.where(F.col("sales") > 0).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_sale_rows"),
        F.count_if(F.col("sell_price").isNull()).alias("n_unpriced"))
        .withColumn("unpriced_share", F.col("n_unpriced") / F.col("n_sale_rows")))


def weekday_month_profile(fact: DataFrame) -> DataFrame:
    """Mean units per fact row by state, month and weekday."""
    return (fact.where(F.col("calendar_date").isNotNull()).groupBy("state_id", "month", "wday")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("sales").alias("mean_units")))


def event_uplift(fact: DataFrame) -> DataFrame:
    """Mean units on each event's days against days without events, per category.

    The baseline of a category is the mean over its rows with neither a first
    nor a second event.  A null category is a group of its own.
    """
    dated = fact.where(F.col("calendar_date").isNotNull())
    events = (dated.where(F.col("event_name_1").isNotNull())
              .groupBy(F.col("event_name_1").alias("event_name"), "cat_id")
              .agg(F.min("event_type_1").alias("event_type"), F.count(F.lit(1)).alias("n_rows"),
                   F.avg("sales").alias("avg_event")))
    base = (dated.where(F.col("event_name_1").isNull() & F.col("event_name_2").isNull())
            .groupBy(F.col("cat_id").alias("b_cat")).agg(F.avg("sales").alias("avg_base")))
    joined = events.join(base, events["cat_id"].eqNullSafe(base["b_cat"]), "left")
    return joined.select(
        "event_name", "event_type", "cat_id", "n_rows", "avg_event", "avg_base",
        F.when(F.col("avg_base") != 0, F.col("avg_event") / F.col("avg_base") - 1).alias("uplift"))


def snap_uplift(features: DataFrame) -> DataFrame:
    """Mean units on a state's food-benefit days against its other days, per category."""
    rows = features.where(F.col("state_id").isin(*SNAP_STATES)
                          & F.col("snap_applicable").isNotNull())
    snap, other = F.col("snap_applicable") == 1, F.col("snap_applicable") == 0
    agg = rows.groupBy("state_id", "cat_id").agg(
        F.count_if(snap).alias("n_snap"), F.avg(F.when(snap, F.col("sales"))).alias("avg_snap"),
        F.count_if(other).alias("n_other"),
        F.avg(F.when(other, F.col("sales"))).alias("avg_other"))
    return agg.withColumn("uplift", F.when(F.col("avg_other") != 0,
                                           F.col("avg_snap") / F.col("avg_other") - 1))


def calendar_events_long(calendar: DataFrame) -> DataFrame:
    """One row per calendar date and event slot (1 or 2) that holds an event."""
    first = calendar.where(F.col("event_name_1").isNotNull()).select(
        "calendar_date", F.lit(1).cast("long").alias("slot"),
        F.col("event_name_1").alias("event_name"), F.col("event_type_1").alias("event_type"))
    second = calendar.where(F.col("event_name_2").isNotNull()).select(
        "calendar_date", F.lit(2).cast("long").alias("slot"),
        F.col("event_name_2").alias("event_name"), F.col("event_type_2").alias("event_type"))
    return first.unionByName(second)


# Reference SQL (DuckDB dialect) over the raw tables, used to test the
# reports above.  Each constant computes what its name says.

_FACT = f"fact AS ({DAILY_SALES_FACT_SQL})"

SALES_KPIS_SQL = f"""
WITH {_FACT}, r AS (SELECT * FROM fact WHERE calendar_date IS NOT NULL)
SELECT CAST(COALESCE(SUM(sales), 0) AS DOUBLE) AS total_units,
       CAST((SELECT count(*) FROM (SELECT DISTINCT item_id, store_id FROM r WHERE sales > 0))
            AS BIGINT) AS active_series
FROM r
"""

SALES_TREND_SQL = f"""
WITH {_FACT},
m AS (SELECT CAST(date_trunc('month', calendar_date) AS DATE) AS period_start,
             SUM(sales) AS units
      FROM fact WHERE calendar_date IS NOT NULL GROUP BY 1)
SELECT period_start, units, units - lag(units) OVER (ORDER BY period_start) AS change FROM m
"""

DAILY_SALES_BY_STATE_SQL = f"""
WITH {_FACT}
SELECT state_id, calendar_date, SUM(sales) AS units FROM fact GROUP BY state_id, calendar_date
"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH {_FACT},
lv AS (
  SELECT 'item' AS level, item_id AS key, sales, sell_price FROM fact
  UNION ALL SELECT 'dept', dept_id, sales, sell_price FROM fact
  UNION ALL SELECT 'store', store_id, sales, sell_price FROM fact)
SELECT level, key, SUM(sales) AS units, SUM(sales) / count(*) AS mean_daily,
       COALESCE(SUM(CASE WHEN sell_price IS NOT NULL THEN sales * sell_price END), 0.0)
           AS revenue
FROM lv GROUP BY level, key
"""

WEATHER_CORRELATION_SQL = f"""
WITH {_FACT},
d AS (SELECT state_id, calendar_date, SUM(sales) AS units, AVG(temperature_max) AS temp,
             AVG(precipitation_sum) AS precip
      FROM fact WHERE state_id IS NOT NULL AND calendar_date IS NOT NULL
      GROUP BY state_id, calendar_date),
s AS (SELECT state_id,
        count(temp) AS n_temp, regr_sxy(units, temp) AS sxy_t, regr_sxx(units, temp) AS sxx_t,
        regr_syy(units, temp) AS syy_t,
        count(precip) AS n_precip, regr_sxy(units, precip) AS sxy_p,
        regr_sxx(units, precip) AS sxx_p, regr_syy(units, precip) AS syy_p
      FROM d GROUP BY state_id)
SELECT state_id, n_temp,
       CASE WHEN n_temp >= 2 AND sxx_t > 0 AND syy_t > 0 THEN sxy_t / sqrt(sxx_t * syy_t) END
           AS r_temp,
       n_precip,
       CASE WHEN n_precip >= 2 AND sxx_p > 0 AND syy_p > 0 THEN sxy_p / sqrt(sxx_p * syy_p) END
           AS r_precip
FROM s
"""

FEATURE_TRENDS_SQL = f"""
WITH feat AS ({DEMAND_FEATURES_SQL})
SELECT calendar_date, SUM(sales) AS sum_sales, SUM(sales_lag_7) AS sum_sales_lag_7,
       SUM(sales_lag_14) AS sum_sales_lag_14, SUM(sales_lag_28) AS sum_sales_lag_28,
       SUM(rolling_avg_7d) AS sum_rolling_avg_7d, SUM(rolling_avg_28d) AS sum_rolling_avg_28d
FROM feat GROUP BY calendar_date
"""

HIERARCHY_DAILY_TOTALS_SQL = f"""
WITH u AS (
  SELECT state_id, store_id, cat_id, dept_id, item_id, sales,
         CAST(DATE '2011-01-29' + CAST(CAST(substr(day, 3) AS INTEGER) - 1 AS INTEGER)
              AS DATE) AS calendar_date
  FROM ({UNPIVOT_SALES_SQL})),
k AS (
  SELECT 'total' AS level, 'all' AS key, calendar_date, sales FROM u
  UNION ALL SELECT 'state', COALESCE(state_id, ''), calendar_date, sales FROM u
  UNION ALL SELECT 'store', COALESCE(store_id, ''), calendar_date, sales FROM u
  UNION ALL SELECT 'cat', COALESCE(cat_id, ''), calendar_date, sales FROM u
  UNION ALL SELECT 'dept', COALESCE(dept_id, ''), calendar_date, sales FROM u
  UNION ALL SELECT 'state_cat', COALESCE(state_id, '') || '|' || COALESCE(cat_id, ''),
                   calendar_date, sales FROM u
  UNION ALL SELECT 'state_dept', COALESCE(state_id, '') || '|' || COALESCE(dept_id, ''),
                   calendar_date, sales FROM u
  UNION ALL SELECT 'store_cat', COALESCE(store_id, '') || '|' || COALESCE(cat_id, ''),
                   calendar_date, sales FROM u
  UNION ALL SELECT 'store_dept', COALESCE(store_id, '') || '|' || COALESCE(dept_id, ''),
                   calendar_date, sales FROM u
  UNION ALL SELECT 'item', COALESCE(item_id, ''), calendar_date, sales FROM u
  UNION ALL SELECT 'item_state', COALESCE(item_id, '') || '|' || COALESCE(state_id, ''),
                   calendar_date, sales FROM u
  UNION ALL SELECT 'item_store', COALESCE(item_id, '') || '|' || COALESCE(store_id, ''),
                   calendar_date, sales FROM u)
SELECT level, key, calendar_date, SUM(sales) AS units FROM k GROUP BY level, key, calendar_date
"""

WEEKLY_STORE_REVENUE_SQL = f"""
WITH {_FACT}
SELECT store_id, wm_yr_wk, SUM(sales) AS units,
       COALESCE(SUM(CASE WHEN sell_price IS NOT NULL THEN sales * sell_price END), 0.0)
           AS revenue,
       COALESCE(SUM(CASE WHEN sell_price IS NULL THEN sales END), 0.0) AS unpriced_units
FROM fact WHERE wm_yr_wk IS NOT NULL GROUP BY store_id, wm_yr_wk
"""

WEEKLY_SERIES_SALES_SQL = f"""
WITH {_FACT}
SELECT item_id, store_id, wm_yr_wk, count(*) AS n_rows, SUM(sales) AS units,
       MIN(sell_price) AS min_price, MAX(sell_price) AS max_price,
       COALESCE(SUM(CASE WHEN sell_price IS NOT NULL THEN sales * sell_price END), 0.0)
           AS revenue
FROM fact WHERE wm_yr_wk IS NOT NULL GROUP BY item_id, store_id, wm_yr_wk
"""

STORE_YOY_GROWTH_SQL = f"""
WITH wk AS ({WEEKLY_STORE_REVENUE_SQL})
SELECT a.store_id, a.wm_yr_wk, a.units, b.units AS prev_units,
       CASE WHEN b.units <> 0 THEN a.units / b.units - 1 END AS growth
FROM wk a LEFT JOIN wk b ON a.store_id = b.store_id AND b.wm_yr_wk = a.wm_yr_wk - 100
"""

STATE_ROLLING_UNITS_SQL = f"""
WITH d AS ({DAILY_SALES_BY_STATE_SQL})
SELECT a.state_id, a.calendar_date, a.units, SUM(b.units) AS rolling_28d,
       count(*) AS n_days
FROM d a JOIN d b ON a.state_id = b.state_id
  AND b.calendar_date BETWEEN a.calendar_date - INTERVAL 27 DAY AND a.calendar_date
WHERE a.state_id IS NOT NULL AND a.calendar_date IS NOT NULL
GROUP BY a.state_id, a.calendar_date, a.units
"""

TOP_ITEMS_BY_REVENUE_SQL = f"""
WITH {_FACT},
r AS (SELECT store_id, item_id, SUM(sales * sell_price) AS revenue
      FROM fact WHERE sell_price IS NOT NULL GROUP BY store_id, item_id),
k AS (SELECT *, row_number() OVER (PARTITION BY store_id
                                   ORDER BY revenue DESC, item_id COLLATE C ASC) AS rank
      FROM r)
SELECT store_id, CAST(rank AS BIGINT) AS rank, item_id, revenue FROM k WHERE rank <= 10
"""

PRICE_COVERAGE_SQL = f"""
WITH {_FACT}
SELECT store_id, count(*) AS n_sale_rows, count(*) FILTER (WHERE sell_price IS NULL)
           AS n_unpriced,
       count(*) FILTER (WHERE sell_price IS NULL) / count(*) AS unpriced_share
FROM fact WHERE sales > 0 GROUP BY store_id
"""

WEEKDAY_MONTH_PROFILE_SQL = f"""
WITH {_FACT}
SELECT state_id, month, wday, count(*) AS n_rows, AVG(sales) AS mean_units
FROM fact WHERE calendar_date IS NOT NULL GROUP BY state_id, month, wday
"""

EVENT_UPLIFT_SQL = f"""
WITH {_FACT}, d AS (SELECT * FROM fact WHERE calendar_date IS NOT NULL),
e AS (SELECT event_name_1 AS event_name, cat_id, MIN(event_type_1) AS event_type,
             count(*) AS n_rows, AVG(sales) AS avg_event
      FROM d WHERE event_name_1 IS NOT NULL GROUP BY event_name_1, cat_id),
b AS (SELECT cat_id, AVG(sales) AS avg_base FROM d
      WHERE event_name_1 IS NULL AND event_name_2 IS NULL GROUP BY cat_id)
SELECT e.event_name, e.event_type, e.cat_id, e.n_rows, e.avg_event, b.avg_base,
       CASE WHEN b.avg_base <> 0 THEN e.avg_event / b.avg_base - 1 END AS uplift
FROM e LEFT JOIN b ON e.cat_id IS NOT DISTINCT FROM b.cat_id
"""

SNAP_UPLIFT_SQL = f"""
WITH feat AS ({DEMAND_FEATURES_SQL}),
a AS (SELECT state_id, cat_id,
        count(*) FILTER (WHERE snap_applicable = 1) AS n_snap,
        AVG(sales) FILTER (WHERE snap_applicable = 1) AS avg_snap,
        count(*) FILTER (WHERE snap_applicable = 0) AS n_other,
        AVG(sales) FILTER (WHERE snap_applicable = 0) AS avg_other
      FROM feat WHERE state_id IN ('CA', 'TX', 'WI') AND snap_applicable IS NOT NULL
      GROUP BY state_id, cat_id)
SELECT *, CASE WHEN avg_other <> 0 THEN avg_snap / avg_other - 1 END AS uplift FROM a
"""

CALENDAR_EVENTS_LONG_SQL = f"""
WITH c AS ({STAGE_CALENDAR_SQL})
SELECT calendar_date, CAST(1 AS BIGINT) AS slot, event_name_1 AS event_name,
       event_type_1 AS event_type FROM c WHERE event_name_1 IS NOT NULL
UNION ALL
SELECT calendar_date, CAST(2 AS BIGINT), event_name_2, event_type_2 FROM c
WHERE event_name_2 IS NOT NULL
"""

PRICE_ELASTICITY_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM ({UNPIVOT_SALES_SQL})), cal AS ({STAGE_CALENDAR_SQL}),
u AS (SELECT s.item_id, s.store_id, cal.wm_yr_wk, MIN(s.dept_id) AS dept_id, SUM(s.sales) AS units
      FROM s JOIN cal ON s.day = 'd_' || CAST(date_diff('day', DATE '2011-01-29', cal.calendar_date)
                                            + 1 AS VARCHAR)
      WHERE cal.wm_yr_wk IS NOT NULL GROUP BY s.item_id, s.store_id, cal.wm_yr_wk),
p0 AS (SELECT item_id, store_id, wm_yr_wk, MIN(sell_price) AS min_price,
              MAX(sell_price) AS max_price FROM sell_prices GROUP BY ALL),
w AS (SELECT u.*, p0.min_price, p0.max_price FROM u LEFT JOIN p0
      ON u.item_id = p0.item_id AND u.store_id = p0.store_id AND u.wm_yr_wk = p0.wm_yr_wk),
k AS (SELECT item_id, store_id, ln(min_price) AS x, ln(units) AS y FROM w
      WHERE units > 0 AND min_price > 0 AND min_price = max_price),
p AS (SELECT item_id, store_id, count(*) AS n, SUM(x) AS sx, SUM(y) AS sy,
             SUM(x * x) AS sxx, SUM(x * y) AS sxy FROM k GROUP BY item_id, store_id),
d AS (SELECT DISTINCT item_id, store_id, dept_id FROM w),
c AS (SELECT d.dept_id, p.n, p.sxx - p.sx * p.sx / p.n AS cxx,
             p.sxy - p.sx * p.sy / p.n AS cxy
      FROM p JOIN d ON p.item_id = d.item_id AND p.store_id = d.store_id),
a AS (SELECT dept_id, count(*) AS n_pairs, SUM(n) AS n_weeks, SUM(cxx) AS cxx,
             SUM(cxy) AS cxy FROM c GROUP BY dept_id)
SELECT dept_id, n_pairs, CAST(n_weeks AS BIGINT) AS n_weeks,
       CASE WHEN cxx > 1e-12 THEN cxy / cxx END AS elasticity
FROM a
"""
