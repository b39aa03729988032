"""Stock reports: what likely stock-outs cost, and how much stock a coming week needs.

Both read the packed wide rows, so a series' whole history is at hand in one row and only
small results (runs, weekly totals) are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import HISTORY_DAYS
from tillcast.operators.series import STOCKOUT_RUNS_SQL, zero_runs
from tillcast.operators.staging import STAGE_CALENDAR_SQL, STAGE_SELL_PRICES_SQL, UNPIVOT_SALES_SQL


def _total(values: Column) -> Column:
    """Sum of an array's known values; 0 when there is none."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def _known(values: Column) -> Column:
    return F.size(F.filter(values, lambda x: x.isNotNull()))


# Lost sales ---------------------------------------------------------------

def lost_sales(cells: DataFrame, calendar: DataFrame, prices: DataFrame, around: int = 28,
               min_units: float = 3.0) -> DataFrame:
    """Units and revenue that likely stock-outs cost, per department and store.

    ``cells`` are packed series rows (copies of an id count once), ``calendar`` has
    ``day_num`` and ``wm_yr_wk``.  Every run of :func:`tillcast.operators.series.zero_runs`
    is taken to have lost, per day, the mean of the known values on the ``around`` days
    before and after it.  Runs that lost fewer than ``min_units`` units, or have no known
    value around them, are left out.  A lost unit is worth the week's lowest price; without
    a price it is worth nothing.  ``lost_share`` compares the lost units with those and all
    units sold.
    """
    owner = ["dept_id", "store_id"]
    begin, end = F.col("run_start"), F.col("run_end")
    from_day = F.greatest(begin - around, F.lit(1))
    near = F.concat(F.slice("cells", from_day, begin - from_day),
                    F.slice("cells", end + 1, F.lit(around)))
    runs = (zero_runs(cells.select("id", "item_id", *owner, "cells"))
            .select("id", "item_id", *owner, "run_start", "run_end",
                    (end - begin + 1).alias("n_days"), near.alias("near"))
            .select("*", _total(F.col("near")).alias("units"), _known(F.col("near")).alias("known"))
            # whole units on both sides, so a run that lost exactly min_units is kept
            .where((F.col("known") > 0)
                   & (F.col("units") * F.col("n_days") >= min_units * F.col("known")))
            .drop("near").dropDuplicates(["id", "run_start"]))
    lost = runs.groupBy(*owner).agg(
        F.count(F.lit(1)).alias("n_runs"), F.sum("n_days").cast("long").alias("lost_days"),
        F.sum(F.col("units") * F.col("n_days") / F.col("known")).alias("lost_units"))

    weekly = (runs.select("item_id", *owner, (F.col("units") / F.col("known")).alias("rate"),
                          F.explode(F.sequence("run_start", "run_end")).alias("day_num"))
              .join(calendar.select("day_num", "wm_yr_wk"), "day_num")
              .groupBy("item_id", *owner, "wm_yr_wk").agg(F.sum("rate").alias("units")))
    lowest = prices.groupBy("item_id", "store_id", "wm_yr_wk").agg(
        F.min("sell_price").alias("price"))
    revenue = (weekly.join(lowest, ["item_id", "store_id", "wm_yr_wk"]).groupBy(*owner)
               .agg(F.sum(F.col("units") * F.col("price")).alias("revenue")))

    sold = (cells.select("id", *owner, _total(F.col("cells")).alias("units"))
            .dropDuplicates(["id"]).groupBy(*owner).agg(F.sum("units").alias("sold")))

    # added up rather than joined, so that a missing department keeps its own row
    parts = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), [lost, revenue, sold])
    return (parts.groupBy(*owner).agg(*[F.sum(c).alias(c) for c in (
                "n_runs", "lost_days", "lost_units", "revenue", "sold")])
            .where(F.col("n_runs").isNotNull())
            .select(*owner, "n_runs", "lost_days", "lost_units",
                    F.coalesce("revenue", F.lit(0.0)).alias("lost_revenue"),
                    (F.col("lost_units") / (F.col("lost_units") + F.col("sold")))
                    .alias("lost_share")))


# Stock targets ------------------------------------------------------------

#: Weeks of a window, and how many earlier windows the misses are learned from.
WINDOW_WEEKS, PAST_WINDOWS = 4, 8
#: Weeks that a series' level looks back on, and how much each older week counts.
LEVEL_WEEKS, FADE = 26, 0.85


def _weeks_back(n_weeks: int, n_days: int) -> Column:
    """Weekly slices of ``cells``, the latest first."""
    return F.array(*[F.slice("cells", n_days - 7 * i - 6, 7) for i in range(n_weeks)])


def stock_targets(cells: DataFrame, service: float = 0.95, n_days: int = HISTORY_DAYS
                  ) -> DataFrame:
    """Units that meet one week's demand of a series with probability ``service``.

    One row per id, week 1 to 4 and ``split``: ``holdout`` is the last 28 days of history,
    ``future`` the 28 days after it.  Only ids with a value before the held-out days appear;
    copies of an id count once.

    A series' level is the faded mean of its weekly sales.  How far weekly demand exceeds
    the level, in units of the level's square root (sales are counts), is measured on
    ``PAST_WINDOWS`` earlier windows of all series with a similar level and spread; the
    target is the level plus the ``service`` quantile of those misses.  Everything is taken
    from days before the window.
    """
    past_weeks = WINDOW_WEEKS * (PAST_WINDOWS + 1) + LEVEL_WEEKS
    known = F.exists(F.slice("cells", 1, n_days - 7 * WINDOW_WEEKS), lambda x: x.isNotNull())
    series = (cells.where(known).select("id", _weeks_back(past_weeks, n_days).alias("days"))
              .dropDuplicates(["id"])
              .select("id", F.transform("days", lambda w: F.when(_known(w) == 7, _total(w)))
                      .alias("weeks"),
                      F.transform("days", lambda w: F.when(
                          _known(w) > 0, 7 * _total(w) / _known(w))).alias("rates")))

    # A window that begins `back` weeks before the end of history.
    backs = F.array(*[F.lit(WINDOW_WEEKS * k) for k in range(PAST_WINDOWS + 2)])
    fades = F.array(*[F.lit(FADE ** i) for i in range(LEVEL_WEEKS)])
    recent = F.arrays_zip(F.slice("rates", F.col("back") + 1, LEVEL_WEEKS).alias("r"),
                          fades.alias("f"))
    windows = (series.select("id", "weeks", "rates", F.explode(backs).alias("back"))
               .withColumn("recent", F.filter(recent, lambda x: x.r.isNotNull())))
    weight = _total(F.transform("recent", lambda x: x.f))
    windows = windows.withColumn("level", F.coalesce(F.try_divide(
        _total(F.transform("recent", lambda x: x.r * x.f)), weight), F.lit(0.0)))
    spread = F.sqrt(F.coalesce(F.try_divide(_total(F.transform(
        "recent", lambda x: x.f * (x.r - F.col("level")) ** 2)), weight), F.lit(0.0)))
    unit = F.sqrt(F.col("level") + 0.25)
    windows = windows.select(
        "id", "back", "level", unit.alias("unit"), F.floor(2 * F.log2(unit)).alias("size"),
        F.least(F.floor(2 * spread / unit), F.lit(6)).alias("shape"),
        F.posexplode(F.transform(F.sequence(F.lit(1), F.lit(WINDOW_WEEKS)), lambda week: F.when(
            F.col("back") >= week, F.get("weeks", F.col("back") - week)))).alias("pos", "actual"))

    # `future` begins at the end of history, `holdout` one window earlier.
    splits = F.explode(F.array(F.struct(F.lit("future").alias("split"), F.lit(0).alias("at")),
                               F.struct(F.lit("holdout").alias("split"),
                                        F.lit(WINDOW_WEEKS).alias("at")))).alias("s")
    rows = windows.select("*", splits).select("*", "s.*").drop("s")
    wanted = rows.where("back = at")
    misses = (rows.where((F.col("back") > F.col("at")) & F.col("actual").isNotNull()
                         & (F.col("back") <= F.col("at") + WINDOW_WEEKS * PAST_WINDOWS))
              .withColumn("miss", (F.col("actual") - F.col("level")) / F.col("unit")))

    def quantile(name: str, *by: str) -> DataFrame:
        return misses.groupBy("split", *by).agg(
            F.percentile_approx("miss", service, 10000).alias(name),
            F.count(F.lit(1)).alias(f"n_{name}"))

    alike = quantile("alike", "size", "shape")
    every = quantile("every")
    miss = F.coalesce(F.when(F.col("n_alike") >= 200, F.col("alike")), F.col("every"), F.lit(0.0))
    target = F.greatest(F.floor(F.col("level") + miss * F.col("unit") + 1e-9), F.lit(0))
    return (wanted.join(alike, ["split", "size", "shape"], "left").join(every, "split", "left")
            .select("id", "split", (F.col("pos") + 1).cast("long").alias("week"), "actual",
                    target.cast("double").alias("target")))


# Reference SQL (DuckDB dialect) over the raw tables, used to test the report above.

LOST_SALES_SQL = f"""
WITH runs AS ({STOCKOUT_RUNS_SQL}),
days AS (SELECT DISTINCT id, item_id, dept_id, store_id, sales,
                DATE '2011-01-29' + (CAST(substr(day, 3) AS INTEGER) - 1) AS date
         FROM ({UNPIVOT_SALES_SQL})),
owners AS (SELECT DISTINCT id, item_id, dept_id, store_id FROM days),
rated AS (SELECT r.id, r.start_date, r.end_date, r.n_days, SUM(d.sales) AS units, count(*) AS known
          FROM runs r JOIN days d ON d.id = r.id
           AND (d.date BETWEEN r.start_date - 28 AND r.start_date - 1
                OR d.date BETWEEN r.end_date + 1 AND r.end_date + 28)
          GROUP BY ALL HAVING SUM(d.sales) * r.n_days >= 3 * count(*)),
kept AS (SELECT * FROM rated JOIN owners USING (id)),
price AS (SELECT c.calendar_date, p.store_id, p.item_id, MIN(p.sell_price) AS price
          FROM ({STAGE_CALENDAR_SQL}) c JOIN ({STAGE_SELL_PRICES_SQL}) p USING (wm_yr_wk)
          GROUP BY ALL),
revenue AS (SELECT k.dept_id, k.store_id, SUM(k.units / k.known * p.price) AS revenue
            FROM kept k JOIN price p ON p.store_id = k.store_id AND p.item_id = k.item_id
             AND p.calendar_date BETWEEN k.start_date AND k.end_date GROUP BY ALL),
lost AS (SELECT dept_id, store_id, count(*) AS n_runs, CAST(SUM(n_days) AS BIGINT) AS lost_days,
                SUM(units * n_days / known) AS lost_units FROM kept GROUP BY ALL),
sold AS (SELECT dept_id, store_id, SUM(sales) AS sold FROM days GROUP BY ALL)
SELECT l.dept_id, l.store_id, n_runs, lost_days, lost_units,
       COALESCE(revenue, 0) AS lost_revenue, lost_units / (lost_units + sold) AS lost_share
FROM lost l LEFT JOIN revenue r USING (dept_id, store_id) JOIN sold s USING (dept_id, store_id)
"""
