"""Shelf-price reports built from the weekly price table.

The week price of a (store_id, item_id) pair is the lowest non-null price
given for that week, so a repeated key with a different price cannot create a
spurious change.  Windows here run per pair over its weeks (a few hundred rows
at most), never over a store or department as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.staging import STAGE_CALENDAR_SQL, UNPIVOT_SALES_SQL

PAIR = ["store_id", "item_id"]


def week_prices(prices: DataFrame) -> DataFrame:
    """Lowest non-null price per store, item and retail week."""
    return (prices.where(F.col("sell_price").isNotNull())
            .groupBy(*PAIR, "wm_yr_wk").agg(F.min("sell_price").alias("price")))


def price_change_log(prices: DataFrame) -> DataFrame:
    """Every week in which a pair's price differs from its previous listed week."""
    w = Window.partitionBy(*PAIR).orderBy("wm_yr_wk")
    weekly = week_prices(prices).withColumn("old_price", F.lag("price").over(w))
    changed = weekly.where(F.col("old_price").isNotNull() & (F.col("price") != F.col("old_price")))
    return changed.select(*PAIR, "wm_yr_wk", "old_price", F.col("price").alias("new_price"),
                          F.try_divide(F.col("price"), F.col("old_price")).alias("ratio")
                          ).select(*PAIR, "wm_yr_wk", "old_price", "new_price",
                                   (F.col("ratio") - 1).alias("pct_change"))


def price_index_by_dept(prices: DataFrame, sales_wide: DataFrame) -> DataFrame:
    """Weekly mean shelf price and price index against launch price, per department.

    An item's department is the smallest non-null ``dept_id`` among its wide
    sales rows (exact ``item_id`` match); prices of items without one are
    dropped.  A pair's base price is its week price in its earliest week, and
    the index is the mean over pairs of week price / base price.
    """
    depts = (sales_wide.where(F.col("dept_id").isNotNull()).groupBy("item_id")
             .agg(F.min("dept_id").alias("dept_id")))
    weekly = week_prices(prices)
    w = Window.partitionBy(*PAIR).orderBy("wm_yr_wk")
    with_base = weekly.withColumn("base", F.first("price").over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    joined = with_base.join(depts, "item_id")
    return joined.groupBy("dept_id", "wm_yr_wk").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg("price").alias("avg_price"),
        F.avg(F.try_divide(F.col("price"), F.col("base"))).alias("price_index"))


def promotion_lift(cells: DataFrame, calendar: DataFrame, prices: DataFrame) -> DataFrame:
    """Units sold in one-week price dips against the weeks around them, per pair.

    A dip is a week priced at least a tenth below both neighbouring weeks of the
    calendar.  Each of its days is compared with the same weekday a week before and a
    week after, where all three have a sales value.  ``cells`` are packed series rows
    (copies of an id count once) and ``calendar`` has ``day_num`` and ``wm_yr_wk``.  Only
    the days of dips are taken out of the packed rows.
    """
    # One row per calendar week: the ordering window runs over a few hundred rows.
    weeks = (calendar.where(F.col("wm_yr_wk").isNotNull()).groupBy("wm_yr_wk")
             .agg(F.collect_list("day_num").alias("days"))
             .withColumn("n", F.row_number().over(Window.orderBy("wm_yr_wk"))))
    weekly = week_prices(prices.repartition(*PAIR)).join(weeks.drop("days"), "wm_yr_wk").select(
        *PAIR, "n", F.round(F.col("price") * 100).cast("long").alias("cents"))
    w = Window.partitionBy(*PAIR).orderBy("n")
    around = F.least(F.lag("cents").over(w), F.lead("cents").over(w))
    dips = (weekly.withColumn("around", around)
            .withColumn("between", (F.lag("n").over(w) == F.col("n") - 1)
                        & (F.lead("n").over(w) == F.col("n") + 1))
            .where(F.col("between") & (F.col("cents") < F.col("around"))
                   & (F.col("cents") * 10 <= F.col("around") * 9))
            .join(weeks.select("n", "days"), "n")
            .groupBy(*PAIR).agg(F.collect_list(F.struct("n", "days")).alias("dips")))

    def counted_days(dip: Column) -> Column:
        return F.transform(dip["days"], lambda day: F.struct(
            dip["n"].alias("n"), day.alias("day"), *[
                F.get("cells", day - 1 + shift).alias(name)
                for name, shift in (("units", 0), ("before", -7), ("after", 7))]))

    # Spark takes packed rows for much smaller than they are.  The hint keeps it from
    # sending all of them to every task.
    days = (cells.dropDuplicates([*PAIR, "id"]).join(dips.hint("shuffle_hash"), PAIR)
            .select(*PAIR, F.inline(F.flatten(F.transform("dips", counted_days))))
            .groupBy(*PAIR, "n", "day").agg(*[F.sum(c).alias(c)
                                              for c in ("units", "before", "after")]))
    counted = days.dropna(subset=["units", "before", "after"])
    return counted.groupBy("item_id", "store_id").agg(
        F.count_distinct("n").alias("n_dips"), F.sum("units").alias("promo_units"),
        F.sum((F.col("before") + F.col("after")) / 2).alias("base_units")).withColumn(
        "lift", F.try_divide(F.col("promo_units"), F.col("base_units")) - 1)


# Reference SQL (DuckDB dialect) over the raw tables, used to test the price
# reports above.  Each constant computes what its name says.

_WEEK_PRICES = """
wp AS (SELECT store_id, item_id, CAST(wm_yr_wk AS BIGINT) AS wm_yr_wk,
              MIN(sell_price) AS price
       FROM sell_prices WHERE sell_price IS NOT NULL GROUP BY 1, 2, 3)"""

PRICE_CHANGE_LOG_SQL = f"""
WITH {_WEEK_PRICES},
l AS (SELECT *, lag(price) OVER (PARTITION BY store_id, item_id ORDER BY wm_yr_wk)
                AS old_price FROM wp)
SELECT store_id, item_id, wm_yr_wk, old_price, price AS new_price,
       CASE WHEN old_price <> 0 THEN price / old_price - 1 END AS pct_change
FROM l WHERE old_price IS NOT NULL AND price <> old_price
"""

PRICE_INDEX_BY_DEPT_SQL = f"""
WITH {_WEEK_PRICES},
d AS (SELECT item_id, MIN(dept_id) AS dept_id FROM sales_wide WHERE dept_id IS NOT NULL
      GROUP BY item_id),
b AS (SELECT *, first_value(price) OVER (PARTITION BY store_id, item_id ORDER BY wm_yr_wk)
                AS base FROM wp)
SELECT d.dept_id, b.wm_yr_wk, count(*) AS n_pairs, AVG(b.price) AS avg_price,
       AVG(CASE WHEN b.base <> 0 THEN b.price / b.base END) AS price_index
FROM b JOIN d ON b.item_id = d.item_id GROUP BY d.dept_id, b.wm_yr_wk
"""

PROMOTION_LIFT_SQL = f"""
WITH {_WEEK_PRICES}, c AS ({STAGE_CALENDAR_SQL}),
wk AS (SELECT wm_yr_wk, row_number() OVER (ORDER BY wm_yr_wk) AS n
       FROM (SELECT DISTINCT wm_yr_wk FROM c)),
p AS (SELECT store_id, item_id, wm_yr_wk, n, CAST(round(price * 100) AS BIGINT) AS cents
      FROM wp JOIN wk USING (wm_yr_wk)),
dip AS (SELECT p.* FROM p JOIN p a ON a.store_id = p.store_id AND a.item_id = p.item_id
                                 AND a.n = p.n - 1
        JOIN p b ON b.store_id = p.store_id AND b.item_id = p.item_id AND b.n = p.n + 1
        WHERE p.cents < least(a.cents, b.cents) AND 10 * p.cents <= 9 * least(a.cents, b.cents)),
one AS (SELECT DISTINCT * FROM ({UNPIVOT_SALES_SQL})),
s AS (SELECT item_id, store_id, CAST(substr(day, 3) AS INTEGER) AS n, sum(sales) AS v
      FROM one GROUP BY ALL),
d AS (SELECT dip.store_id, dip.item_id, dip.n, s.v, (x.v + y.v) / 2 AS base
      FROM dip JOIN c ON c.wm_yr_wk = dip.wm_yr_wk
      JOIN s ON s.item_id = dip.item_id AND s.store_id = dip.store_id
        AND s.n = date_diff('day', DATE '2011-01-29', c.calendar_date) + 1
      JOIN s x ON x.item_id = s.item_id AND x.store_id = s.store_id AND x.n = s.n - 7
      JOIN s y ON y.item_id = s.item_id AND y.store_id = s.store_id AND y.n = s.n + 7)
SELECT item_id, store_id, count(DISTINCT n) AS n_dips, sum(v) AS promo_units,
       sum(base) AS base_units,
       CASE WHEN sum(base) <> 0 THEN sum(v) / sum(base) - 1 END AS lift
FROM d GROUP BY item_id, store_id
"""
