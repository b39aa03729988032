"""Per-series profiles computed on the wide sales rows.

These reports describe each series id as a whole (totals, first and last
sale, demand pattern, stock-out runs).  They are computed with array functions
on the row's packed day cells - one pass per wide row, no explode and no
shuffle of daily rows.  Copies of an id are identical rows (the wide table
promises it), so each id's result is computed per row and the copies collapse
in a final small aggregation on ``id`` that runs partial first.

Day position i (1-based) of the cell array is day label d_i, whose date is the
epoch plus i - 1 days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import HISTORY_DAYS, SALES_EPOCH, date_of_day, history_end
from tillcast.operators.staging import UNPIVOT_SALES_SQL, sales_cells


def _positions(n: int) -> Column:
    return F.sequence(F.lit(1), F.lit(n))


def _first_true(flags: Column) -> Column:
    """1-based position of the first true element, null when none."""
    return F.nullif(F.array_position(flags, F.lit(True)), F.lit(0)).cast("int")


def _last_true(flags: Column) -> Column:
    pos = F.nullif(F.array_position(F.reverse(flags), F.lit(True)), F.lit(0))
    return (F.size(flags) - pos + 1).cast("int")


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def _with_sale_bounds(cells: DataFrame) -> DataFrame:
    """Add ``first`` and ``last``: positions of the first and last positive cell.

    Derived arrays are materialized as columns before lambdas use them:
    Spark would otherwise re-evaluate the whole derived array for every
    element a lambda visits.
    """
    positive = cells.withColumn(
        "_positive", F.transform("cells", lambda x: F.coalesce(x > 0, F.lit(False))))
    return positive.withColumn("first", _first_true(F.col("_positive"))).withColumn(
        "last", _last_true(F.col("_positive"))).drop("_positive")


def _one_per_id(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Collapse identical copies of an id to one row."""
    return rows.groupBy("id").agg(*[F.first(c).alias(c) for c in columns])


def series_profile(sales_wide: DataFrame, n_days: int = HISTORY_DAYS,
                   epoch: str = SALES_EPOCH) -> DataFrame:
    """Days with values, zero days, total units, first and last sale, mean after launch.

    Only ids with at least one value appear.  ``mean_after_launch`` averages
    the valued days from the first positive sale on.
    """
    c = F.col("cells")
    cells = _with_sale_bounds(sales_cells(sales_wide, n_days))
    first, last = F.col("first"), F.col("last")
    cells = cells.select(
        "id", "first", "last", F.filter(c, lambda x: x.isNotNull()).alias("valued"),
        F.size(F.filter(c, lambda x: x == 0)).cast("long").alias("n_zero"),
        F.filter(F.slice(c, F.coalesce(first, F.lit(1)), F.lit(n_days)),
                 lambda x: x.isNotNull()).alias("after"))
    after = F.col("after")
    rows = cells.select(
        "id",
        F.size("valued").cast("long").alias("n_days"), "n_zero",
        _sum(F.col("valued")).alias("total_units"),
        date_of_day(first, epoch).alias("first_sale_date"),
        date_of_day(last, epoch).alias("last_sale_date"),
        F.when(first.isNotNull(), F.try_divide(_sum(after), F.size(after))).alias(
            "mean_after_launch"),
    ).where(F.col("n_days") > 0)
    cols = ["n_days", "n_zero", "total_units", "first_sale_date", "last_sale_date",
            "mean_after_launch"]
    return _one_per_id(rows, cols).select("id", *cols)


def demand_classification(sales_wide: DataFrame, n_days: int = HISTORY_DAYS,
                          adi_cut: float = 1.32, cv2_cut: float = 0.49) -> DataFrame:
    """Classify each id's demand as smooth, intermittent, erratic or lumpy.

    Over the valued days from the first positive sale on: ``adi`` is valued
    days per positive day and ``cv2`` the squared coefficient of variation
    (population) of the positive sales.  The cut-offs are the usual 1.32 and
    0.49.  An id without a positive sale is ``no_demand``.
    """
    c = F.col("cells")
    cells = _with_sale_bounds(sales_cells(sales_wide, n_days))
    first = F.col("first")
    stage = cells.where(F.size(F.filter(c, lambda x: x.isNotNull())) > 0).select(
        "id", "first",
        F.size(F.filter(F.slice(c, F.coalesce(first, F.lit(1)), F.lit(n_days)),
                        lambda x: x.isNotNull())).alias("n_after"),
        F.filter(c, lambda x: x > 0).alias("pos"))
    # An id without a positive sale has no mean; try_divide keeps that a null
    # rather than an error under ANSI arithmetic.
    stage = stage.withColumn("n_pos", F.size("pos")).withColumn(
        "mean", F.try_divide(_sum(F.col("pos")), F.col("n_pos")))
    mean, n_pos = F.col("mean"), F.col("n_pos")
    var = F.try_divide(
        F.aggregate("pos", F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)), n_pos)
    rows = stage.select(
        "id",
        F.when(first.isNotNull(), F.try_divide(F.col("n_after"), n_pos)).alias("adi"),
        F.when(first.isNotNull(), F.try_divide(var, mean * mean)).alias("cv2"))
    adi, cv2 = F.col("adi"), F.col("cv2")
    klass = (F.when(adi.isNull(), F.lit("no_demand"))
             .when((adi < adi_cut) & (cv2 < cv2_cut), F.lit("smooth"))
             .when((adi >= adi_cut) & (cv2 < cv2_cut), F.lit("intermittent"))
             .when((adi < adi_cut) & (cv2 >= cv2_cut), F.lit("erratic"))
             .otherwise(F.lit("lumpy")))
    return _one_per_id(rows, ["adi", "cv2"]).select("id", "adi", "cv2",
                                                     klass.alias("demand_class"))


def zero_runs(cells: DataFrame, min_days: int = 14) -> DataFrame:
    """``cells`` with one row per run of at least ``min_days`` zero-sale days inside an id's
    selling life; ``run_start`` and ``run_end`` are its first and last day number."""
    rows = _with_sale_bounds(cells).withColumn(
        "zero", F.transform("cells", lambda x: F.coalesce(x == 0, F.lit(False))))
    zero, n_days = F.col("zero"), F.size("cells")
    idx = F.sequence(F.lit(1), n_days)
    starts = F.filter(idx, lambda i: F.element_at(zero, i) & (
        (i == 1) | ~F.element_at(zero, F.greatest(i - 1, F.lit(1)))))
    ends = F.filter(idx, lambda i: F.element_at(zero, i) & (
        (i == n_days) | ~F.element_at(zero, F.least(i + 1, n_days))))
    runs = rows.select(*cells.columns, "first", "last",
                       F.explode(F.arrays_zip(starts.alias("s"), ends.alias("e"))).alias("run"))
    found = runs.where((F.col("run.e") - F.col("run.s") + 1 >= min_days)
                       & (F.col("run.s") > F.col("first")) & (F.col("run.e") < F.col("last")))
    return found.select(*cells.columns, F.col("run.s").alias("run_start"),
                        F.col("run.e").alias("run_end"))


def stockout_runs(sales_wide: DataFrame, min_days: int = 14, n_days: int = HISTORY_DAYS,
                  epoch: str = SALES_EPOCH) -> DataFrame:
    """Runs of at least ``min_days`` zero-sale days inside each id's selling life.

    A run is a maximal stretch of consecutive days with sales 0; a day without
    a value ends it.  Only runs that start after the first positive sale and
    end before the last one are reported.
    """
    start, end = F.col("run_start"), F.col("run_end")
    out = zero_runs(sales_cells(sales_wide, n_days), min_days).select(
        "id", date_of_day(start, epoch).alias("start_date"),
        date_of_day(end, epoch).alias("end_date"), (end - start + 1).cast("long").alias("n_days"))
    return out.dropDuplicates(["id", "start_date"])


def dormant_series(sales_wide: DataFrame, window: int = 28, n_days: int = HISTORY_DAYS,
                   epoch: str = SALES_EPOCH) -> DataFrame:
    """Ids that sold before but sold nothing in the last ``window`` days of history.

    A missing or null day counts as no sale.  ``days_since`` runs from the
    last sale to the final day of the history.
    """
    c = F.col("cells")
    cells = _with_sale_bounds(sales_cells(sales_wide, n_days))
    end = F.lit(history_end(epoch, n_days)).cast("date")
    sold = F.col("last").isNotNull()
    quiet = F.col("last") < n_days - window + 1
    rows = cells.where(sold & quiet).select(
        "id", date_of_day(F.col("last"), epoch).alias("last_sale_date"),
        _sum(F.filter(c, lambda x: x.isNotNull())).alias("total_units"))
    one = _one_per_id(rows, ["last_sale_date", "total_units"])
    return one.select("id", "last_sale_date",
                      F.datediff(end, F.col("last_sale_date")).cast("long").alias("days_since"),
                      "total_units")


# Reference SQL (DuckDB dialect) over the raw tables, used to test the
# profiles above.  Each constant computes what its name says.  Copies of an id
# are identical, so distinct (id, day, value) rows count each day once.

_DISTINCT_DAYS = f"""
u AS (SELECT DISTINCT id, CAST(substr(day, 3) AS INTEGER) AS n, sales
      FROM ({UNPIVOT_SALES_SQL})),
b AS (SELECT id, MIN(n) FILTER (WHERE sales > 0) AS f, MAX(n) FILTER (WHERE sales > 0) AS l
      FROM u GROUP BY id)"""

SERIES_PROFILE_SQL = f"""
WITH {_DISTINCT_DAYS}
SELECT u.id, count(*) AS n_days, count(*) FILTER (WHERE sales = 0) AS n_zero,
       SUM(sales) AS total_units,
       CAST(DATE '2011-01-29' + (b.f - 1) AS DATE) AS first_sale_date,
       CAST(DATE '2011-01-29' + (b.l - 1) AS DATE) AS last_sale_date,
       AVG(sales) FILTER (WHERE u.n >= b.f) AS mean_after_launch
FROM u JOIN b ON u.id = b.id GROUP BY u.id, b.f, b.l
"""

DEMAND_CLASSIFICATION_SQL = f"""
WITH {_DISTINCT_DAYS},
s AS (SELECT u.id, b.f, count(*) FILTER (WHERE u.n >= b.f) AS n_after,
             count(*) FILTER (WHERE sales > 0) AS n_pos,
             var_pop(sales) FILTER (WHERE sales > 0) AS v,
             AVG(sales) FILTER (WHERE sales > 0) AS m
      FROM u JOIN b ON u.id = b.id GROUP BY u.id, b.f),
c AS (SELECT id, CASE WHEN f IS NOT NULL THEN n_after / n_pos END AS adi,
             CASE WHEN f IS NOT NULL THEN v / (m * m) END AS cv2 FROM s)
SELECT id, adi, cv2,
       CASE WHEN adi IS NULL THEN 'no_demand'
            WHEN adi < 1.32 AND cv2 < 0.49 THEN 'smooth'
            WHEN adi >= 1.32 AND cv2 < 0.49 THEN 'intermittent'
            WHEN adi < 1.32 AND cv2 >= 0.49 THEN 'erratic'
            ELSE 'lumpy' END AS demand_class
FROM c
"""

STOCKOUT_RUNS_SQL = f"""
WITH {_DISTINCT_DAYS},
z AS (SELECT id, n, n - row_number() OVER (PARTITION BY id ORDER BY n) AS g
      FROM u WHERE sales = 0),
r AS (SELECT id, MIN(n) AS s, MAX(n) AS e FROM z GROUP BY id, g)
SELECT r.id, CAST(DATE '2011-01-29' + (r.s - 1) AS DATE) AS start_date,
       CAST(DATE '2011-01-29' + (r.e - 1) AS DATE) AS end_date,
       CAST(r.e - r.s + 1 AS BIGINT) AS n_days
FROM r JOIN b ON r.id = b.id
WHERE r.e - r.s + 1 >= 14 AND r.s > b.f AND r.e < b.l
"""

DORMANT_SERIES_SQL = f"""
WITH {_DISTINCT_DAYS},
a AS (SELECT u.id, b.l, SUM(sales) AS total_units FROM u JOIN b ON u.id = b.id
      GROUP BY u.id, b.l)
SELECT id, CAST(DATE '2011-01-29' + (l - 1) AS DATE) AS last_sale_date,
       CAST(date_diff('day', CAST(DATE '2011-01-29' + (l - 1) AS DATE), DATE '2016-04-24')
            AS BIGINT) AS days_since,
       total_units
FROM a WHERE l IS NOT NULL AND l < 1886
"""
