"""Daily summaries that answer the headline figures for any range of days.

Units add up, and distinct series are kept as sketches that merge, so a range needs the
summaries of its days and never the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sketches of 2 ** 14 registers have a standard error of 0.8 percent.
REGISTERS_LOG = 14


def daily_summaries(fact: DataFrame) -> DataFrame:
    """``(state_id, calendar_date, units, series)`` per state and dated day of the fact.

    ``series`` is a sketch of the series with sales above 0, null where there are none.
    Repeated fact rows add to ``units`` each time.
    """
    sold = F.when(F.col("sales") > 0, F.to_json(F.struct("item_id", "store_id")))
    return fact.where("calendar_date IS NOT NULL").select(
        "state_id", "calendar_date", "sales", sold.alias("sold")).groupBy(
        "state_id", "calendar_date").agg(
        F.sum("sales").alias("units"), F.count("sold").alias("n_sold"),
        F.hll_sketch_agg("sold", REGISTERS_LOG).alias("series")).select(
        "state_id", "calendar_date", F.coalesce("units", F.lit(0.0)).alias("units"),
        F.when(F.col("n_sold") > 0, F.col("series")).alias("series"))


def _estimate(sketch) -> F.Column:
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("active_series")


def range_kpis(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``(state_id, total_units, active_series)`` of one range of days, both ends included."""
    days = summaries.where(F.col("calendar_date").between(F.lit(first_day), F.lit(last_day)))
    return days.groupBy("state_id").agg(F.sum("units").alias("total_units"), F.hll_union_agg(
        "series").alias("s"), F.count("series").alias("n")).select(
        "state_id", "total_units", _estimate(F.when(F.col("n") > 0, F.col("s"))))


def month_range_kpis(summaries: DataFrame) -> DataFrame:
    """The same for every range of whole months, as ``(state_id, first_month, last_month,
    total_units, active_series)``.

    Months are merged once; a range then adds one month to the range before it.
    """
    months = summaries.groupBy("state_id", F.trunc("calendar_date", "month").alias("last_month")).agg(
        F.sum("units").alias("units"), F.hll_union_agg("series").alias("series"),
        F.count("series").alias("n"))
    # The union of no sketches has a size of its own, which merges with no other.
    months = months.withColumn("series", F.when(F.col("n") > 0, F.col("series")))
    starts = months.select(F.col("state_id").alias("state"), F.col("last_month").alias("first_month"))
    pairs = months.join(starts, F.col("state_id").eqNullSafe(F.col("state"))
                        & (F.col("first_month") <= F.col("last_month")))
    upto = Window.partitionBy("state_id", "first_month").orderBy("last_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_union_agg("series").over(upto)
    return pairs.select("state_id", "first_month", "last_month", F.sum("units").over(upto).alias(
        "total_units"), merged.alias("s"), F.sum("n").over(upto).alias("n")).select(
        "state_id", "first_month", "last_month", "total_units",
        _estimate(F.when(F.col("n") > 0, F.col("s"))))
