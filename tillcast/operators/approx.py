"""Approximate distinct counts and quantiles with stated error bounds.

Both use mergeable sketches (HyperLogLog++ and Greenwald-Khanna summaries)
that Spark aggregates partially on every task, so the shuffle carries one
small sketch per group and task whatever the group sizes are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_active_series(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct selling series per state and year.

    HyperLogLog++ with relative standard deviation ``rsd`` (1% by default)
    keeps estimates well inside a 5% relative error; small groups are counted
    exactly by the sketch's sparse mode.
    """
    rows = fact.where((F.col("sales") > 0) & F.col("calendar_date").isNotNull())
    return rows.groupBy("state_id", "year").agg(
        F.approx_count_distinct(F.struct("item_id", "store_id"), rsd).cast("double")
        .alias("active_series"))


def approx_sales_quantiles(long_sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive daily units per store.

    The returned values are actual sales values; their rank error is at most
    ``1 / accuracy`` of the store's row count (0.01% by default).
    """
    rows = long_sales.where(F.col("sales") > 0)
    agg = rows.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("store_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))
