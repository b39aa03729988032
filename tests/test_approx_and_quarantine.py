"""Approximate reports against exact answers; quarantine splits against inputs."""

import bisect

from pyspark.sql import functions as F
from tillcast.plans import jobs


def test_active_series_within_five_percent(spark, small_dir):
    fact = jobs.daily_sales_fact(spark, small_dir)
    exact = {(r.state_id, r.year): r.n for r in
             fact.where((F.col("sales") > 0) & F.col("calendar_date").isNotNull())
             .groupBy("state_id", "year")
             .agg(F.count_distinct("item_id", "store_id").alias("n")).collect()}
    approx = {(r.state_id, r.year): r.active_series
              for r in jobs.approx_active_series(spark, small_dir).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_sales_quantiles_within_rank_error(spark, small_dir):
    values = {}
    for r in jobs.unpivot_sales(spark, small_dir).where("sales > 0").select(
            "store_id", "sales").collect():
        values.setdefault(r.store_id, []).append(r.sales)
    rows = {r.store_id: r for r in jobs.approx_sales_quantiles(spark, small_dir).collect()}
    assert set(rows) == set(values)
    for store, vals in values.items():
        vals.sort()
        n = len(vals)
        r = rows[store]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            assert lo < hi, "the estimate must be one of the store's values"
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def _is_sub_multiset(part, whole) -> bool:
    """Every row of ``part`` occurs in ``whole`` at least as often (by row hash)."""
    def counts(df):
        return {r.h: r.n for r in df.select(F.xxhash64(*df.columns).alias("h"))
                .groupBy("h").agg(F.count(F.lit(1)).alias("n")).collect()}
    have = counts(whole)
    return all(have.get(h, 0) >= n for h, n in counts(part).items())
