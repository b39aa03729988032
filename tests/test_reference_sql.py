"""Each query against its reference SQL in DuckDB, on the smallest tables."""

import pytest

from reference import  duck, rows_of, same_rows

WINDOW_COLUMNS = ["sales_lag_7", "sales_lag_14", "sales_lag_28", "rolling_avg_7d",
                  "rolling_avg_28d", "rolling_std_28d"]


def test_demand_features_match_reference_sql(spark, small_dir):
    # Rows tied on date (repeated weather or price keys) take any order within
    # the tie, so window values are compared per series and date as multisets
    # and the other columns separately.
    from tillcast.operators.facts import DEMAND_FEATURES_SQL
    from tillcast.plans import jobs

    got = jobs.demand_features(spark, small_dir)
    want = duck(small_dir).execute(DEMAND_FEATURES_SQL)
    cols = [d[0] for d in want.description]
    want_rows = want.fetchall()
    got_rows = [tuple(r[c] for c in cols) for r in got.collect()]
    keys = ["item_id", "store_id", "calendar_date", "sales"]
    plain = [c for c in cols if c not in WINDOW_COLUMNS]
    for subset in (keys + WINDOW_COLUMNS, plain):
        idx = [cols.index(c) for c in subset]
        assert same_rows(rows_of([tuple(r[i] for i in idx) for r in got_rows]),
                         rows_of([tuple(r[i] for i in idx) for r in want_rows]))
