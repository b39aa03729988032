"""Stock reports and reconciled forecasts on small series with known answers."""

import datetime as dt

import numpy as np
import pytest

from tillcast.operators import stock

CELLS = ("id string, item_id string, dept_id string, cat_id string, store_id string, "
         "state_id string, cells array<double>")


def series(spark, histories):
    """Rows of ``{(item, store): cells}``; the first is repeated, as copies may occur."""
    rows = [(f"{i}_{s}", i, "D_1", "D", s, s[:2], [None if v is None else float(v) for v in cells])
            for (i, s), cells in histories.items()]
    return spark.createDataFrame(rows + rows[:1], CELLS)


def test_lost_sales_by_hand(spark):
    # a: 14 empty days amid 2 units a day, with one unknown day before them, lose 28 units
    a = [2] * 29 + [None] + [0] * 14 + [2] * 28
    # b: 14 empty days with 12 units on the 56 days around them lose exactly 3 units
    sixes = [1 if d % 5 == 2 else 0 for d in range(28)]
    b = [5, *sixes, *[0] * 14, *sixes[::-1], 5]
    # c: too few units; d: no empty days
    c = [0.1] * 30 + [0] * 14 + [0.1] * 28
    cells = series(spark, {("a", "S1"): a, ("b", "S2"): b, ("c", "S1"): c, ("d", "S1"): [1] * 72})
    calendar = spark.createDataFrame([(d, d // 7) for d in range(1, 73)], "day_num int, wm_yr_wk long")
    # day 31 to 44: week 4 has 4 of these days, week 5 has 7 and week 6, without a price, 3
    prices = spark.createDataFrame(
        [("S1", "a", 4, 3.0), ("S1", "a", 4, 5.0), ("S1", "a", 5, 1.0), ("S1", "a", 6, None)],
        "store_id string, item_id string, wm_yr_wk long, sell_price double")
    got = {r.store_id: r for r in stock.lost_sales(cells, calendar, prices).collect()}
    one = got["S1"]
    assert (one.n_runs, one.lost_days, one.lost_units) == (1, 14, 28)
    assert one.lost_revenue == pytest.approx(4 * 2 * 3 + 7 * 2 * 1)
    sold = sum(v or 0 for v in a) + sum(c) + 72
    assert one.lost_share == pytest.approx(28 / (28 + sold))
    assert got["S2"].lost_units == 3 and got["S2"].lost_revenue == 0


def test_lost_sales_of_an_empty_table(spark):
    calendar = spark.createDataFrame([], "day_num int, wm_yr_wk long")
    prices = spark.createDataFrame([], "store_id string, item_id string, wm_yr_wk long, sell_price double")
    assert stock.lost_sales(spark.createDataFrame([], CELLS), calendar, prices).collect() == []


def test_stock_targets_cover_demand_and_ignore_their_own_window(spark):
    n_days, rng = 560, np.random.default_rng(11)
    sales = {(f"i{i}", "CA_1"): rng.poisson(0.2 + i % 8, n_days).tolist() for i in range(240)}
    sales["late", "CA_1"] = [None] * 540 + [1] * 20

    def targets(histories):
        return {(r.id, r.split, r.week): r for r in
                stock.stock_targets(series(spark, histories), n_days=n_days).collect()}

    got = targets(sales)
    assert len(got) == 240 * 8 and all(r.target == int(r.target) >= 0 for r in got.values())
    held_out = [r for r in got.values() if r.split == "holdout"]
    assert 0.92 < np.mean([r.actual <= r.target for r in held_out]) < 0.99
    assert got["i3_CA_1", "holdout", 2].actual == sum(sales["i3", "CA_1"][539:546])
    changed = targets({k: v[:532] + [None] + [900] * 27 for k, v in sales.items() if k[0] != "late"})
    assert changed["i3_CA_1", "holdout", 1].actual is None
    assert all(changed[k].target == r.target for k, r in got.items() if k[1] == "holdout")
