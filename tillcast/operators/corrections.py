"""Corrections of past sales between two deliveries of the wide sales table.

The last delivery is kept with a digest of every 28 days of each series.  A new one is
compared by these digests; the kept cells are read only for series that differ.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.columns import SALES_EPOCH, block_digests, date_of_day
from tillcast.operators.staging import sales_cells
from tillcast.sources import snapshots

BLOCK = 28
_BASE = "id string, n_days int, digests array<long>, cells array<double>"
_CHANGES = ("id string, change string, n_changed long, first_date date, old_units double, "
            "new_units double")


def _packed(sales_wide: DataFrame) -> DataFrame:
    """One row per id with its cells; repeated rows count once."""
    n_days = max(int(c[2:]) for c in sales_wide.columns if re.fullmatch(r"d_\d+", c))
    rows = sales_cells(sales_wide, n_days).groupBy("id").agg(F.first("cells").alias("cells"))
    return rows.select("id", F.lit(n_days).alias("n_days"), block_digests(
        F.col("cells"), F.lit(n_days), BLOCK).alias("digests"), "cells")


def compare_deliveries(old: DataFrame, new: DataFrame, epoch: str = SALES_EPOCH) -> DataFrame:
    """One row per id whose sales differ on the days that both deliveries cover.

    Both sides are stored results of :func:`keep_delivery`.  ``change`` is ``added`` or
    ``removed`` for an id of one delivery only, else ``corrected``; such an id counts as
    all null on the other side.  ``n_changed`` counts the days that differ (null differs
    from 0), ``first_date`` is the first of them, and the units sum each side's days.
    """
    lengths = [df.agg(F.max("n_days")).first()[0] or 0 for df in (old, new)]
    days = min(lengths)

    def digests(df: DataFrame, length: int, name: str) -> DataFrame:
        kept = F.col("digests") if length == days else block_digests(F.col("cells"), F.lit(days), BLOCK)
        return df.select("id", kept.alias(name))

    pairs = digests(old, lengths[0], "a").join(digests(new, lengths[1], "b"), "id", "full")
    differ = pairs.where(~F.col("a").eqNullSafe(F.col("b"))).select("id")
    cells = lambda df, name: df.select("id", F.slice("cells", 1, days).alias(name))
    rows = differ.join(cells(old, "was"), "id", "left").join(cells(new, "now"), "id", "left")
    none = F.array_repeat(F.lit(None).cast("double"), days)
    was, now = F.coalesce("was", none), F.coalesce("now", none)
    changed = F.zip_with(was, now, lambda a, b: ~a.eqNullSafe(b))
    units = lambda c: F.aggregate(c, F.lit(0.0), lambda x, y: x + F.coalesce(y, F.lit(0.0)))
    first: Column = F.nullif(F.array_position(changed, True), F.lit(0))
    return rows.select(
        "id", F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise(
            "corrected").alias("change"),
        F.size(F.filter(changed, lambda x: x)).cast("long").alias("n_changed"),
        date_of_day(first, epoch).alias("first_date"), units(was).alias("old_units"),
        units(now).alias("new_units"))


def keep_delivery(spark: SparkSession, sales_wide: DataFrame, root: str) -> DataFrame:
    """Compare a delivery with the last one below ``root``, then keep it as the next base.

    Returns the stored result of :func:`compare_deliveries`; the first delivery has nothing
    to compare with and gives no rows.  A run that stops leaves the last delivery in place.
    """
    before, run = snapshots.latest(spark, root), uuid.uuid4().hex
    parts = {"base": snapshots.write_parts(_packed(sales_wide), root, "base", run)}
    new = snapshots.Snapshot(root, parts=parts).read(spark, "base", _BASE)
    old = before.read(spark, "base", _BASE) if before.version else new
    parts["changes"] = snapshots.write_parts(compare_deliveries(old, new), root, "changes", run)
    return snapshots.commit(spark, before, run, parts).read(spark, "changes", _CHANGES)
