"""Column expressions and small DataFrame helpers shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Day d_1 of the sales history and the number of days it covers.
SALES_EPOCH = "2011-01-29"
HISTORY_DAYS = 1913
# States that have a weather feed and a food-benefit flag in the calendar.
SNAP_STATES = ("CA", "TX", "WI")
SERIES_KEYS = ("item_id", "store_id")


def history_end(epoch: str = SALES_EPOCH, n_days: int = HISTORY_DAYS) -> str:
    """Date of the last day of the history (d_n)."""
    start = dt.date.fromisoformat(epoch)
    return (start + dt.timedelta(days=n_days - 1)).isoformat()


def day_number(date_col: Column, epoch: str = SALES_EPOCH) -> Column:
    """1-based day number of a date: the n of the day label d_n."""
    return F.datediff(date_col, F.lit(epoch).cast("date")) + 1


def date_of_day(day_num: Column, epoch: str = SALES_EPOCH) -> Column:
    """Date of day number n (the inverse of :func:`day_number`)."""
    return F.date_add(F.lit(epoch).cast("date"), (day_num - 1).cast("int"))


def strict_date(text: Column, fmt: str = "yyyy-MM-dd", what: str = "date") -> Column:
    """Parse text as a date in exactly one format, failing the job on junk.

    Null text stays null.  Anything else that does not parse (``'2011'``,
    ``'x'``) raises, whatever the session's ANSI setting is.
    """
    parsed = F.try_to_date(text, fmt)
    return (F.when(text.isNotNull() & parsed.isNull(),
                   F.raise_error(F.concat(F.lit(f"malformed {what}: "), text)))
            .otherwise(parsed))


def event_flag(event_name: Column) -> Column:
    """1 when the day has a (first) event, else 0."""
    return F.when(event_name.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")


def snap_flag(state: Column, flags: dict[str, Column]) -> Column:
    """The food-benefit flag of the row's own state; 0 for any other state.

    A known state keeps its flag as is, so a row with no calendar match gets a
    null flag rather than 0.
    """
    expr = None
    for code, flag in flags.items():
        expr = (F.when(state == code, flag) if expr is None
                else expr.when(state == code, flag))
    return expr.otherwise(F.lit(0)).cast("long")


def block_digests(cells: Column, until: Column, block: int) -> Column:
    """A digest of every ``block`` cells of an array, up to a number of cells.

    Null differs from every number that is no negative one, wherever it stands.
    """
    numbers = F.slice(F.sequence(F.lit(0), F.lit(10_000)), F.lit(1), F.ceil(until / block).cast("int"))
    return F.transform(numbers, lambda k: F.xxhash64(F.transform(
        F.slice(cells, k * block + 1, F.least(F.lit(block), until - k * block)),
        lambda x: F.coalesce(x, F.lit(-1.0)))))
