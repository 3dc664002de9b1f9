"""Running aggregates over keys that can hold a large share of all rows.

A window function gives all rows of a key to one task.  Here the rows of a key
are windowed within fixed periods, and only one total for each key and period
goes on to the next periods.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions.exact import floor_div

# How a period's own value and the one carried into it make the whole.
_JOINED = {
    "sum": lambda own, carried: F.coalesce(own, F.lit(0)) + F.coalesce(carried, F.lit(0)),
    "min": F.least,
    "max": F.greatest,
}


def running(df: DataFrame, keys: list[str], at: str, period: int, values: dict[str, tuple[str, Column]],
            after: str | None = None, backwards: bool = False) -> DataFrame:
    """Add running ``values`` over the rows of each key, in the order of ``at``.

    ``values`` maps new columns to ``sum``, ``min`` or ``max`` and a column;
    NULLs are skipped.  A value covers the row itself and all before it, or all
    after it with ``backwards``.  Of rows with equal ``at``, those with a greater
    ``after`` come later.  ``at`` is a bigint and ``period`` a number of its
    units; keys and ``at`` must not be NULL.
    """
    order = [F.col(c) for c in (at, after) if c]
    days, direction = F.col("_period"), (Column.desc if backwards else Column.asc)
    dayed = df.withColumns({"_period": floor_div(F.col(at), F.lit(period))} | {f"_{n}": c for n, (_, c) in values.items()})
    within = Window.partitionBy(*keys, "_period").orderBy(*map(direction, order)).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(direction(days)).rowsBetween(Window.unboundedPreceding, -1)
    aggregate: dict[str, Callable] = {"sum": F.sum, "min": F.min, "max": F.max}
    totals = dayed.groupBy(*keys, "_period").agg(*[aggregate[kind](f"_{n}").alias(f"_{n}") for n, (kind, _) in values.items()])
    carried = totals.select(*keys, "_period", *[aggregate[kind](f"_{n}").over(earlier).alias(f"_{n}_carried") for n, (kind, _) in values.items()])
    own = dayed.select(*df.columns, "_period", *[aggregate[kind](f"_{n}").over(within).alias(f"_{n}_own") for n, (kind, _) in values.items()])
    joined = own.join(carried, [*keys, "_period"])
    return joined.select(*df.columns, *[_JOINED[kind](F.col(f"_{n}_own"), F.col(f"_{n}_carried")).alias(n) for n, (kind, _) in values.items()])
