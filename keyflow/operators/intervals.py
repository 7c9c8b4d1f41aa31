"""Intervals of time per key: merging those that touch, and neighbours within a distance.

A hot key's rows are cut into slices of time here too, so no task sorts more
than one slice of one key, or what is left of the slices after merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.ordered import SLICE, time_slice

TOTALS = {"sum": F.sum, "min": F.min, "max": F.max, "names": lambda c: F.array_distinct(F.flatten(F.collect_set(c)))}


def _merged(rows: DataFrame, keys: list[str], start: str, end: str, totals: dict[str, str]) -> DataFrame:
    """One row for each run of intervals that touch or overlap within equal ``keys``."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(end).over(before)
    runs = (rows.withColumn("__new", F.when(reached.isNull() | (F.col(start) > reached), 1).otherwise(0))
            .withColumn("__run", F.sum("__new").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return runs.groupBy(*keys, "__run").agg(
        F.min(start).alias(start), F.max(end).alias(end), *[TOTALS[how](c).alias(c) for c, how in totals.items()]).drop("__run")


def merge_intervals(rows: DataFrame, key: str, start: str, end: str, totals: dict[str, str],
                    slice_seconds: int = 86400) -> DataFrame:
    """Intervals of a key that touch or overlap, as one each; both ends belong to an interval.

    ``totals`` says how other columns are put together: ``sum``, ``min``,
    ``max``, or ``names``, the different elements of array columns. Intervals
    are merged within each slice of time first; only the results of a key's
    slices meet in one task.
    """
    columns = [key, start, end, *totals]
    parts = _merged(rows.select(*columns, time_slice(start, slice_seconds).alias(SLICE)), [key, SLICE], start, end, totals)
    return _merged(parts.select(*columns), [key], start, end, totals).select(*columns)


def beside_different(rows: DataFrame, key: str, ts: str, name: str, within_ms: int, slice_seconds: int = 3600) -> DataFrame:
    """The rows that have another of their key with a different ``name`` at most ``within_ms`` away.

    Adds ``first_ts`` and ``last_ts``, the times of the nearest such rows before
    and after (the row's own time where there is none). Rows near the edge of
    a slice of time are looked at from the next slice too.
    """
    at = F.unix_micros(ts)
    width, distance = slice_seconds * 1_000_000, within_ms * 1000
    within = F.expr(f"INTERVAL {within_ms} MILLISECONDS")
    own = F.floor(at / width)
    seen = rows.withColumns({"__own": own, SLICE: F.explode(F.sequence(F.floor((at - distance) / width), F.floor((at + distance) / width)))})
    for direction, found in ((F.asc, "__before"), (F.desc, "__after")):
        order = Window.partitionBy(key, SLICE).orderBy(direction(ts), direction(name))
        seen = seen.withColumn("__last", F.lag(F.struct(name, ts)).over(order))
        changed = F.when(F.col(f"__last.{name}") != F.col(name), F.col(f"__last.{ts}"))
        seen = seen.withColumn("__changed", changed).withColumn(
            found, F.last("__changed", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    before = F.when(F.col("__before") >= F.col(ts) - within, F.col("__before"))
    after = F.when(F.col("__after") <= F.col(ts) + within, F.col("__after"))
    found = seen.where(F.col("__own") == F.col(SLICE)).withColumns({"first_ts": before, "last_ts": after})
    return (found.where("first_ts is not null or last_ts is not null")
            .withColumns({c: F.coalesce(c, ts) for c in ("first_ts", "last_ts")})
            .select(*rows.columns, "first_ts", "last_ts"))
