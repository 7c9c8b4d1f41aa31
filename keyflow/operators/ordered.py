"""Per-key prefix computations that stay balanced under key skew.

Running counts, "the previous record of this key" and "the stream time of
this partition so far" are prefix aggregates over each key's records in a
total order.  A plain ``Window.partitionBy(key)`` sorts every record of a key
in one task, so a key holding a third of the topic would run in one task.

Here each key's records are cut into *slices*: a slice column that never
decreases along the order (an offset block, or a time interval).  Then:

1. a window over ``(key, slice)`` gives the prefix inside the slice;
2. a grouped aggregate gives one summary row per ``(key, slice)``;
3. a window over the summaries of a key (one row per slice, so bounded by
   the number of slices rather than the number of records) carries the
   prefix of all earlier slices;
4. a join on ``(key, slice)`` combines the two.

The result is exact for any slice width; the width only bounds the largest
sort (records of one key in one slice) and the size of the summaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.sources.topics import distinct_records

SLICE = "__slice"


@dataclass(frozen=True)
class Prefix:
    """One prefix aggregate over the rows strictly before each row.

    kind: ``count`` (rows), ``sum`` (of ``value``), ``max`` (of ``value``) or
    ``last`` (the last non-null ``value``).
    """

    name: str
    kind: str
    value: Column | None = None


def _inside(p: Prefix, w) -> Column:
    if p.kind == "count":
        return F.count(F.lit(1)).over(w)
    if p.kind == "sum":
        return F.sum(p.value).over(w)
    if p.kind == "max":
        return F.max(p.value).over(w)
    if p.kind == "last":
        return F.last(p.value, ignorenulls=True).over(w)
    raise ValueError(p.kind)


def _slice_total(p: Prefix) -> Column:
    """The slice's whole aggregate, read off its last row: the prefix before
    that row combined with the row itself."""
    inside = F.col(f"__in_{p.name}")
    if p.kind == "count":
        return F.col("__size")
    if p.kind == "sum":
        return F.when(inside.isNull() & p.value.isNull(), F.lit(None)).otherwise(
            F.coalesce(inside, F.lit(0)) + F.coalesce(p.value, F.lit(0)))
    if p.kind == "max":
        return F.greatest(inside, p.value)
    if p.kind == "last":
        return F.coalesce(p.value, inside)
    raise ValueError(p.kind)


def _across(p: Prefix, col: Column, w) -> Column:
    if p.kind in ("count", "sum"):
        return F.sum(col).over(w)
    if p.kind == "max":
        return F.max(col).over(w)
    return F.last(col, ignorenulls=True).over(w)


def _combine(p: Prefix, inside: Column, before: Column) -> Column:
    if p.kind == "count":
        return F.coalesce(inside, F.lit(0)) + F.coalesce(before, F.lit(0))
    if p.kind == "sum":
        return F.when(inside.isNull() & before.isNull(), F.lit(None)).otherwise(
            F.coalesce(inside, F.lit(0)) + F.coalesce(before, F.lit(0)))
    if p.kind == "max":
        return F.greatest(inside, before)
    return F.coalesce(inside, before)


def prefix_before(df: DataFrame, keys: list[str], order: list[str], slice_col: Column,
                  prefixes: list[Prefix], record_id: Sequence[str] = ()) -> DataFrame:
    """Add one column per :class:`Prefix`, aggregated over the rows of the
    same key that come strictly before each row in ``order``.

    ``order`` must be a total order within a key and ``slice_col`` must never
    decrease along it.  Rows with a null key column are dropped.

    With ``record_id``, rows that agree in these columns are copies of one
    record, equal in every column, and count once.  They are removed where the
    rows of a slice meet, so that needs no shuffle of its own.
    """
    part = [*keys, SLICE]
    base = df.where(_all_not_null(keys)).withColumn(SLICE, slice_col)
    if record_id:
        # Rows of one key compress so well that partitions merged up to a size in
        # bytes would hold too many to sort; with a given number none are merged.
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        slices = base.where(_all_not_null([SLICE])).repartition(partitions, *part)
        base = distinct_records(_for_two_readers(slices, part), record_id, part, order)
    else:
        base = _for_two_readers(base)
    in_slice = Window.partitionBy(*part).orderBy(*order)
    before_row = in_slice.rowsBetween(Window.unboundedPreceding, -1)
    inside = base.withColumns({"__pos": F.row_number().over(in_slice),
                               "__size": F.count(F.lit(1)).over(Window.partitionBy(*part))})
    for p in prefixes:
        inside = inside.withColumn(f"__in_{p.name}", _inside(p, before_row))

    # One summary row per (key, slice), read off the slice's last row: no
    # aggregate and no exchange of its own.
    summary = inside.where(F.col("__pos") == F.col("__size")).select(
        *part, *[_slice_total(p).alias(f"__tot_{p.name}") for p in prefixes])
    earlier = (Window.partitionBy(*keys).orderBy(SLICE)
               .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(
        *part, *[_across(p, F.col(f"__tot_{p.name}"), earlier).alias(f"__pre_{p.name}")
                 for p in prefixes])

    joined = inside.join(summary, on=part, how="inner")
    for p in prefixes:
        joined = joined.withColumn(
            p.name, _combine(p, F.col(f"__in_{p.name}"), F.col(f"__pre_{p.name}")))
    return joined.drop(SLICE, "__pos", "__size", *[f"__in_{p.name}" for p in prefixes],
                       *[f"__pre_{p.name}" for p in prefixes])


def _for_two_readers(rows: DataFrame, beside: Sequence[str] = ()) -> DataFrame:
    """The rows are read twice, with different columns.  A one-row generator
    keeps column pruning above it, so both readers share one scan and shuffle.
    Columns ``beside`` it stay known as those that the rows are hashed on."""
    inside = F.struct(*[c for c in rows.columns if c not in beside])
    return rows.select(*beside, F.inline(F.array(inside)))


def _all_not_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def running_count(df: DataFrame, keys: list[str], order: list[str], slice_col: Column,
                  name: str = "count", record_id: Sequence[str] = ()) -> DataFrame:
    """1-based running number of each row within its key, in ``order``;
    ``record_id`` as in :func:`prefix_before`."""
    out = prefix_before(df, keys, order, slice_col, [Prefix("__before", "count")], record_id)
    return out.withColumn(name, (F.col("__before") + 1).cast("bigint")).drop("__before")


def offset_slice(offset: str = "offset", width: int = 1 << 18) -> Column:
    """Slices of ``width`` consecutive offsets (records of one partition)."""
    return F.floor(F.col(offset) / F.lit(width))


def time_slice(ts: str = "ts", seconds: int = 60) -> Column:
    """Slices of ``seconds`` of event time, aligned to the epoch."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000))
