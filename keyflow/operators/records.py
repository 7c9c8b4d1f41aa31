"""Stateless record transforms over the envelope ``partition, offset, ts, key, value``.

User logic enters as callables that return Columns, so Catalyst sees (and
can push down, fold or prune) every predicate and mapper.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KeyValueFn = Callable[[Column, Column], Column]


def filter_records(df: DataFrame, predicate: KeyValueFn | None = None) -> DataFrame:
    """Keep records whose ``predicate(key, value)`` is true; null counts as false.
    The default predicate is constant true (every record passes)."""
    if predicate is None:
        return df
    return df.where(F.coalesce(predicate(F.col("key"), F.col("value")), F.lit(False)))


def map_records(df: DataFrame, key_fn: KeyValueFn, value_fn: KeyValueFn) -> DataFrame:
    """Replace key and value one to one; both mappers see the old record."""
    return df.withColumns({"key": key_fn(F.col("key"), F.col("value")),
                           "value": value_fn(F.col("key"), F.col("value"))})


def map_values(df: DataFrame, value_fn: Callable[[Column], Column]) -> DataFrame:
    """Replace the value only; the key (and so the partitioning) is kept."""
    return df.withColumn("value", value_fn(F.col("value")))


def flat_map_values(df: DataFrame, values_fn: Callable[[Column], Column],
                    out: str = "value", pos: str = "pos") -> DataFrame:
    """Zero or more output records per record, key kept.

    ``values_fn`` maps the value to an array column; each element becomes a
    record with its 0-based index in ``pos``.  A null array gives no record.
    """
    rest = [c for c in df.columns if c != "value"]
    return df.select(*rest, F.posexplode(values_fn(F.col("value"))).alias(pos, out))


def value_to_key(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Key becomes a struct of the named value fields.  For database rows the
    value is the row itself, so the fields are the row's columns."""
    return df.withColumn("key", F.struct(*[F.col(f) for f in fields]))


def extract_key_field(df: DataFrame, field: str) -> DataFrame:
    """A struct key becomes one of its fields; a null struct gives a null key."""
    return df.withColumn("key", F.col("key").getField(field))


def transform_chain(df: DataFrame, transforms: Sequence[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply record transforms in the listed order; each sees the previous output."""
    for t in transforms:
        df = df.transform(t)
    return df


def route_by_table(df: DataFrame, prefix: str, table_name: str | Column) -> DataFrame:
    """Destination topic = prefix + source table name."""
    name = F.lit(table_name) if isinstance(table_name, str) else table_name
    return df.withColumn("topic", F.concat(F.lit(prefix), name))
