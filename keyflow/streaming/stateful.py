"""Custom stateful stream operators: per-record changelogs and the
stream-table (as-of) join, which Spark has no built-in streaming form of.

Results match the batch operators, however late a record comes. A key's rows
of a micro-batch are handled in the chunks in which Spark delivers them, and
its table versions are kept in slices of time, so no more than two chunks and
a slice of a very frequent key are in memory at once.
"""

from __future__ import annotations

import bisect
import io
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle


CHUNK = 10_000  # rows of a result returned at once
TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}  # the default would cut microseconds off


class VersionLookup(StatefulProcessor):
    """Gives each record its key's latest table version at or before its place.

    Rows have a place on a line (a time or an offset) and either a ``record``
    or a ``version``; both are JSON. Versions are kept by slices of ``width``
    places. With ``latest_only``, only a key's last version outlives a
    micro-batch.
    """

    def __init__(self, width: int, inclusive: bool, latest_only: bool = False):
        self.width, self.side, self.latest_only = width, "right" if inclusive else "left", latest_only

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.filled = handle.getValueState("filled", "slices array<bigint>")
        self.versions = handle.getMapState("versions", "slice bigint", "versions string")
        self.waiting = handle.getListState("waiting", "rows string")

    def _slice(self, number: int) -> list[list]:
        """A slice's versions as (place, offset, tombstone, JSON), in order."""
        return json.loads(self.versions.getValue((number,))[0])

    def _add(self, new: pd.DataFrame, filled: set[int]) -> None:
        for number, rows in new.groupby(new["place"] // self.width):
            held = self._slice(int(number)) if number in filled else []
            for place, version in zip(rows["place"].tolist(), rows["version"]):
                fields = json.loads(version)
                held.append([place, fields["offset"], fields["tombstone"], version])
            unique = {tuple(v) for v in held}
            self.versions.updateValue((int(number),), (json.dumps(sorted(unique)),))
            filled.add(int(number))

    def _joined(self, rows: pd.DataFrame, slices: list[int]) -> Iterator[pd.DataFrame]:
        for number, part in rows.groupby(rows["place"] // self.width):
            at = bisect.bisect_right(slices, number) - 1
            if at < 0:
                continue
            held = self._slice(slices[at])
            places = [v[0] for v in held]
            found = np.searchsorted(places, part["place"], self.side)
            if at and not found.all():  # some come before the slice's first version
                held, found = [self._slice(slices[at - 1])[-1], *held], found + 1
            live = np.array([i > 0 and not held[i - 1][2] for i in found])
            yield part[live][["key", "record"]].assign(version=[held[i - 1][3] for i in found[live]]).astype(object)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        filled = set(self.filled.get()[0]) if self.filled.exists() else set()
        held, more = None, False
        for chunk in rows:
            is_version = chunk["version"].notna()
            self._add(chunk[is_version], filled)
            if held is not None:  # records wait until all versions are there
                self.waiting.appendValue((held.to_json(orient="split"),))
                more = True
            held = chunk[~is_version][["key", "place", "record"]]
        slices = sorted(filled)
        if more:
            for (waiting,) in self.waiting.get():
                yield from self._joined(pd.read_json(io.StringIO(waiting), orient="split", dtype={"key": str, "record": str, "place": "int64"},
                                                     convert_dates=False), slices)
            self.waiting.clear()
        if held is not None:
            yield from self._joined(held, slices)
        if self.latest_only and slices:
            last = self._slice(slices[-1])[-1]
            self.versions.clear()
            self.versions.updateValue((slices[-1],), (json.dumps([last]),))
            slices = slices[-1:]
        self.filled.update((slices,))


def _looked_up(stream: DataFrame, table: DataFrame, place: str, lookup: VersionLookup) -> DataFrame:
    """Rows of ``stream`` (``key``, ``record``) with the ``version`` that the lookup finds; ``place`` orders both sides."""
    text = lambda c: F.to_json(c, {"ignoreNullFields": "false", **TIMES})
    both = stream.select("key", place, text("record").alias("record"), F.lit(None).cast("string").alias("version")).unionByName(
        table.select("key", place, F.lit(None).cast("string").alias("record"), text("version").alias("version")))
    found = both.withColumnRenamed(place, "place").groupBy("key").transformWithStateInPandas(
        lookup, "key string, record string, version string", "append", "none")
    return found.select("key", F.from_json("record", stream.schema["record"].dataType, TIMES).alias("record"),
                        F.from_json("version", table.schema["version"].dataType, TIMES).alias("version"))


def count_changelog_stream(records: DataFrame, key: str = "key") -> DataFrame:
    """One output row per record with non-null key and value: ``key,
    partition, offset, count`` with the key's running record count."""
    kept = records.where(F.col(key).isNotNull() & F.col("value").isNotNull()).select(
        F.col(key).alias("key"), "partition", "offset")
    out_schema = "key string, partition int, offset bigint, count bigint"

    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = state.get[0] if state.exists else 0
        # two numbers for each record, instead of the records
        places = np.concatenate([pdf[["offset", "partition"]].to_numpy(np.int64) for pdf in batches])
        places = places[np.lexsort((places[:, 1], places[:, 0]))]
        state.update((int(seen + len(places)),))
        for at in range(0, len(places), CHUNK):
            part = places[at:at + CHUNK]
            yield pd.DataFrame({"key": k[0], "partition": part[:, 1].astype("int32"), "offset": part[:, 0],
                                "count": seen + at + np.arange(1, len(part) + 1)})

    return kept.groupBy("key").applyInPandasWithState(
        step, out_schema, "count long", "append", GroupStateTimeout.NoTimeout)


def asof_join_stream(stream: DataFrame, table: DataFrame, stream_cols: list[str], payload: list[str],
                     inclusive: bool = True, key: str = "key", ts: str = "ts", slice_seconds: int = 6 * 3600) -> DataFrame:
    """Each stream row with its key's latest table version at or before its
    time (strictly before when not ``inclusive``); only stream rows produce
    output and an output row is never revised.  ``table`` rows carry
    ``payload`` columns, ``offset`` and ``tombstone``; a row joins nothing
    when there is no version or the version is a tombstone.

    State: all versions of a key, so a record joins the version of its own
    time however late it comes, and a late version never hides a newer one.
    """
    fields = [c for c in stream_cols if c not in (key, ts)]
    kept = [c for c in payload if c not in ("tombstone", "offset")]
    records = stream.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.unix_micros(ts).alias("micros"), F.struct(F.col(ts).alias("ts"), *fields).alias("record"))
    versions = table.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.unix_micros(ts).alias("micros"),
        F.struct(F.col("offset").cast("bigint").alias("offset"), "tombstone", *kept).alias("version"))
    found = _looked_up(records, versions, "micros", VersionLookup(slice_seconds * 1_000_000, inclusive))
    return found.select("key", "record.ts", *[f"record.{c}" for c in fields],
                        *[F.col(f"version.{c}").alias(f"table_{c}") for c in [*kept, "offset"]])


def previous_value_stream(records: DataFrame, key: str = "key", slice_offsets: int = 1 << 12) -> DataFrame:
    """Each record with non-null key and value beside the value of its key's
    preceding record, when that record exists and is not a tombstone (the
    stream joined to the latest-value table of the same topic).  State: the
    key's latest record.

    Output: ``partition, offset, key, ts, left_name, right_name``.
    """
    keyed = records.where(F.col(key).isNotNull())
    name = F.col("value.name").alias("name")
    live = keyed.where("value is not null").select(
        F.col(key).alias("key"), "offset", F.struct("partition", "offset", "ts", name).alias("record"))
    versions = keyed.select(
        F.col(key).alias("key"), "offset", F.struct("offset", F.col("value").isNull().alias("tombstone"), name).alias("version"))
    found = _looked_up(live, versions, "offset", VersionLookup(slice_offsets, inclusive=False, latest_only=True))
    return found.select("record.partition", "record.offset", "key", "record.ts", F.col("record.name").alias("left_name"),
                        F.col("version.name").alias("right_name"))
