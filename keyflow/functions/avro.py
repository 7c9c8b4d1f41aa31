"""Avro binary encoding and registry framing as built-in column expressions.

A frame is byte ``0x00``, the writer schema id as 4 big-endian bytes, then
the Avro binary body; a null key or value stays null.  Avro binary: ``int``
and ``long`` are zig-zag varints, a string is its UTF-8 byte length (a long)
then the bytes, a union is its branch index (a long) then the branch value,
and a record is its fields in order.

The encoders and decoders here cover the shapes keyed topics and database
rows use: ``string``, ``bytes``, ``int``, ``long``, ``double``, ``boolean``,
``timestamp-millis`` and unions with ``null``, in flat records.  Other shapes
are rejected with a message (they need the ``spark-avro`` package's
``from_avro``/``to_avro``).  Everything runs in the JVM; no Python per row.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# --- type descriptions ------------------------------------------------------

PRIMITIVES = {"string", "bytes", "int", "long", "double", "boolean", "null"}


def parse_schema(schema: str | dict | list) -> Any:
    return json.loads(schema) if isinstance(schema, str) else schema


def type_name(t: Any) -> str:
    """``string``, ``int``, ``long``, ``timestamp-millis``, ``union``, ``record``..."""
    if isinstance(t, list):
        return "union"
    if isinstance(t, dict):
        if t.get("logicalType") == "timestamp-millis" and t.get("type") == "long":
            return "timestamp-millis"
        if t.get("type") == "record":
            return "record"
        return type_name(t["type"])
    return t


def _check_supported(t: Any, where: str) -> None:
    name = type_name(t)
    if name == "union":
        for b in t:
            _check_supported(b, where)
        if len(t) > 2 or "null" not in [type_name(b) for b in t]:
            raise NotImplementedError(f"{where}: only unions of null and one type are supported; "
                                      "use the spark-avro package for other unions")
        return
    if name not in PRIMITIVES | {"timestamp-millis"}:
        raise NotImplementedError(f"{where}: Avro type {name!r} is not supported here; "
                                  "use the spark-avro package (from_avro/to_avro)")


def spark_type(t: Any) -> str:
    name = type_name(t)
    if name == "union":
        return spark_type(next(b for b in t if type_name(b) != "null"))
    return {"string": "string", "bytes": "binary", "int": "int", "long": "bigint", "double": "double",
            "boolean": "boolean", "timestamp-millis": "timestamp", "null": "string"}[name]


def record_fields(schema: Any) -> list[dict]:
    """Fields of a flat record schema, checked to be supported."""
    s = parse_schema(schema)
    if type_name(s) != "record":
        raise NotImplementedError("a record schema is required")
    for f in s["fields"]:
        _check_supported(f["type"], f"field {f['name']!r}")
    return s["fields"]


def avro_type_of(dtype: T.DataType) -> Any:
    """Avro type of a Spark column type (flat shapes only)."""
    if isinstance(dtype, T.StringType):
        return "string"
    if isinstance(dtype, T.LongType):
        return "long"
    if isinstance(dtype, T.IntegerType):
        return "int"
    if isinstance(dtype, T.DoubleType):
        return "double"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, T.BinaryType):
        return "bytes"
    if isinstance(dtype, T.TimestampType):
        return {"type": "long", "logicalType": "timestamp-millis"}
    raise NotImplementedError(f"{dtype.simpleString()} needs the spark-avro package")


def record_schema_of(schema: T.StructType, name: str) -> dict:
    """Avro record schema of a table: nullable columns become unions with
    null (null first, default null), timestamps ``timestamp-millis``."""
    fields = []
    for f in schema.fields:
        t = avro_type_of(f.dataType)
        fields.append({"name": f.name, "type": ["null", t], "default": None} if f.nullable
                      else {"name": f.name, "type": t})
    return {"type": "record", "name": name, "fields": fields}


def same_fields(a: Any, b: Any) -> bool:
    """Two record schemas with the same field names and types, in order."""
    fa, fb = parse_schema(a)["fields"], parse_schema(b)["fields"]
    return [(f["name"], f["type"]) for f in fa] == [(f["name"], f["type"]) for f in fb]


# --- encoding ---------------------------------------------------------------

def _hex_byte(b: Column) -> Column:
    return F.lpad(F.hex(b), 2, "0")


def varint(z: Column) -> Column:
    """Unsigned base-128 varint of the 64-bit pattern ``z`` (little-endian
    groups of 7 bits, high bit set on all but the last byte).

    One-byte values (the common case: short strings, small numbers) stay in
    generated code; longer ones build their bytes with a small
    higher-order function, which keeps the generated code compact.
    """
    z = z.cast("bigint")
    size = F.ceil(F.length(F.bin(z)) / 7).cast("int")
    groups = F.transform(
        F.sequence(F.lit(0), size - 1),
        lambda i: _hex_byte(F.call_function("shiftrightunsigned", z, i * 7).bitwiseAND(127)
                            .bitwiseOR(F.when(i < size - 1, F.lit(128)).otherwise(F.lit(0)))))
    return F.when((z >= 0) & (z < 128), F.unhex(_hex_byte(z))).otherwise(
        F.unhex(F.array_join(groups, "")))


def zigzag(n: Column) -> Column:
    n = n.cast("bigint")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def encode_long(n: Column) -> Column:
    """Avro ``long`` (and ``int``, whose zig-zag form is the same number)."""
    return varint(zigzag(n))


def encode_bytes(b: Column) -> Column:
    return F.concat(encode_long(F.octet_length(b)), b)


def encode_string(s: Column) -> Column:
    """Avro ``string``: the text's bytes exactly as stored (UTF-8), no
    trimming or normalization."""
    return encode_bytes(s.cast("binary"))


def encode_double(v: Column) -> Column:
    """Avro ``double``: the 8 bytes of its IEEE 754 bits, the lowest first."""
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), F.coalesce(v, F.lit(0.0)))
    digits = F.lpad(F.hex(bits.cast("bigint")), 16, "0")
    return F.unhex(F.concat(*[F.substring(digits, at, 2) for at in range(15, 0, -2)]))


def encode_value(v: Column, t: Any) -> Column:
    name = type_name(t)
    if name == "union":
        branches = [type_name(b) for b in t]
        null_ix = branches.index("null")
        other_ix = 1 - null_ix
        return F.when(v.isNull(), encode_long(F.lit(null_ix))).otherwise(
            F.concat(encode_long(F.lit(other_ix)), encode_value(v, t[other_ix])))
    if name == "string":
        return encode_string(v)
    if name == "bytes":
        return encode_bytes(v)
    if name in ("int", "long"):
        return encode_long(v)
    if name == "double":
        return encode_double(v)
    if name == "timestamp-millis":
        return encode_long(F.unix_millis(v))
    if name == "boolean":
        return F.when(v, F.unhex(F.lit("01"))).otherwise(F.unhex(F.lit("00")))
    raise NotImplementedError(name)


def _not_encodable(where: str) -> Column:
    return F.raise_error(F.lit(f"cannot encode a null into non-nullable {where}"))


def encode_record(fields: list[dict], values: dict[str, Column]) -> Column:
    """Avro binary body of a flat record; a null in a non-nullable field fails the job."""
    parts = []
    for f in fields:
        v = values[f["name"]]
        enc = encode_value(v, f["type"])
        if type_name(f["type"]) != "union":
            enc = F.when(v.isNull(), _not_encodable(f"field {f['name']}").cast("binary")).otherwise(enc)
        parts.append(enc)
    return F.concat(*parts)


def frame(schema_id: int | Column, body: Column) -> Column:
    """Registry frame: 0x00, 4-byte big-endian schema id, body; null stays null."""
    sid = F.lit(schema_id) if isinstance(schema_id, int) else schema_id
    header = F.concat(F.unhex(F.lit("00")), F.unhex(F.lpad(F.hex(sid.cast("bigint")), 8, "0")))
    return F.when(body.isNotNull(), F.concat(header, body))


# --- decoding -----------------------------------------------------------------

def frame_schema_id(frame_col: Column) -> Column:
    """The 4-byte big-endian schema id of a frame (null when too short)."""
    return F.when(F.octet_length(frame_col) >= 5,
                  F.conv(F.hex(F.substr(frame_col, F.lit(2), F.lit(4))), 16, 10).cast("bigint"))


def frame_body(frame_col: Column) -> Column:
    return F.when(F.octet_length(frame_col) >= 5,
                  F.substr(frame_col, F.lit(6), F.octet_length(frame_col)))


def frame_magic_ok(frame_col: Column) -> Column:
    return F.substr(frame_col, F.lit(1), F.lit(1)) == F.unhex(F.lit("00"))


LEVELS = 30  # of columns that refer to each other, in one query


@dataclass
class _Decoder:
    """Decodes a body column field by field.

    Expressions are written as SQL text (one parse per column instead of one
    JVM call per expression node) and each position is materialized in its
    own column, so expressions do not nest across fields.  Columns come in
    levels (a new level starts when an expression refers to a column of the
    current one), and all levels become one nested query, analyzed once.
    """

    df: DataFrame
    body: str
    prefix: str
    n: int = 0

    def __post_init__(self):
        self.pending: dict[str, str] = {}
        self.levels: list[dict[str, str]] = []
        self.body_ref = f"`{self.body}`"

    def put(self, sql: str) -> str:
        if any(name in sql for name in self.pending):
            self.levels.append(self.pending)
            self.pending = {}
        name = f"{self.prefix}__{self.n}__"
        self.n += 1
        self.pending[name] = sql
        return f"`{name}`"

    def flush(self) -> DataFrame:
        """Add all pending columns as nested queries. Spark's analyzer takes two
        steps for each level and by default no more than 100."""
        if self.pending:
            self.levels.append(self.pending)
            self.pending = {}
        while self.levels:
            query = "SELECT * FROM {df}"
            for level in self.levels[:LEVELS]:
                cols = ", ".join(f"{expr} AS `{name}`" for name, expr in level.items())
                query = f"SELECT *, {cols} FROM ({query})"
            self.df = self.df.sparkSession.sql(query, df=self.df)
            self.levels = self.levels[LEVELS:]
        return self.df

    @property
    def size(self) -> str:
        return f"octet_length({self.body_ref})"

    def byte(self, pos: str) -> str:
        # Unsigned byte at 0-based pos; null past the end or for a null pos.
        return f"cast(conv(hex(substr({self.body_ref}, {pos} + 1, 1)), 16, 10) as int)"

    def varint(self, pos: str, max_bytes: int) -> tuple[str, str]:
        # The next bytes as hex digits (at most max_bytes): each byte is then
        # two characters of a short string, so lookups stay small and fast.
        window = self.put(f"hex(substr({self.body_ref}, {pos} + 1, {max_bytes}))")
        bs = [f"cast(conv(substr({window}, {2 * k + 1}, 2), 16, 10) as int)" for k in range(max_bytes)]
        cases = " ".join(f"WHEN {b} IS NULL THEN NULL WHEN {b} < 128 THEN {k + 1}" for k, b in enumerate(bs))
        length = self.put(f"CASE {cases} ELSE NULL END")
        terms = [f"cast({bs[0]} & 127 as bigint)"] + [
            f"CASE WHEN {length} > {k} THEN shiftleft(cast({b} & 127 as bigint), {7 * k}) ELSE 0L END"
            for k, b in enumerate(bs) if k]
        raw = self.put(f"CASE WHEN {length} IS NOT NULL THEN {' | '.join(terms)} END")
        return raw, length

    def read_long(self, pos: str) -> tuple[str, str]:
        raw, length = self.varint(pos, 10)
        return f"(shiftrightunsigned({raw}, 1) ^ -({raw} & 1L))", f"({pos} + {length})"

    def read_int(self, pos: str) -> tuple[str, str]:
        raw, length = self.varint(pos, 5)
        low = f"({raw} & 4294967295L)"
        return f"cast((shiftright({low}, 1) ^ -({low} & 1L)) as int)", f"({pos} + {length})"

    def read_bytes(self, pos: str, text: bool) -> tuple[str, str]:
        n, after = self.read_long(pos)
        n = self.put(n)
        start = self.put(after)
        fits = f"({n} >= 0 AND {start} + {n} <= {self.size})"
        raw = f"CASE WHEN {fits} THEN substr({self.body_ref}, {start} + 1, {n}) END"
        if not text:
            return raw, f"CASE WHEN {fits} THEN {start} + {n} END"
        s = self.put(f"cast({raw} as string)")
        return s, f"CASE WHEN {fits} AND is_valid_utf8({s}) THEN {start} + {n} END"

    def read(self, t: Any, pos: str) -> tuple[str, str]:
        name = type_name(t)
        if name == "string":
            return self.read_bytes(pos, text=True)
        if name == "bytes":
            return self.read_bytes(pos, text=False)
        if name == "int":
            return self.read_int(pos)
        if name == "long":
            return self.read_long(pos)
        if name == "double":
            digits = self.put(f"hex(substr({self.body_ref}, {pos} + 1, 8))")
            whole = f"length({digits}) = 16"
            turned = " || ".join(f"substr({digits}, {at}, 2)" for at in range(15, 0, -2))
            bits = self.put(f"CASE WHEN {whole} THEN cast(conv({turned}, 16, -10) as bigint) END")
            value = f"cast(reflect('java.lang.Double', 'longBitsToDouble', coalesce({bits}, 0L)) as double)"
            return f"CASE WHEN {whole} THEN {value} END", f"CASE WHEN {whole} THEN {pos} + 8 END"
        if name == "timestamp-millis":
            v, nxt = self.read_long(pos)
            return f"timestamp_millis({v})", nxt
        if name == "boolean":
            b = self.byte(pos)
            return f"({b} = 1)", f"CASE WHEN {b} IN (0, 1) THEN {pos} + 1 END"
        if name == "null":
            return "NULL", pos
        if name == "union":
            idx, after = self.read_long(pos)
            idx = self.put(idx)
            after = self.put(after)
            value_cases, next_cases = [], []
            for i, branch in enumerate(t):
                if type_name(branch) == "null":
                    next_cases.append(f"WHEN {idx} = {i} THEN {after}")
                    continue
                v, n2 = self.read(branch, f"CASE WHEN {idx} = {i} THEN {after} END")
                v = self.put(v)
                n2 = self.put(n2)
                next_cases.append(f"WHEN {idx} = {i} THEN {n2}")
                value_cases.append(f"WHEN {idx} = {i} THEN {v}")
            value = f"CASE {' '.join(value_cases)} END" if value_cases else "NULL"
            return value, f"CASE {' '.join(next_cases)} END"
        raise NotImplementedError(name)


def decode_versions(df: DataFrame, body: str, schema_id: str, schemas: dict[int, Any],
                    prefix: str) -> tuple[DataFrame, dict[int, dict[str, Column]], dict[int, Column]]:
    """Decode each row's body under the writer schema its ``schema_id``
    names, for several record schemas at once.

    Writer versions usually extend one another, so the schemas form a trie
    on their leading fields: a field shared by several versions (same name
    and type at the same place) is decoded once for all of them.  Returns
    the DataFrame with helper columns, per schema id the field columns, and
    per schema id an ``ok`` column (whole body decoded, nothing left over).
    """
    fields = {sid: record_fields(s) for sid, s in schemas.items()}
    dec = _Decoder(df, body, prefix)
    ids = sorted(fields)
    sid_ref = f"`{schema_id}`"
    root = dec.put(f"CASE WHEN {sid_ref} IN ({', '.join(map(str, ids))}) AND {dec.body_ref} IS NOT NULL THEN 0L END")
    values: dict[int, dict[str, str]] = {sid: {} for sid in ids}
    ends: dict[int, str] = {}

    def walk(active: list[int], depth: int, pos: str) -> None:
        groups: dict[str, list[int]] = {}
        for sid in active:
            if depth == len(fields[sid]):
                ends[sid] = pos
            else:
                f = fields[sid][depth]
                groups.setdefault(json.dumps([f["name"], f["type"]], sort_keys=True), []).append(sid)
        for members in groups.values():
            f = fields[members[0]][depth]
            start = pos if len(members) == len(active) else dec.put(
                f"CASE WHEN {sid_ref} IN ({', '.join(map(str, members))}) THEN {pos} END")
            v, nxt = dec.read(f["type"], start)
            v = dec.put(v)
            nxt = dec.put(nxt)
            for sid in members:
                values[sid][f["name"]] = v
            walk(members, depth + 1, nxt)

    walk(ids, 0, root)
    oks = {sid: dec.put(f"({ends[sid]} = {dec.size})") for sid in ids}
    out = dec.flush()
    ok_cols = {sid: F.col(ok.strip("`")) for sid, ok in oks.items()}
    cols = {sid: {k: F.when(ok_cols[sid], F.col(v.strip("`"))) for k, v in vals.items()}
            for sid, vals in values.items()}
    return out, cols, ok_cols


def decode_primitive(df: DataFrame, body: str, t: Any, prefix: str,
                     when: Column | None = None) -> tuple[DataFrame, Column, Column]:
    """Decode a body holding one primitive value (a key schema such as
    ``"string"`` or ``"long"``); returns the value and ``ok``."""
    _check_supported(t, "key")
    if when is not None:
        df = df.withColumn(f"{prefix}__when", when)
    dec = _Decoder(df, body, prefix)
    guard = f"`{prefix}__when` AND " if when is not None else ""
    pos = dec.put(f"CASE WHEN {guard}{dec.body_ref} IS NOT NULL THEN 0L END")
    v, pos = dec.read(t, pos)
    v = dec.put(v)
    ok = dec.put(f"({pos} = {dec.size})")
    out = dec.flush()
    ok_col = F.col(ok.strip("`"))
    return out, F.when(ok_col, F.col(v.strip("`"))), ok_col


def default_literal(f: dict) -> Column:
    """The reader default of a field as a typed literal."""
    if "default" not in f:
        raise ValueError(f"field {f['name']!r} has no value and no default")
    kind = spark_type(f["type"])
    if isinstance(kind, T.TimestampType) and isinstance(f["default"], int):
        return F.timestamp_millis(F.lit(f["default"]))  # stated in milliseconds, which a cast takes for seconds
    return F.lit(f["default"]).cast(kind)
