"""Registry-framed Avro topics: classify, decode and quarantine frames.

Every key and value frame gets a status (first that applies):
``null``; ``bad_magic`` (first byte not 0x00); ``short`` (fewer than 5
bytes, an empty frame included); ``unknown_schema`` (the id is not a schema
of the subject); ``bad_body`` (the body does not decode under that schema
with no bytes left over); ``ok``.

Decoding is one pass: each writer schema of the subject is one branch of
the plan, active only on rows whose frame names it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions import avro as A
from keyflow.sources.registry import Registry

GOOD = ("null", "ok")


def frame_status(frame: Column, schema_id: Column, ids: list[int], body_ok: Column) -> Column:
    size = F.octet_length(frame)
    return (F.when(frame.isNull(), F.lit("null"))
            .when((size >= 1) & ~A.frame_magic_ok(frame), F.lit("bad_magic"))
            .when(size < 5, F.lit("short"))
            .when(~schema_id.isin(*ids) if ids else F.lit(True), F.lit("unknown_schema"))
            .when(~F.coalesce(body_ok, F.lit(False)), F.lit("bad_body"))
            .otherwise(F.lit("ok")))


@dataclass
class Decoded:
    """Frames decoded under their writer schemas.

    ``df`` keeps the input columns and adds ``key_status``, ``value_status``,
    ``key_text`` (the decoded key), ``schema_id`` and ``version`` of the value
    and one column per value field of any writer version (null when the
    writer lacks it).  ``writers_with`` maps each field to the schema ids
    whose writers have it.
    """

    df: DataFrame
    fields: dict[str, str]
    writers_with: dict[str, list[int]]


def decode_frames(df: DataFrame, registry: Registry, topic: str, key: str | None = "key",
                  value: str | None = "value") -> Decoded:
    """Decode both frames of every record, or one if the other's column is None; that one counts as null."""
    key_schemas = registry.subject(f"{topic}-key") if key else []
    value_schemas = registry.subject(f"{topic}-value") if value else []
    key, value = (F.col(c) if c else F.lit(None).cast("binary") for c in (key, value))
    out = df.withColumns({
        "__kid": A.frame_schema_id(key), "__kbody": A.frame_body(key),
        "__vid": A.frame_schema_id(value), "__vbody": A.frame_body(value)})

    key_text, key_ok = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for s in key_schemas:
        out, v, ok = A.decode_primitive(out, "__kbody", s.schema, f"__k{s.id}",
                                        when=F.col("__kid") == s.id)
        key_text = F.when(F.col("__kid") == s.id, v.cast("string")).otherwise(key_text)
        key_ok = F.when(F.col("__kid") == s.id, ok).otherwise(key_ok)

    fields: dict[str, str] = {}
    writers_with: dict[str, list[int]] = {}
    per_field: dict[str, Column] = {}
    value_ok = F.lit(None).cast("boolean")
    if value_schemas:
        out, by_id, oks = A.decode_versions(out, "__vbody", "__vid", {s.id: s.schema for s in value_schemas}, "__v")
        for s in value_schemas:
            for f in A.record_fields(s.schema):
                fields.setdefault(f["name"], A.spark_type(f["type"]))
                writers_with.setdefault(f["name"], []).append(s.id)
                prev = per_field.get(f["name"], F.lit(None).cast(fields[f["name"]]))
                per_field[f["name"]] = F.when(F.col("__vid") == s.id, by_id[s.id][f["name"]]).otherwise(prev)
            value_ok = F.when(F.col("__vid") == s.id, oks[s.id]).otherwise(value_ok)

    versions = F.lit(None).cast("int")
    for s in value_schemas:
        versions = F.when(F.col("__vid") == s.id, F.lit(s.version)).otherwise(versions)

    kstatus = frame_status(key, F.col("__kid"), [s.id for s in key_schemas], key_ok)
    vstatus = frame_status(value, F.col("__vid"), [s.id for s in value_schemas], value_ok)
    value_good = vstatus == "ok"
    row = F.struct(
        *[F.col(c) for c in df.columns],
        kstatus.alias("key_status"), vstatus.alias("value_status"),
        F.when(kstatus == "ok", key_text).alias("key_text"),
        F.when(value_good, F.col("__vid").cast("int")).alias("schema_id"),
        F.when(value_good, versions).alias("version"),
        *[F.when(value_good, c).alias(n) for n, c in per_field.items()])
    # The decoded row leaves through a one-row generator: filters on its
    # columns stay above it instead of being pushed into (and inlining) the
    # chain of decoding projections, so each record is decoded once.
    result = out.select(F.inline(F.array(row)))
    return Decoded(result, fields, writers_with)


def good_records(decoded: Decoded) -> DataFrame:
    """Records whose key and value frames are both null or valid."""
    return decoded.df.where(F.col("key_status").isin(*GOOD) & F.col("value_status").isin(*GOOD))


def bad_records(decoded: Decoded) -> DataFrame:
    """Records to quarantine, with their defects as the reason."""
    return decoded.df.where(~(F.col("key_status").isin(*GOOD) & F.col("value_status").isin(*GOOD)))


def fail_on_bad_frames(decoded: Decoded) -> DataFrame:
    """Strict mode: the job fails on the first record with a bad frame."""
    bad = ~(F.col("key_status").isin(*GOOD) & F.col("value_status").isin(*GOOD))
    msg = F.concat(F.lit("bad frame at partition "), F.col("partition").cast("string"),
                   F.lit(" offset "), F.col("offset").cast("string"), F.lit(": key "),
                   F.col("key_status"), F.lit(", value "), F.col("value_status"))
    # A filter every row must pass (a dropped column would be pruned away).
    return decoded.df.where(F.when(bad, F.raise_error(msg)).isNull())


def resolve_to_reader(decoded: Decoded, reader_schema) -> list[Column]:
    """Columns of the reader schema: a field the writer has is read (and cast
    to the reader's type); one it lacks takes the reader's default.  A reader
    field without a default that some writer lacks cannot be resolved."""
    cols = []
    writers = set().union(*decoded.writers_with.values()) if decoded.writers_with else set()
    for f in A.record_fields(reader_schema):
        name, typ = f["name"], A.spark_type(f["type"])
        has = decoded.writers_with.get(name, [])
        if "default" not in f and writers - set(has):
            raise ValueError(f"reader field {name!r} has no default and writers "
                             f"{sorted(writers - set(has))} lack it")
        from_writer = F.col(name).cast(typ) if name in decoded.fields else F.lit(None).cast(typ)
        default = A.default_literal(f) if "default" in f else F.lit(None).cast(typ)
        cols.append(F.when(F.col("schema_id").isin(*has) if has else F.lit(False), from_writer)
                    .otherwise(default).alias(name))
    return cols
