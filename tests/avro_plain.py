"""A plain-Python Avro binary reader and writer used only to check the
Spark column expressions independently."""

import json
import struct


class Bad(Exception):
    pass


def read_varint(b, i, max_bytes):
    acc, shift = 0, 0
    for k in range(max_bytes):
        if i >= len(b):
            raise Bad("runs out")
        x = b[i]
        i += 1
        acc |= (x & 0x7F) << shift
        shift += 7
        if x < 0x80:
            return acc, i
    raise Bad("varint too long")


def read_long(b, i):
    acc, i = read_varint(b, i, 10)
    acc &= (1 << 64) - 1
    v = (acc >> 1) ^ -(acc & 1)
    return v, i


def read_int(b, i):
    acc, i = read_varint(b, i, 5)
    acc &= (1 << 32) - 1
    return (acc >> 1) ^ -(acc & 1), i


def read_value(t, b, i):
    if isinstance(t, list):
        idx, i = read_long(b, i)
        if not 0 <= idx < len(t):
            raise Bad("bad union index")
        return read_value(t[idx], b, i)
    if isinstance(t, dict):
        if t.get("type") == "record":
            out = {}
            for f in t["fields"]:
                out[f["name"]], i = read_value(f["type"], b, i)
            return out, i
        return read_value(t["type"], b, i)
    if t == "null":
        return None, i
    if t in ("int",):
        return read_int(b, i)
    if t == "long":
        return read_long(b, i)
    if t == "double":
        if i + 8 > len(b):
            raise Bad("runs out")
        return struct.unpack("<d", b[i:i + 8])[0], i + 8
    if t == "string":
        n, i = read_long(b, i)
        if n < 0 or i + n > len(b):
            raise Bad("runs out")
        try:
            return bytes(b[i:i + n]).decode("utf-8"), i + n
        except UnicodeDecodeError:
            raise Bad("utf8")
    raise NotImplementedError(t)


def status(frame, schemas):
    """schemas: {id: parsed schema} of the subject."""
    if frame is None:
        return "null", None, None
    frame = bytes(frame)
    if len(frame) >= 1 and frame[0] != 0:
        return "bad_magic", None, None
    if len(frame) < 5:
        return "short", None, None
    sid = int.from_bytes(frame[1:5], "big")
    if sid not in schemas:
        return "unknown_schema", None, None
    try:
        v, end = read_value(schemas[sid], frame[5:], 0)
    except Bad:
        return "bad_body", None, None
    if end != len(frame) - 5:
        return "bad_body", None, None
    return "ok", sid, v


def zigzag_varint(n):
    z = ((n << 1) ^ (n >> 63)) & ((1 << 64) - 1)
    out = bytearray()
    while True:
        if z < 0x80:
            out.append(z)
            return bytes(out)
        out.append((z & 0x7F) | 0x80)
        z >>= 7


def write_string(s):
    b = s.encode("utf-8")
    return zigzag_varint(len(b)) + b


def frame(sid, body):
    return b"\x00" + sid.to_bytes(4, "big") + body


def load_schemas(rows):
    return {r["id"]: (r["subject"], r["version"], json.loads(r["schema_json"])) for r in rows}
