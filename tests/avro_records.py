"""Framed Avro records one at a time: the plain counterpart of the library's columnar coder."""

from __future__ import annotations

import struct
from collections.abc import Sequence

MAGIC = b"\x00"
_INT_MIN, _INT_MAX = -(1 << 31), (1 << 31) - 1


class AvroDecodeError(ValueError):
    """Raised when bytes are not a framed record of the expected shape."""


def encode_int(n: int) -> bytes:
    if not _INT_MIN <= n <= _INT_MAX:
        raise ValueError(f"int out of range: {n}")
    z = ((n << 1) ^ (n >> 31)) & 0xFFFFFFFF
    out = bytearray()
    while z >= 0x80:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


def encode_float(x: float) -> bytes:
    return struct.pack("<f", x)


def encode_record(values: Sequence, fields: Sequence[tuple[str, str]], schema_id: int) -> bytes:
    body = bytearray(MAGIC + struct.pack(">I", schema_id))
    for value, (_, kind) in zip(values, fields):
        body += encode_int(int(value)) if kind == "int" else encode_float(float(value))
    return bytes(body)


def _read_int(buf: bytes, pos: int) -> tuple[int, int]:
    shift, z = 0, 0
    while True:
        if pos >= len(buf):
            raise AvroDecodeError("truncated int")
        b = buf[pos]
        pos += 1
        z |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 28:
            raise AvroDecodeError("int longer than 5 bytes")
    if z > 0xFFFFFFFF:
        raise AvroDecodeError("int out of range")
    return (z >> 1) ^ -(z & 1), pos


def decode_record(buf: bytes | None, fields: Sequence[tuple[str, str]], schema_id: int) -> tuple:
    """Values of a framed record; raises :class:`AvroDecodeError` unless every byte is used."""
    if buf is None:
        raise AvroDecodeError("no bytes")
    buf = bytes(buf)
    if len(buf) < 5 or buf[:1] != MAGIC:
        raise AvroDecodeError("missing frame")
    if struct.unpack(">I", buf[1:5])[0] != schema_id:
        raise AvroDecodeError("unexpected schema id")
    pos, values = 5, []
    for _, kind in fields:
        if kind == "int":
            value, pos = _read_int(buf, pos)
        else:
            if pos + 4 > len(buf):
                raise AvroDecodeError("truncated float")
            value = struct.unpack("<f", buf[pos:pos + 4])[0]
            pos += 4
        values.append(value)
    if pos != len(buf):
        raise AvroDecodeError("trailing bytes")
    return tuple(values)
