"""Registry-framed Avro records of flat primitive fields, coded a whole Arrow column at a time.

A framed message is a zero byte, a 4-byte big-endian schema id and the Avro
binary body.  Only the two primitive kinds that ride records use are handled:
``int`` (zig-zag variable-length) and ``float`` (4-byte little-endian IEEE
single).  Each step works on the same byte of all records at once, so the number
of steps depends on the fields and not on the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# Ride key and value records: field names and Avro primitive types, in order.
RIDE_KEY_FIELDS = (("vendorId", "int"),)
RIDE_VALUE_FIELDS = (
    ("vendorId", "int"),
    ("passenger_count", "int"),
    ("trip_distance", "float"),
    ("payment_type", "int"),
    ("total_amount", "float"),
)
RIDE_KEY_SCHEMA_ID = 101
RIDE_VALUE_SCHEMA_ID = 102

FRAME_BYTES, INT_BYTES, FLOAT_BYTES = 5, 5, 4


def _frame(schema_id: int) -> np.ndarray:
    return np.frombuffer(b"\0" + schema_id.to_bytes(4, "big"), np.uint8)


def encode_columns(columns: Sequence[pa.Array], fields: Sequence[tuple[str, str]], schema_id: int) -> pa.Array:
    """One framed record per row; the columns hold no nulls."""
    rows, parts, sizes = len(columns[0]), [], []
    for column, (_, kind) in zip(columns, fields, strict=True):
        if kind == "float":
            parts.append(column.cast(pa.float32(), safe=False).to_numpy(zero_copy_only=False).astype("<f4").view(np.uint32))
            sizes.append(np.full(rows, FLOAT_BYTES))
        else:
            whole = column.cast(pa.int32()).to_numpy(zero_copy_only=False).astype(np.int64)
            parts.append(((whole << 1) ^ (whole >> 31)) & 0xFFFFFFFF)
            sizes.append(1 + sum((parts[-1] >= 1 << 7 * more).astype(np.int64) for more in range(1, INT_BYTES)))
    offsets = np.zeros(rows + 1, np.int64)
    np.cumsum(FRAME_BYTES + np.sum(sizes, axis=0), out=offsets[1:])
    data, at = np.zeros(offsets[-1], np.uint8), offsets[:-1] + FRAME_BYTES
    for place, byte in enumerate(_frame(schema_id)):
        data[offsets[:-1] + place] = byte
    for values, size, (_, kind) in zip(parts, sizes, fields, strict=True):
        bits = 8 if kind == "float" else 7
        for place in range(int(size.max(initial=0))):
            some = np.flatnonzero(size > place)
            byte = (values[some] >> bits * place) & ((1 << bits) - 1)
            data[at[some] + place] = byte if kind == "float" else byte | np.where(size[some] > place + 1, 0x80, 0)
        at = at + size
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


REASONS = [None, "no bytes", "missing frame", "unexpected schema id", "truncated int", "int longer than 5 bytes",
           "int out of range", "truncated float", "trailing bytes"]


def decode_columns(column: pa.Array, fields: Sequence[tuple[str, str]], schema_id: int) -> tuple[list[pa.Array], pa.Array]:
    """The fields of a column of framed records, and why a record can't be read (null if it can).

    A record must use every byte.  Fields of records that can't be read are null.
    """
    rows, column = len(column), column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + rows + 1] if rows else np.zeros(1, np.int64)
    held = column.buffers()[2]
    data = np.append(np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8), np.uint8(0))
    at, end = offsets[:-1] + FRAME_BYTES, offsets[1:]
    wrong = np.zeros(rows, np.int8)

    def fail(where: np.ndarray, reason: str) -> None:
        wrong[where & (wrong == 0)] = REASONS.index(reason)

    def byte(places: np.ndarray) -> np.ndarray:
        return data[np.minimum(places, len(data) - 1)].astype(np.int64)

    frame = _frame(schema_id)
    fail(column.is_null().to_numpy(zero_copy_only=False), "no bytes")
    fail((at > end) | (byte(offsets[:-1]) != frame[0]), "missing frame")
    fail(np.logical_or.reduce([byte(offsets[:-1] + place) != frame[place] for place in range(1, FRAME_BYTES)]), "unexpected schema id")
    columns = []
    for _, kind in fields:
        value = np.zeros(rows, np.int64)
        if kind == "float":
            fail(at + FLOAT_BYTES > end, "truncated float")
            for place in range(FLOAT_BYTES):
                value |= byte(at + place) << 8 * place
            at = at + FLOAT_BYTES
            columns.append(value.astype("<u4").view("<f4"))
            continue
        more = np.ones(rows, bool)
        for place in range(INT_BYTES):
            fail(more & (at >= end), "truncated int")
            more &= wrong == 0
            part = np.where(more, byte(at), 0)
            value |= (part & 0x7F) << 7 * place
            at = at + more
            more &= part >= 0x80
        fail(more, "int longer than 5 bytes")
        fail(value > 0xFFFFFFFF, "int out of range")
        columns.append(((value >> 1) ^ -(value & 1)).astype(np.int32))
    fail(at != end, "trailing bytes")
    return [pa.array(c, mask=wrong > 0) for c in columns], pa.array(REASONS, pa.string()).take(pa.array(wrong))
