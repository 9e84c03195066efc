"""Small inputs built by the tests themselves: PNG files, `.npz` archives
and image rows. All of them are made up for the tests."""

from __future__ import annotations

import io
import struct
import zlib

import numpy as np


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def encode_png(pixels: np.ndarray, filters=(0, 1, 2, 3, 4), palette=None) -> bytes:
    """Encode (h, w, c) uint8 as PNG, cycling the row filters given."""
    h, w = pixels.shape[:2]
    c = 1 if pixels.ndim == 2 else pixels.shape[2]
    colour = {1: 0, 2: 4, 3: 2, 4: 6}[c] if palette is None else 3
    rows = pixels.reshape(h, w * c).astype(np.int64)
    raw = bytearray()
    prev = np.zeros(w * c, dtype=np.int64)
    for y in range(h):
        f = filters[y % len(filters)]
        line = rows[y]
        out = np.zeros_like(line)
        for x in range(w * c):
            a = line[x - c] if x >= c else 0
            b = prev[x]
            cc = prev[x - c] if x >= c else 0
            pred = [0, a, b, (a + b) >> 1, _paeth(a, b, cc)][f]
            out[x] = (line[x] - pred) & 0xFF
        raw.append(f)
        raw.extend(out.astype(np.uint8).tobytes())
        prev = line
    ihdr = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    body = _chunk(b"IHDR", ihdr)
    if palette is not None:
        body += _chunk(b"PLTE", np.asarray(palette, dtype=np.uint8).tobytes())
    body += _chunk(b"IDAT", zlib.compress(bytes(raw))) + _chunk(b"IEND", b"")
    return b"\x89PNG\r\n\x1a\n" + body


def npz_bytes(members: dict) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **members)
    return buf.getvalue()


def odd_archive(rng: np.random.Generator, width: int = 512) -> dict:
    """An archive with every kind of member the import must handle."""
    door = rng.random((5, width)).astype(np.float32)
    door[1] = np.nan  # non-finite row
    door[2] = 0.0  # zero vector (valid)
    return {
        "door": door,
        "face": rng.random((3, width)).astype(np.float32),
        "stairs": rng.random((2, 256)).astype(np.float32),  # wrong width
        "pedestrian": np.array([], dtype=np.float64),  # empty class
        "Door ": rng.random((2, width)).astype(np.float64),  # label kept as stored
        "junk": np.array([{"a": 1}, None], dtype=object),  # pickled, never loaded
        "flat": rng.random(width).astype(np.float32),  # one-dimensional
    }


def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _field(number: int, value) -> bytes:
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    data = value.encode() if isinstance(value, str) else value
    return _varint((number << 3) | 2) + _varint(len(data)) + data


def _tensor_value(name: str, dims: list) -> bytes:
    shape = b"".join(
        _field(1, _field(2, d) if isinstance(d, str) else _field(1, d)) for d in dims
    )
    tensor_type = _field(1, 1) + _field(2, shape)  # elem_type FLOAT, shape
    return _field(1, name) + _field(2, _field(1, tensor_type))


def global_average_pool_onnx() -> bytes:
    """A one-node ONNX model: (n, 3, h, w) -> (n, 3, 1, 1) channel means."""
    node = _field(1, "x") + _field(2, "y") + _field(3, "pool") + _field(4, "GlobalAveragePool")
    graph = (
        _field(1, node)
        + _field(2, "means")
        + _field(11, _tensor_value("x", ["n", 3, "h", "w"]))
        + _field(12, _tensor_value("y", ["n", 3, 1, 1]))
    )
    opset = _field(1, "") + _field(2, 13)
    return _field(1, 7) + _field(8, opset) + _field(7, graph)
