"""A small PNG decoder (zlib + NumPy) for use inside Spark tasks.

It handles 8-bit, non-interlaced PNGs of every colour type: grey, grey with
alpha, RGB, palette and RGBA. Pixels come back as stored (RGB order, alpha
kept). Anything else raises :class:`ImageError`.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Leading bytes of image formats we recognise (PNG, JPEG, GIF, BMP, TIFF,
# WebP); content starting with none of them is not an image at all.
IMAGE_SIGNATURES = (
    PNG_SIGNATURE,
    b"\xff\xd8\xff",
    b"GIF87a",
    b"GIF89a",
    b"BM",
    b"II*\x00",
    b"MM\x00*",
)

# Stored channels per PNG colour type.
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


class ImageError(ValueError):
    """Content that starts like an image but cannot be decoded."""


def has_image_signature(content: bytes) -> bool:
    if content[:4] == b"RIFF" and content[8:12] == b"WEBP":
        return True
    return any(content.startswith(sig) for sig in IMAGE_SIGNATURES)


def _chunks(content: bytes):
    pos = len(PNG_SIGNATURE)
    while True:
        if pos + 8 > len(content):
            raise ImageError("truncated chunk header")
        length, kind = struct.unpack(">I4s", content[pos : pos + 8])
        end = pos + 8 + length
        if end + 4 > len(content):
            raise ImageError("truncated chunk")
        data = content[pos + 8 : end]
        (crc,) = struct.unpack(">I", content[end : end + 4])
        if zlib.crc32(kind + data) & 0xFFFFFFFF != crc:
            raise ImageError("chunk checksum mismatch")
        yield kind, data
        if kind == b"IEND":
            return
        pos = end + 4


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    """Undo the row filters of a whole image, one diagonal of pixels at a time.

    A pixel depends on its left, upper and upper-left neighbours only, so the
    pixels with equal x + y are independent of each other and decode together.
    """
    rows = raw.reshape(height, stride + 1)
    kinds = rows[:, 0]
    if kinds.max(initial=0) > 4:
        raise ImageError(f"unknown filter type {int(kinds.max())}")
    width = stride // bpp
    coded = rows[:, 1:].reshape(height, width, bpp)
    if not kinds.any():
        return coded.reshape(height, stride)
    # One row and one column of zeros stand for the neighbours outside the image.
    out = np.zeros((height + 1, width + 1, bpp), dtype=np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, corner = out[y + 1, x], out[y, x + 1], out[y, x]
        to_left, to_up, to_corner = np.abs(up - corner), np.abs(left - corner), np.abs(left + up - 2 * corner)
        nearest = np.where(
            (to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner)
        )
        kind = kinds[y][:, None]
        predicted = np.choose(kind, [0, left, up, (left + up) >> 1, nearest])
        out[y + 1, x + 1] = (coded[y, x] + predicted) & 0xFF
    return out[1:, 1:].astype(np.uint8).reshape(height, stride)


def decode_png(content: bytes) -> np.ndarray:
    """Pixels as stored: uint8 array of shape (height, width, channels)."""
    if not content.startswith(PNG_SIGNATURE):
        raise ImageError("not a PNG")
    header = None
    palette = None
    transparency = None
    idat = []
    ended = False
    for kind, data in _chunks(content):
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", data)
        elif kind == b"PLTE":
            palette = np.frombuffer(data, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"tRNS":
            transparency = np.frombuffer(data, dtype=np.uint8)
        elif kind == b"IDAT":
            idat.append(data)
        elif kind == b"IEND":
            ended = True
    if header is None or not ended:
        raise ImageError("missing IHDR or IEND")
    width, height, depth, colour, _, _, interlace = header
    if width < 1 or height < 1:
        raise ImageError("empty image")
    if depth != 8 or interlace != 0 or colour not in _CHANNELS:
        raise ImageError("unsupported PNG layout")
    channels = _CHANNELS[colour]
    stride = width * channels
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat))
    except zlib.error as exc:
        raise ImageError(str(exc)) from exc
    if not inflater.eof or len(raw) != height * (stride + 1):
        raise ImageError("incomplete pixel data")
    pixels = _unfilter(np.frombuffer(raw, dtype=np.uint8), height, stride, channels)
    pixels = pixels.reshape(height, width, channels)
    if colour == 3:
        if palette is None:
            raise ImageError("palette image without palette")
        index = pixels[:, :, 0]
        if index.max(initial=0) >= len(palette):
            raise ImageError("palette index out of range")
        rgb = palette[index]
        if transparency is not None:
            alpha = np.full(len(palette), 255, dtype=np.uint8)
            alpha[: len(transparency)] = transparency[: len(palette)]
            pixels = np.concatenate([rgb, alpha[index][:, :, None]], axis=2)
        else:
            pixels = rgb
    return pixels


def classify(content: bytes | None) -> tuple[str | None, np.ndarray | None]:
    """(reason, pixels): reason is None for a decodable image, else
    'empty', 'not_image' or 'corrupt'."""
    if not content:
        return "empty", None
    if not has_image_signature(content):
        return "not_image", None
    try:
        return None, decode_png(content)
    except ImageError:
        return "corrupt", None
    except Exception:
        return "corrupt", None
