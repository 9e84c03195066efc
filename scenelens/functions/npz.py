"""Reading `.npz` feature archives without ever unpickling.

An archive is a zip of `.npy` members, one matrix per class. These helpers
run inside Spark tasks (see :mod:`scenelens.sources.archives`); each call
handles the bytes of one archive file.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Status values of an archive member.
OK = "ok"
EMPTY = "empty"
PICKLED = "pickled"
NOT_2D = "not_2d"
UNREADABLE = "unreadable"

# What damaged bytes raise: in the zip's directory, a member's compressed data, or its array header.
DAMAGED = (
    zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, ValueError, SyntaxError, struct.error,
    TypeError, KeyError, NotImplementedError, RuntimeError, OverflowError,
)


@dataclass
class Member:
    """One `.npy` member: its header facts and, when importable, its matrix."""

    name: str
    dtype: str | None
    shape: tuple | None
    status: str
    matrix: np.ndarray | None = None

    @property
    def n_rows(self) -> int | None:
        return int(self.shape[0]) if self.shape else None

    @property
    def n_cols(self) -> int | None:
        return int(self.shape[1]) if self.shape is not None and len(self.shape) == 2 else None


def _dtype_name(dtype: np.dtype) -> str:
    return "object" if dtype.hasobject else dtype.name


def read_header(f: BinaryIO) -> tuple[tuple, bool, np.dtype]:
    """Shape, whether columns come first, and element type of an array; `f` then stands at its data."""
    version = np.lib.format.read_magic(f)
    if version == (1, 0):
        return np.lib.format.read_array_header_1_0(f)
    return np.lib.format.read_array_header_2_0(f)


def header_status(shape: tuple, dtype: np.dtype) -> str:
    """Whether an array of this form can be imported."""
    if dtype.hasobject:
        # Object arrays are pickles; their payload is never touched.
        return PICKLED
    if 0 in shape:
        return EMPTY
    return OK if len(shape) == 2 and dtype.kind == "f" and dtype.itemsize in (4, 8) else NOT_2D


def _read_member(name: str, raw: bytes, load: bool) -> Member:
    f = io.BytesIO(raw)
    shape, _, dtype = read_header(f)
    label, dname = name.removesuffix(".npy"), _dtype_name(dtype)
    status = header_status(shape, dtype)
    if status != OK:
        return Member(label, dname, shape, status)
    # Reading the payload also proves the member is complete.
    f.seek(0)
    matrix = np.lib.format.read_array(f, allow_pickle=False)
    return Member(label, dname, shape, OK, matrix if load else None)


def read_member(archive: zipfile.ZipFile, info: zipfile.ZipInfo, load: bool = True) -> Member:
    """One member of an open archive, listed as unreadable if it is damaged."""
    try:
        return _read_member(info.filename, archive.read(info), load)
    except DAMAGED:
        return Member(info.filename.removesuffix(".npy"), None, None, UNREADABLE)


def read_archive(content: bytes | None, load: bool = True) -> list[Member] | None:
    """Parse one archive; None when it cannot be opened.

    A damaged member is listed as unreadable and leaves the others usable.
    """
    if not content:
        return None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            return [read_member(zf, info, load) for info in zf.infolist() if not info.is_dir()]
    except DAMAGED:
        return None


def row_checks(matrix: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row of a float matrix: (all values finite, all values zero)."""
    finite = np.isfinite(matrix).all(axis=1)
    zero = (matrix == 0).all(axis=1)
    return finite, zero
