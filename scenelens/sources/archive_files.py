"""Folders of `.npz` feature archives, however large.

Archives are not loaded whole. One pass reads their directories and the headers
of their members, and divides large matrices into parts; a second one reads the
parts by their place in the file, so that many tasks share a large archive.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelens.functions import npz
from scenelens.session import ship_package
from scenelens.sources.archives import EMBEDDING_WIDTH, ROW_SCHEMA, checked_rows, matrix_rows, member_problem
from scenelens.sources.files import open_file

# Bytes of a matrix that are read at a time, and that one task reads in all, about.
PART_BYTES = 32 << 20
TASK_BYTES = 128 << 20

_PART_ARROW = pa.schema(
    [("path", pa.string()), ("member", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("status", pa.string())]
)


def _member_parts(archive: zipfile.ZipFile, info: zipfile.ZipInfo, part_bytes: int) -> Iterator[tuple]:
    """(first row, last row, status) of the parts that a member is read in."""
    if info.file_size <= part_bytes:
        yield 0, None, None  # read whole, so it is checked then
        return
    with archive.open(info) as member:
        shape, by_column, dtype = npz.read_header(member)
        status = npz.header_status(shape, dtype)
        if status == npz.OK and info.compress_type != zipfile.ZIP_STORED:
            while member.read(1 << 20):  # damage shows only at the end
                pass
    if status != npz.OK:
        yield None, None, status
    elif by_column or info.compress_type != zipfile.ZIP_STORED:
        yield 0, shape[0], None
    else:
        rows = max(1, part_bytes // (shape[1] * dtype.itemsize))
        for first in range(0, shape[0], rows):
            yield first, min(shape[0], first + rows), None


def _plan(part_bytes: int):
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                found = []
                try:
                    with open_file(path) as file, zipfile.ZipFile(file) as archive:
                        for info in archive.infolist():
                            if info.is_dir():
                                continue
                            try:
                                found += [(path, info.filename, *part) for part in _member_parts(archive, info, part_bytes)]
                            except npz.DAMAGED:
                                found.append((path, info.filename, None, None, npz.UNREADABLE))
                except npz.DAMAGED:
                    found = [(path, None, None, None, npz.UNREADABLE)]
                columns = zip(*found, strict=True) if found else [()] * len(_PART_ARROW)
                yield pa.RecordBatch.from_pydict(dict(zip(_PART_ARROW.names, columns, strict=True)), schema=_PART_ARROW)

    return parts


def _matrices(archive: zipfile.ZipFile, name: str, first: int, last: int, part_bytes: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows `first` to `last` of a large member, about `part_bytes` at a time."""
    with archive.open(name) as member:
        shape, by_column, dtype = npz.read_header(member)
        if by_column:  # a row is spread over the whole member
            yield first, np.frombuffer(member.read(), dtype).reshape(shape, order="F")[first:last]
            return
        row_bytes = shape[1] * dtype.itemsize
        member.seek(first * row_bytes, 1)
        rows = max(1, part_bytes // row_bytes)
        for at in range(first, last, rows):
            size = min(rows, last - at)
            yield at, np.frombuffer(member.read(size * row_bytes), dtype).reshape(size, shape[1])


def _read(part_bytes: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                path, name = part["path"], part["member"]
                label = name and name.removesuffix(".npy")
                if part["status"]:
                    yield member_problem(path, label, part["status"])
                    continue
                with open_file(path) as file, zipfile.ZipFile(file) as archive:
                    if part["last"] is None:
                        member = npz.read_member(archive, archive.getinfo(name))
                        if member.status == npz.OK:
                            yield from matrix_rows(path, label, member.matrix)
                        else:
                            yield member_problem(path, label, member.status)
                        continue
                    for first, matrix in _matrices(archive, name, part["first"], part["last"], part_bytes):
                        yield from matrix_rows(path, label, matrix, first)

    return rows


def folder_scan(spark: SparkSession, folder: str, width: int = EMBEDDING_WIDTH, part_bytes: int = PART_BYTES) -> DataFrame:
    """Both outcomes of importing every file below a folder (see :func:`checked_rows`).

    Every file counts as an archive, whatever its name, size or depth, except
    what Spark leaves out: empty files and names that start with a dot or an
    underscore. Matrices of over `part_bytes` are read in parts; those stored
    without compression are read without their checksum. A compressed matrix
    is read by one task, and only one stored by columns is ever held whole.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path", "length")
    tasks = (files.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + spark.sparkContext.defaultParallelism
    parts = files.select("path").mapInArrow(_plan(part_bytes), "path string, member string, first long, last long, status string")
    return checked_rows(parts.repartition(tasks, "path", "member", "first").mapInArrow(_read(part_bytes), ROW_SCHEMA), width)
