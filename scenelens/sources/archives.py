"""Feature archives as DataFrames.

An archive row holds the bytes of one `.npz` file. Unpacking runs on the
executors with Arrow batches (`mapInArrow`): each task opens only the
archives of its own partition, so the work spreads over the cluster and
nothing passes through the Spark driver. Pickled members are recognised from
their header and never loaded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenelens.functions import npz
from scenelens.session import ship_package

EMBEDDING_WIDTH = 512
_CHUNK_ROWS = 4096

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_cols", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

# Rows of matrices; a member or archive that can't be imported has one row with its status.
ROW_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.DoubleType())),
        T.StructField("n_values", T.IntegerType()),
        T.StructField("finite", T.BooleanType()),
        T.StructField("zero", T.BooleanType()),
        T.StructField("status", T.StringType()),
    ]
)

_ROW_ARROW = pa.schema(
    [
        ("archive", pa.string()),
        ("label", pa.string()),
        ("position", pa.int64()),
        ("embedding", pa.list_(pa.float64())),
        ("n_values", pa.int32()),
        ("finite", pa.bool_()),
        ("zero", pa.bool_()),
        ("status", pa.string()),
    ]
)

_MEMBER_ARROW = pa.schema(
    [
        ("archive", pa.string()),
        ("member", pa.string()),
        ("dtype", pa.string()),
        ("n_rows", pa.int64()),
        ("n_cols", pa.int32()),
        ("status", pa.string()),
    ]
)


def _list_members(batches):
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        out = {name: [] for name in _MEMBER_ARROW.names}
        for i, path in enumerate(paths):
            members = npz.read_archive(contents[i].as_py(), load=False)
            if members is None:
                rows = [(path, None, None, None, None, npz.UNREADABLE)]
            else:
                rows = [
                    (path, m.name, m.dtype, m.n_rows, m.n_cols, m.status) for m in members
                ]
            for row in rows:
                for name, value in zip(_MEMBER_ARROW.names, row):
                    out[name].append(value)
        yield pa.RecordBatch.from_pydict(out, schema=_MEMBER_ARROW)


def member_problem(path: str, label: str | None, status: str) -> pa.RecordBatch:
    """The one row of an archive or member that can't be imported."""
    row = {name: [None] for name in _ROW_ARROW.names} | {"archive": [path], "label": [label], "status": [status]}
    return pa.RecordBatch.from_pydict(row, schema=_ROW_ARROW)


def matrix_rows(path: str, label: str, matrix: np.ndarray, first: int = 0) -> Iterator[pa.RecordBatch]:
    """The rows of a matrix, which start at row `first` of their member, in batches of bounded size."""
    for start in range(0, len(matrix), _CHUNK_ROWS):
        part = np.ascontiguousarray(matrix[start : start + _CHUNK_ROWS], dtype=np.float64)
        rows, width = part.shape
        finite, zero = npz.row_checks(part, width)
        offsets = pa.array(np.arange(0, (rows + 1) * width, width, dtype=np.int32))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([path] * rows, pa.string()),
                pa.array([label] * rows, pa.string()),
                pa.array(np.arange(first + start, first + start + rows, dtype=np.int64)),
                pa.ListArray.from_arrays(offsets, pa.array(part.reshape(-1))),
                pa.array(np.full(rows, width, dtype=np.int32)),
                pa.array(finite),
                pa.array(zero),
                pa.nulls(rows, pa.string()),
            ],
            schema=_ROW_ARROW,
        )


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            members = npz.read_archive(content.as_py(), load=True)
            if members is None:
                yield member_problem(path, None, npz.UNREADABLE)
            for m in members or []:
                if m.status == npz.OK:
                    yield from matrix_rows(path, m.name, m.matrix)
                else:
                    yield member_problem(path, m.name, m.status)


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per archive member with dtype, shape and import status.

    An archive that cannot be opened gives one row with status 'unreadable'.
    """
    ship_package(archives.sparkSession)
    return archives.select("path", "content").mapInArrow(_list_members, MEMBER_SCHEMA)


def _unpacked(archives: DataFrame) -> DataFrame:
    ship_package(archives.sparkSession)
    return archives.select("path", "content").mapInArrow(_unpack, ROW_SCHEMA)


def archive_rows(archives: DataFrame) -> DataFrame:
    """Every row of every importable (two-dimensional float) member.

    Columns: archive, label, position, embedding (doubles), n_values,
    finite (no NaN or infinity), zero (all values 0). Nothing is validated
    or dropped yet; see :func:`valid_vectors` and :func:`archive_quarantine`.
    """
    return _unpacked(archives).where("status is null").drop("status")


def is_valid(width: int = EMBEDDING_WIDTH):
    """Column predicate: exactly `width` values, all finite."""
    return (F.col("n_values") == width) & F.col("finite")


def invalid_reason(width: int = EMBEDDING_WIDTH):
    """Why a row fails validation, or null when it passes."""
    return (
        F.when(F.col("n_values") != width, F.lit("wrong_width"))
        .when(~F.col("finite"), F.lit("non_finite"))
        .otherwise(F.lit(None).cast("string"))
    )


def valid_vectors(archives: DataFrame, width: int = EMBEDDING_WIDTH) -> DataFrame:
    """The feature table: (archive, label, position, embedding) of valid rows."""
    return (
        archive_rows(archives)
        .where(is_valid(width))
        .select("archive", "label", "position", "embedding")
    )


def archive_quarantine(archives: DataFrame, width: int = EMBEDDING_WIDTH) -> DataFrame:
    """What an import sets aside: (archive, member, position, reason).

    Unreadable archives and refused members have a null position; invalid
    vectors carry their row position.
    """
    members = (
        archive_members(archives)
        .where(F.col("status") != npz.OK)
        .select(
            "archive",
            "member",
            F.lit(None).cast("bigint").alias("position"),
            F.col("status").alias("reason"),
        )
    )
    vectors = (
        archive_rows(archives)
        .where(~is_valid(width))
        .select(
            "archive",
            F.col("label").alias("member"),
            "position",
            invalid_reason(width).alias("reason"),
        )
    )
    return members.unionByName(vectors)


STATS_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("n_members", T.IntegerType()),
        T.StructField("n_refused", T.IntegerType()),
        T.StructField("n_valid", T.LongType()),
        T.StructField("n_invalid", T.LongType()),
    ]
)


_STATS_ARROW = pa.schema(
    [
        ("archive", pa.string()),
        ("readable", pa.bool_()),
        ("n_members", pa.int32()),
        ("n_refused", pa.int32()),
        ("n_valid", pa.int64()),
        ("n_invalid", pa.int64()),
    ]
)


def _stats_fn(width: int):
    def _stats(batches):
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            out = {f.name: [] for f in STATS_SCHEMA.fields}
            for i, path in enumerate(paths):
                members = npz.read_archive(contents[i].as_py(), load=True)
                valid = invalid = refused = 0
                for m in members or []:
                    refused += m.status == npz.PICKLED
                    if m.status == npz.OK:
                        finite, _ = npz.row_checks(m.matrix, m.matrix.shape[1])
                        good = int(finite.sum()) if m.matrix.shape[1] == width else 0
                        valid += good
                        invalid += m.matrix.shape[0] - good
                row = (path, members is not None, len(members or []), refused, valid, invalid)
                for f, value in zip(STATS_SCHEMA.fields, row):
                    out[f.name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=_STATS_ARROW)

    return _stats


def archive_stats(archives: DataFrame, width: int = EMBEDDING_WIDTH) -> DataFrame:
    """One row per archive from a single pass over its bytes: readable,
    members, refused (pickled) members, valid and invalid vector rows."""
    ship_package(archives.sparkSession)
    return archives.select("path", "content").mapInArrow(_stats_fn(width), STATS_SCHEMA)


def checked_rows(rows: DataFrame, width: int = EMBEDDING_WIDTH) -> DataFrame:
    """Both outcomes of an import: archive, label, position, embedding, reason.

    Valid vectors have a null `reason`; unreadable archives, refused members
    (null position) and invalid vectors (with position, no values) carry
    the reason they are set aside.
    """
    reason = F.coalesce("status", invalid_reason(width))
    return rows.select(
        "archive", "label", "position", F.when(reason.isNull(), F.col("embedding")).alias("embedding"), reason.alias("reason")
    )


def archive_scan(archives: DataFrame, width: int = EMBEDDING_WIDTH) -> DataFrame:
    """One pass over a table of archives giving both outcomes of an import (see :func:`checked_rows`)."""
    return checked_rows(_unpacked(archives), width)
