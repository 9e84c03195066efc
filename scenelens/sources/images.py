"""Image files as DataFrames: folder labels, decoding and quarantine.

Decoding runs on the executors in Arrow batches; each decoded image becomes
a row in Spark's image layout (height, width, nChannels, mode, BGR bytes),
the same layout video frames arrive in, so later steps serve both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenelens.functions import pixels as P
from scenelens.functions import png
from scenelens.session import ship_package
from scenelens.sources.tables import IMAGE_STRUCT

# Images whose pixels a task holds before it hands them on.
DECODED_ROWS = 16

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("image", IMAGE_STRUCT),
        T.StructField("pixel_sum", T.LongType()),
    ]
)

_IMAGE_ARROW = pa.struct(
    [
        ("origin", pa.string()),
        ("height", pa.int32()),
        ("width", pa.int32()),
        ("nChannels", pa.int32()),
        ("mode", pa.int32()),
        ("data", pa.binary()),
    ]
)
_DECODED_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("length", pa.int64()),
        ("reason", pa.string()),
        ("image", _IMAGE_ARROW),
        ("pixel_sum", pa.int64()),
    ]
)


def folder_of(path: str | Column = "path") -> Column:
    """The last directory of a path: the text between its last two slashes."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(col, r"/([^/]*)/[^/]*$", 1)


def labelled_files(files: DataFrame, class_folders: DataFrame) -> DataFrame:
    """Files whose own folder is a mapped class folder, with its label.

    Files in subfolders of a class folder have the subfolder as their folder
    and are left out. Spark broadcasts the folder map by its size, so files
    are not shuffled.
    """
    folders = class_folders.select(F.col("folder").alias("_folder"), "label")
    return files.withColumn("folder", folder_of("path")).join(folders, F.col("folder") == F.col("_folder")).drop("_folder")


def _decode(batches, keep, with_pixels):
    # Pixels take far more memory than files, so few images are held at a time.
    for batch in (whole.slice(start, DECODED_ROWS) for whole in batches for start in range(0, len(whole), DECODED_ROWS)):
        paths = batch.column("path").to_pylist()
        lengths = batch.column("length").to_pylist()
        contents = batch.column("content")
        images, reasons, sums = [], [], []
        for i, path in enumerate(paths):
            reason, pixels = png.classify(contents[i].as_py())
            reasons.append(reason)
            if pixels is None:
                images.append(None)
                sums.append(None)
                continue
            h, w, c, mode, data = P.to_image_row(pixels)
            if not with_pixels:
                data = None
            images.append(
                {"origin": path, "height": h, "width": w, "nChannels": c, "mode": mode, "data": data}
            )
            sums.append(int(pixels.sum(dtype=np.int64)))
        arrays = [
            pa.array(paths, pa.string()),
            pa.array(lengths, pa.int64()),
            pa.array(reasons, pa.string()),
            pa.array(images, _IMAGE_ARROW),
            pa.array(sums, pa.int64()),
        ] + [batch.column(name) for name in keep]
        names = _DECODED_ARROW.names + list(keep)
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def decode_files(files: DataFrame, keep: tuple[str, ...] = (), with_pixels: bool = True) -> DataFrame:
    """Decode every file: (path, length, reason, image, pixel_sum, *keep).

    reason is null for a decodable image (then `image` is set), else
    'empty', 'not_image' or 'corrupt'. Extensions are ignored; only content
    counts. Columns named in `keep` pass through unchanged. `with_pixels` set
    to false leaves the pixel data out, for jobs that need only sizes or reasons.
    """
    keep = tuple(keep)
    ship_package(files.sparkSession)
    schema = T.StructType(DECODED_SCHEMA.fields + [files.schema[name] for name in keep])
    return files.select("path", "length", "content", *keep).mapInArrow(
        lambda batches: _decode(batches, keep, with_pixels), schema
    )


def decodable(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def quarantined(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select("path", "length", "reason")


def incoming_batch(path: str | Column = "path") -> Column:
    """The folder right below an 'Incoming' directory, or null."""
    col = F.col(path) if isinstance(path, str) else path
    return F.when(col.contains("/Incoming/"), F.regexp_extract(col, r"/Incoming/([^/]*)/", 1))


def scan_image_folder(spark, root: str, pattern: str | None = None) -> DataFrame:
    """List and read every file below `root` as rows of the image-file table.

    Spark's binary-file source reads the files on the executors; the result
    has the columns (path, modified_at, length, content) the decoding and
    labelling steps take, so a folder tree and a stored file table are
    interchangeable inputs.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(root).select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "length",
        "content",
    )


def read_image_rows(spark, root: str) -> DataFrame:
    """Decode a folder tree with Spark's own image source (BGR rows).

    Files that cannot be decoded are dropped. The `image` column has the
    layout the embedding step takes.
    """
    return (
        spark.read.format("image")
        .option("dropInvalid", True)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(F.col("image.origin").alias("path"), "image")
    )
