"""Photos in folders: full-size JPEG and PNG files, read and decoded by Spark.

Spark's image source decodes a JPEG that breaks off as far as it goes. The step
that embeds a photo therefore looks at the first and last bytes of its file
too. Spark's file sources skip empty files, so these appear neither among the
photos nor among the rejected files.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelens.operators import embedding as EMB
from scenelens.session import ship_package
from scenelens.sources.files import ends_of

# First bytes of a JPEG and a PNG file, and the marker that ends each.
JPEG, JPEG_END = b"\xff\xd8\xff", b"\xff\xd9"
PNG, PNG_END = b"\x89PNG\r\n\x1a\n", b"IEND"
# Some cameras pad files; the end marker is looked for in this many last bytes.
TAIL_BYTES = 1024


def file_problem(path: str) -> str | None:
    """'not_image' or 'corrupt' (breaks off), or null for a whole JPEG or PNG file."""
    start, tail = ends_of(path, TAIL_BYTES)
    for mark, end in ((JPEG, JPEG_END), (PNG, PNG_END)):
        if start.startswith(mark):
            return None if end in tail else "corrupt"
    return "not_image"


def _plain_path(origin: Column) -> Column:
    """The image source's path as the binary-file source writes it."""
    decoded = F.url_decode(F.replace(origin, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, "^file:///", "file:/")


def read_photos(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every file of a folder, or of a list of files: path and image. Other files have an image without pixels."""
    images = spark.read.format("image").option("recursiveFileLookup", True).load(paths)
    return images.select(_plain_path(F.col("image.origin")).alias("path"), "image")


def embedded_photos(photos: DataFrame, model=None) -> DataFrame:
    """Embed photos: reason, width, height and embedding in place of the image.

    `reason` is null for a photo that decodes in full. All other columns stay.
    """
    ship_package(photos.sparkSession)

    @F.pandas_udf("string")
    def problem(paths: pd.Series) -> pd.Series:
        return paths.map(file_problem)

    undecoded = F.when(F.col("image.height") < 1, "corrupt")
    checked = photos.withColumn("reason", F.coalesce(problem("path"), undecoded))
    whole = F.when(F.col("reason").isNull(), F.col("image"))
    return checked.select(
        *[c for c in photos.columns if c != "image"],
        "reason",
        whole["width"].alias("width"),
        whole["height"].alias("height"),
        EMB.embed(whole, model).alias("embedding"),
    )


def literal_path(path: str) -> str:
    """A path in which no character acts as a wildcard when Spark loads it."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)
