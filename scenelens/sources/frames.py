"""Video frames: validity, repeated deliveries and pixel summaries.

Frames arrive at least once; rows with equal frame_id are identical copies.
Jobs reduce each frame to a small row on the map side first (an embedding,
channel sums, a few ids) and drop the copies afterwards, so the shuffle
that removes repeats moves small rows rather than pixel bytes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenelens.session import ship_package


def is_decodable(image: str = "image") -> Column:
    """Image present, at least 1x1, one or three channels, and exactly
    height x width x channels bytes of data."""
    h, w, c = F.col(f"{image}.height"), F.col(f"{image}.width"), F.col(f"{image}.nChannels")
    data = F.col(f"{image}.data")
    return F.coalesce(
        F.col(image).isNotNull()
        & (h >= 1)
        & (w >= 1)
        & c.isin(1, 3)
        & (F.length(data).cast("long") == h.cast("long") * w.cast("long") * c.cast("long")),
        F.lit(False),
    )


def invalid_reason(image: str = "image") -> Column:
    """Why a frame's image is unusable, or null when it is decodable."""
    h, w, c = F.col(f"{image}.height"), F.col(f"{image}.width"), F.col(f"{image}.nChannels")
    return (
        F.when(F.col(image).isNull(), "null_image")
        .when(F.coalesce((h < 1) | (w < 1), F.lit(True)), "bad_size")
        .when(~F.coalesce(c.isin(1, 3), F.lit(False)), "bad_channels")
        .when(~is_decodable(image), "bad_data_length")
    )


def decodable(frames: DataFrame) -> DataFrame:
    return frames.where(is_decodable())


CHANNEL_SUMS = T.StructType(
    [
        T.StructField("r_sum", T.LongType()),
        T.StructField("g_sum", T.LongType()),
        T.StructField("b_sum", T.LongType()),
        T.StructField("first_rgb", T.ArrayType(T.IntegerType())),
    ]
)


def rgb_channel_sums(image: Column) -> Column:
    """struct(r_sum, g_sum, b_sum, first_rgb) of a colour image-row column."""
    ship_package()
    return _rgb_channel_sums(image)


@F.pandas_udf(CHANNEL_SUMS)
def _rgb_channel_sums(images: pd.DataFrame) -> pd.DataFrame:
    """Reorder BGR bytes to RGB; per channel sums and the top-left pixel."""
    out = {"r_sum": [], "g_sum": [], "b_sum": [], "first_rgb": []}
    for h, w, data in zip(images["height"], images["width"], images["data"]):
        pixels = np.frombuffer(data, dtype=np.uint8).reshape(int(h) * int(w), 3)[:, ::-1]
        sums = pixels.sum(axis=0, dtype=np.int64)
        out["r_sum"].append(int(sums[0]))
        out["g_sum"].append(int(sums[1]))
        out["b_sum"].append(int(sums[2]))
        out["first_rgb"].append([int(v) for v in pixels[0]])
    return pd.DataFrame(out)


def lag_seconds():
    """Seconds from capture to arrival, as double; the times have no zone, so clock changes don't matter."""
    return F.timestamp_diff("MICROSECOND", F.col("captured_at"), F.col("received_at")) / 1e6
