"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema keeps jobs independent of schema inference
and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

IMAGE_STRUCT = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("nChannels", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "class_folders": T.StructType(
        [T.StructField("folder", T.StringType()), T.StructField("label", T.StringType())]
    ),
    "video_sources": T.StructType(
        [
            T.StructField("source_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("site", T.StringType()),
            T.StructField("fps", T.DoubleType()),
            T.StructField("frame_width", T.IntegerType()),
            T.StructField("frame_height", T.IntegerType()),
            T.StructField("infrared", T.BooleanType()),
            T.StructField("installed_at", T.TimestampNTZType()),
            T.StructField("retired_at", T.TimestampNTZType()),
        ]
    ),
    "image_files": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("modified_at", T.TimestampNTZType()),
            T.StructField("length", T.LongType()),
            T.StructField("content", T.BinaryType()),
        ]
    ),
    "feature_archives": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("written_at", T.TimestampNTZType()),
            T.StructField("length", T.LongType()),
            T.StructField("content", T.BinaryType()),
        ]
    ),
    "video_frames": T.StructType(
        [
            T.StructField("frame_id", T.LongType()),
            T.StructField("source_id", T.LongType()),
            T.StructField("clip_id", T.StringType()),
            T.StructField("frame_no", T.LongType()),
            T.StructField("captured_at", T.TimestampNTZType()),
            T.StructField("received_at", T.TimestampNTZType()),
            T.StructField("image", IMAGE_STRUCT),
        ]
    ),
    "embedding_models": T.StructType(
        [
            T.StructField("model_name", T.StringType()),
            T.StructField("format", T.StringType()),
            T.StructField("input_name", T.StringType()),
            T.StructField("output_name", T.StringType()),
            T.StructField("length", T.LongType()),
            T.StructField("content", T.BinaryType()),
        ]
    ),
    "frame_reviews": T.StructType(
        [
            T.StructField("review_id", T.LongType()),
            T.StructField("frame_id", T.LongType()),
            T.StructField("reviewer", T.StringType()),
            T.StructField("label", T.StringType()),
            T.StructField("reviewed_at", T.TimestampNTZType()),
            T.StructField("note", T.StringType()),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
