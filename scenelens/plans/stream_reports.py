"""Streaming jobs run over the input tables until caught up.

Each job reads its table as a stream (with a declared schema), keeps its
checkpoint and output below the session's shared folder, and returns the
final contents of its output table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelens.operators import models as M
from scenelens.operators.labels import fit_indexer
from scenelens.plans.frame_reports import embed_frames, frame_ground_truth, image_centroids
from scenelens.plans.image_reports import _image_features, train_image_forest
from scenelens.session import cut_lineage, run_dir
from scenelens.sources.tables import read_table
from scenelens.streaming import archives as SA
from scenelens.streaming import frames as SF
from scenelens.streaming.sinks import read_table_stream


def _frame_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "video_frames")


def save_image_forest(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Train the forest on labelled image embeddings and save it."""
    model = train_image_forest(_image_features(spark, data_dir), out_dir)
    path = posixpath.join(out_dir, "model")
    model.write().overwrite().save(path)
    return path


def save_image_one_vs_rest(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Train one-vs-rest logistic models on labelled image embeddings and save them."""
    data = cut_lineage(M.with_features(_image_features(spark, data_dir)))
    model = M.fit(data, fit_indexer(data), M.ONE_VS_REST)
    path = posixpath.join(out_dir, "model")
    model.write().overwrite().save(path)
    return path


def frame_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the frame stream in a clean frame table and return its rows."""
    out = run_dir(spark, "frame_stream_ingest")
    SF.ingest_frames(
        _frame_stream(spark, data_dir),
        read_table(spark, data_dir, "video_sources"),
        out,
        posixpath.join(out, "checkpoint"),
    )
    landed = SF.read_landed_frames(spark, out)
    return landed.select(
        "frame_id", "source_id", "clip_id", "frame_no", "captured_at", "received_at",
        "lag_seconds", "height", "width", "n_channels",
    )


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "classify_frame_stream")
    model_path = save_image_forest(spark, data_dir, out)
    table = posixpath.join(out, "predictions")
    SF.classify_stream(_frame_stream(spark, data_dir), model_path, table, posixpath.join(out, "checkpoint"))
    return SF.read_predictions(spark, table)


def classify_frame_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the frame stream with a saved forest and return the appended predictions."""
    return _classified(spark, data_dir).select(
        "frame_id", "source_id", "clip_id", "frame_no", "captured_at", M.PREDICTED
    )


def classify_frame_stream_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the frame stream batch by batch with a saved one-vs-rest model."""
    out = run_dir(spark, "classify_frame_stream_one_vs_rest")
    model_path = save_image_one_vs_rest(spark, data_dir, out)
    root = posixpath.join(out, "predictions")
    SF.classify_stream_by_batch(
        _frame_stream(spark, data_dir), model_path, root, posixpath.join(out, "checkpoint")
    )
    return SF.read_predictions(spark, root).select("frame_id", "source_id", M.PREDICTED)


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct decodable frames scored at once with the saved forest."""
    out = run_dir(spark, "batch_scoring")
    model = M.load(save_image_forest(spark, data_dir, out))
    frames = embed_frames(read_table(spark, data_dir, "video_frames"))
    scored = M.score(model, M.with_features(frames))
    return scored.select("frame_id", "source_id", M.PREDICTED, "probability")


def stream_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camera, how often streamed predictions agree with reviewed classes."""
    predicted = classify_frame_stream(spark, data_dir).select("frame_id", "source_id", M.PREDICTED)
    truth = frame_ground_truth(spark, data_dir).select("frame_id", F.col("label").alias("_truth"))
    joined = predicted.join(truth, "frame_id")
    return joined.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_reviewed"),
        F.sum((F.col(M.PREDICTED) == F.col("_truth")).cast("long")).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_reviewed"))


def camera_hourly_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed predictions counted per camera, capture hour and class."""
    out = run_dir(spark, "camera_hourly_class_counts")
    model_path = save_image_forest(spark, data_dir, out)
    root = posixpath.join(out, "counts")
    SF.hourly_class_counts(_frame_stream(spark, data_dir), model_path, root, posixpath.join(out, "checkpoint"))
    return SF.latest_counts(spark, root)


def camera_class_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each camera had which class in view, from the frame stream labelled by the nearest centroid."""
    out = run_dir(spark, "camera_class_events")
    SF.track_class_events(
        _frame_stream(spark, data_dir), image_centroids(spark, data_dir), out, posixpath.join(out, "checkpoint")
    )
    return SF.read_class_events(spark, out)


def archive_stream_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the archive table as a stream and return the resulting feature table."""
    out = run_dir(spark, "archive_stream_import")
    SA.import_archive_stream(
        read_table_stream(spark, data_dir, "feature_archives"), out, posixpath.join(out, "checkpoint")
    )
    return SA.read_imported(spark, out)
