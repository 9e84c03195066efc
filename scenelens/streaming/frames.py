"""Structured Streaming jobs over the frame stream.

Frames are delivered at least once and roughly in arrival order. Each job
reduces frames to small rows first (validity, embedding, prediction), then adds
those that have not landed yet to a table stored by capture date (see
:mod:`scenelens.streaming.sinks`). A frame is kept once, however late or out of
order it arrives, and checkpoints make every job resume where it stopped.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scenelens.operators import embedding as EMB
from scenelens.operators import models as M
from scenelens.operators.centroids import CentroidModel
from scenelens.sources import frames as FR
from scenelens.streaming.sinks import CAPTURE_DATE, land_new, read_landed, replace_dates, run_until_caught_up

FRAME_COLUMNS = ["frame_id", "source_id", "clip_id", "frame_no", "captured_at", "received_at"]
FRAME_SCHEMA = "frame_id long, source_id long, clip_id string, frame_no long, captured_at timestamp_ntz, received_at timestamp_ntz"
LANDED_SCHEMA = f"{FRAME_SCHEMA}, lag_seconds double, height int, width int, n_channels int"
QUARANTINE_SCHEMA = "frame_id long, source_id long, reason string"
PREDICTION_SCHEMA = f"{FRAME_SCHEMA}, {M.PREDICTED} string"
COUNT_SCHEMA = f"source_id long, hour timestamp_ntz, {M.PREDICTED} string, n_frames long"
EVENT_SCHEMA = "source_id long, label string, started_at timestamp_ntz, ended_at timestamp_ntz, n_frames long"

# Frames of one class that are less than this apart belong to one event.
EVENT_GAP_SECONDS = 10


def _start(df: DataFrame, checkpoint: str, once: bool, land: Callable[[DataFrame], None]):
    """Run `land(batch)` on every batch; batches are kept while it works on them."""

    def keep_and_land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            land(batch)
        finally:
            batch.unpersist()

    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep_and_land)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if once:
        run_until_caught_up(query)
    return query


# ------------------------------------------------------------ ingest


def ingest_frames(stream: DataFrame, sources: DataFrame, out_dir: str, checkpoint: str, once: bool = True):
    """Land frames: valid ones in `out_dir/frames` partitioned by capture
    date, invalid ones with a reason in `out_dir/quarantine`.

    Valid means a decodable image from a known camera.
    """
    known = sources.select(F.col("source_id").alias("_known")).distinct()
    slim = stream.select(
        *FRAME_COLUMNS,
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"),
        FR.invalid_reason().alias("_image_problem"),
    )
    unknown = F.when(F.col("_known").isNull(), F.lit("unknown_source"))

    def land(batch: DataFrame) -> None:
        checked = batch.join(known, F.col("source_id") == F.col("_known"), "left").select(
            *FRAME_COLUMNS, FR.lag_seconds().alias("lag_seconds"), "height", "width", "n_channels",
            F.coalesce("_image_problem", unknown).alias("reason"),
        )
        land_new(checked.where("reason is null").drop("reason"), posixpath.join(out_dir, "frames"))
        land_new(
            checked.where("reason is not null"), posixpath.join(out_dir, "quarantine"),
            lambda new: new.select("frame_id", "source_id", "reason", CAPTURE_DATE),
        )

    return _start(slim, checkpoint, once, land)


def read_landed_frames(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_landed(spark, posixpath.join(out_dir, "frames"), LANDED_SCHEMA).drop(CAPTURE_DATE)


def read_quarantined_frames(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_landed(spark, posixpath.join(out_dir, "quarantine"), QUARANTINE_SCHEMA).drop(CAPTURE_DATE)


# ---------------------------------------------------------- classify


def predictions(stream: DataFrame, model: PipelineModel, embed_model=None) -> DataFrame:
    """Decodable frames with the model's predicted label, repeated deliveries included.

    Frames are embedded and scored as they are read, so only small rows go on.
    """
    scored = M.score(model, M.with_features(_embedded(stream, embed_model)))
    return scored.select(*FRAME_COLUMNS, M.PREDICTED, *(["probability"] if "probability" in scored.columns else []))


def _embedded(stream: DataFrame, embed_model) -> DataFrame:
    return FR.decodable(stream).select(*FRAME_COLUMNS, EMB.embed(F.col("image"), embed_model).alias("embedding"))


def classify_stream(stream: DataFrame, model_path: str, out_path: str, checkpoint: str,
                    embed_model=None, once: bool = True):
    """Append one prediction per distinct decodable frame to a Parquet table.

    The saved model is loaded once when the stream starts.
    """
    return _start(
        predictions(stream, M.load(model_path), embed_model), checkpoint, once, lambda batch: land_new(batch, out_path)
    )


def read_predictions(spark: SparkSession, out_path: str) -> DataFrame:
    """The predictions that a classified stream has appended so far."""
    return read_landed(spark, out_path, PREDICTION_SCHEMA).drop(CAPTURE_DATE)


def classify_stream_by_batch(stream: DataFrame, model_path: str, out_root: str, checkpoint: str,
                             embed_model=None, once: bool = True):
    """Score the new frames of each arriving batch as a whole, with a model
    that cannot score streams (one-vs-rest)."""
    model = M.load(model_path)

    def scored(new: DataFrame) -> DataFrame:
        rows = M.score(model, M.with_features(new), with_probability=False)
        return rows.select(*FRAME_COLUMNS, M.PREDICTED, CAPTURE_DATE)

    return _start(_embedded(stream, embed_model), checkpoint, once, lambda batch: land_new(batch, out_root, scored))


# --------------------------------------------------- summaries by date


def _summarise(labelled: DataFrame, out_root: str, name: str, summary: Callable[[DataFrame], DataFrame], checkpoint: str, once: bool):
    """Land labelled frames in `out_root/frames` and keep a summary of every capture date in `out_root/<name>`.

    The dates of a batch are summarised from their landed frames, so late
    frames correct what was stored, and a replayed batch changes nothing.
    """
    frames_root = posixpath.join(out_root, "frames")

    def land(batch: DataFrame) -> None:
        columns = ["frame_id", "source_id", "captured_at", M.PREDICTED]
        if dates := land_new(batch.select(columns), frames_root):
            landed = read_landed(batch.sparkSession, frames_root, PREDICTION_SCHEMA, dates)
            replace_dates(summary(landed), posixpath.join(out_root, name))

    return _start(labelled, checkpoint, once, land)


def class_counts(frames: DataFrame) -> DataFrame:
    """Labelled frames per camera, capture hour and class."""
    at = F.col("captured_at")
    hour = F.make_timestamp_ntz(F.year(at), F.month(at), F.day(at), F.hour(at), F.lit(0), F.lit(0))
    return frames.groupBy("source_id", hour.alias("hour"), M.PREDICTED, CAPTURE_DATE).agg(F.count(F.lit(1)).alias("n_frames"))


def hourly_class_counts(stream: DataFrame, model_path: str, out_root: str, checkpoint: str,
                        embed_model=None, once: bool = True):
    """Keep counts per camera, capture hour and predicted class; late frames count in the hour they were captured."""
    labelled = predictions(stream, M.load(model_path), embed_model)
    return _summarise(labelled, out_root, "counts", class_counts, checkpoint, once)


def latest_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The count of each camera, hour and class so far."""
    return read_landed(spark, posixpath.join(out_root, "counts"), COUNT_SCHEMA).drop(CAPTURE_DATE)


def class_events(frames: DataFrame, gap_seconds: int = EVENT_GAP_SECONDS) -> DataFrame:
    """Times at which a camera had a class in view, within each capture date.

    Frames of one camera and class less than `gap_seconds` apart make one
    event. Frames without a capture time belong to none.
    """
    # Spark still joins rows that are exactly the gap apart.
    session = F.session_window("captured_at", f"{gap_seconds * 1_000_000 - 1} microseconds")
    return (
        frames.groupBy(session, "source_id", F.col(M.PREDICTED).alias("label"), CAPTURE_DATE)
        .agg(F.min("captured_at").alias("started_at"), F.max("captured_at").alias("ended_at"), F.count(F.lit(1)).alias("n_frames"))
        .drop("session_window")
    )


def track_class_events(stream: DataFrame, centroids: CentroidModel, out_root: str, checkpoint: str,
                       gap_seconds: int = EVENT_GAP_SECONDS, embed_model=None, once: bool = True):
    """Keep a table of events: when each camera had which class in view.

    Frames get the class of the nearest centroid. A late frame extends the
    event that it belongs to, or joins two earlier ones.
    """
    nearest = centroids.nearest("embedding")["predicted_label"]
    labelled = _embedded(stream, embed_model).select(*FRAME_COLUMNS, nearest.alias(M.PREDICTED))
    return _summarise(labelled, out_root, "events", lambda frames: class_events(frames, gap_seconds), checkpoint, once)


def read_class_events(spark: SparkSession, out_root: str, gap_seconds: int = EVENT_GAP_SECONDS) -> DataFrame:
    """All events so far; those that run over midnight are stored by date and joined here."""
    events = read_landed(spark, posixpath.join(out_root, "events"), EVENT_SCHEMA)
    own = Window.partitionBy("source_id", "label").orderBy("started_at")
    pause = F.timestamp_diff("MICROSECOND", F.lag("ended_at").over(own), F.col("started_at"))
    starts = F.when(pause < gap_seconds * 1_000_000, 0).otherwise(1)
    numbered = events.withColumn("_starts", starts).withColumn("_event", F.sum("_starts").over(own))
    return (
        numbered.groupBy("source_id", "label", "_event")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_frames").alias("n_frames"))
        .drop("_event")
    )
