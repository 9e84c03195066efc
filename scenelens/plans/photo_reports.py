"""Jobs over folders of photos and camera stills: store labelled features, fit
and save a classifier, and use the saved one on new photos and arriving stills.

Unlike the jobs over the image table, these read files as cameras and people
leave them: large JPEG and PNG files in folders.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenelens.operators import models as M
from scenelens.operators.labels import fit_indexer
from scenelens.plans.image_reports import DEFAULT_TAG
from scenelens.session import cut_lineage
from scenelens.sources.images import labelled_files
from scenelens.sources.photos import embedded_photos, literal_path, read_photos
from scenelens.streaming.sinks import run_until_caught_up, write_batch

PHOTO_SCHEMA = "path string, width int, height int, embedding array<double>, reason string, outcome string, label string"
STILL_SCHEMA = "path string, source_id long, captured_at timestamp_ntz, still_no long, predicted_label string"
FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _store(rows: DataFrame, out_dir: str, *partitions: str) -> None:
    """Write valid and rejected rows in one pass, replacing earlier contents."""
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("rejected")
    rows.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome", *partitions).parquet(out_dir)


def store_photo_features(spark: SparkSession, folder: str, class_folders: DataFrame, model, out_dir: str) -> DataFrame:
    """Embed the photos of class folders and store them by label: path, label, width, height, embedding.

    `out_dir/outcome=valid` is the feature table; labelled photos that fail to
    decode are in `out_dir/outcome=rejected` with the reason.
    """
    labelled = labelled_files(read_photos(spark, folder), class_folders).drop("folder")
    _store(embedded_photos(labelled, model), out_dir, "label")
    stored = spark.read.schema(PHOTO_SCHEMA).parquet(out_dir).where("outcome = 'valid'")
    return stored.select("path", "label", "width", "height", "embedding")


def save_photo_classifier(features: DataFrame, model_dir: str) -> None:
    """Fit the forest on all labelled photos and save it with its labels."""
    data = cut_lineage(M.with_features(features.select("label", "embedding")).drop("embedding"))
    M.fit(data, fit_indexer(data), M.RANDOM_FOREST).write().overwrite().save(model_dir)


def classify_photos(spark: SparkSession, folder: str, model, classifier_dir: str, out_dir: str,
                    tag: str = DEFAULT_TAG) -> DataFrame:
    """Classify the photos below an Incoming folder with a saved classifier: path, tag, predicted_label, probability.

    Nothing is trained. Photos that fail to decode are in
    `out_dir/outcome=rejected` with the reason.
    """
    photos = read_photos(spark, folder).where(F.contains("path", F.lit("/Incoming/")))
    _store(embedded_photos(photos, model), posixpath.join(out_dir, "photos"))
    stored = spark.read.schema("path string, embedding array<double>, outcome string").parquet(
        posixpath.join(out_dir, "photos")
    )
    scored = M.score(M.load(classifier_dir), M.with_features(stored.where("outcome = 'valid'")))
    scored.select("path", F.lit(tag).alias("tag"), M.PREDICTED, "probability").write.mode("overwrite").parquet(
        posixpath.join(out_dir, "predictions")
    )
    return spark.read.parquet(posixpath.join(out_dir, "predictions"))


def still_facts(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Add camera, capture time and number from paths ending in `<camera>/<yyyymmddThhmmss>_<number>.jpg`.

    `source_id`, `captured_at` and `still_no` are null where the path names no
    known camera, no real time or no number. Times are taken as written.
    """
    form = r"/([^/]*)/(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})_(\d+)\.jpg$"
    part = [F.regexp_extract("path", form, i) for i in range(9)]
    time = F.concat(part[2], F.lit("-"), part[3], F.lit("-"), part[4], F.lit(" "), F.concat_ws(":", *part[5:8]))
    cameras = sources.groupBy(F.col("name").alias("_camera")).agg(F.min("source_id").alias("source_id"))
    return (
        files.withColumn("captured_at", time.try_cast("timestamp_ntz"))
        .withColumn("still_no", part[8].try_cast("long"))
        .join(cameras, part[1] == F.col("_camera"), "left")
        .drop("_camera")
    )


def classify_stills(spark: SparkSession, folder: str, sources: DataFrame, model, classifier_dir: str, out_dir: str,
                    once: bool = True, files_per_batch: int = 1000):
    """Classify stills as their files arrive in `folder`, with a saved classifier.

    Each batch lands in its own folder below `out_dir/predictions`, and stills
    with a bad path, an unknown camera or a damaged file below
    `out_dir/quarantine`. A batch that is repeated after a stop replaces what
    it left. Only the paths of one batch, at most `files_per_batch`, come to
    the driver, where Spark's image source needs them.
    """
    classifier = M.load(classifier_dir)

    def land(batch: DataFrame, batch_id: int) -> None:
        paths = [literal_path(row["path"]) for row in batch.collect()]
        if not paths:
            return
        stills = still_facts(embedded_photos(read_photos(spark, paths), model), sources)
        bad_path = F.when(F.col("captured_at").isNull() | F.col("still_no").isNull(), "bad_path")
        unknown = F.when(F.col("source_id").isNull(), "unknown_camera")
        stills = stills.withColumn("reason", F.coalesce(bad_path, unknown, "reason")).persist()
        scored = M.score(classifier, M.with_features(stills.where("reason IS NULL")), with_probability=False)
        write_batch(
            scored.select("path", "source_id", "captured_at", "still_no", M.PREDICTED),
            posixpath.join(out_dir, "predictions"), batch_id,
        )
        write_batch(
            stills.where("reason IS NOT NULL").select("path", "reason"), posixpath.join(out_dir, "quarantine"), batch_id
        )
        stills.unpersist()

    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", True)
    # Only paths are taken from the stream, so the files themselves are read once.
    stream = reader.option("maxFilesPerTrigger", files_per_batch).load(folder).select("path")
    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", posixpath.join(out_dir, "checkpoint"))
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()
    if once:
        run_until_caught_up(query)
    return query


def read_still_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All predictions that :func:`classify_stills` has landed."""
    return spark.read.schema(STILL_SCHEMA).parquet(posixpath.join(out_dir, "predictions")).drop("batch_id")
