"""Jobs over image files: folder scans, decoding, quarantine, profiles,
tensors, embeddings, feature extraction, and training on image features.

Content is read only where a job needs pixels; listing jobs read paths and
lengths alone, which Parquet prunes to those columns.
"""

from __future__ import annotations

import datetime
import logging
import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenelens.operators import dataset as D
from scenelens.operators import embedding as EMB
from scenelens.operators import models as M
from scenelens.operators.centroids import CentroidModel, centroid_comparison
from scenelens.operators.labels import fit_indexer
from scenelens.session import cut_lineage, path_exists, run_dir
from scenelens.sources import images as I
from scenelens.sources.tables import read_table

log = logging.getLogger(__name__)

# The class every new, unlabelled image is tagged with unless told otherwise.
DEFAULT_TAG = "face"

IMAGE_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("embedding", T.ArrayType(T.DoubleType())),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("label", T.StringType()),
    ]
)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files")


def _folders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_folders")


def _decoded(spark: SparkSession, data_dir: str, with_pixels: bool = True) -> DataFrame:
    return I.decode_files(_files(spark, data_dir), with_pixels=with_pixels)


# ------------------------------------------------------------- listings


def labelled_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose own folder is a class folder, with the label it gives."""
    files = _files(spark, data_dir).select("path", "length")
    return I.labelled_files(files, _folders(spark, data_dir)).select("path", "folder", "label", "length")


def image_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable image with size, stored channels and pixel sum."""
    return I.decodable(_decoded(spark, data_dir, with_pixels=False)).select(
        "path",
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"),
        "pixel_sum",
    )


def image_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file that is not a usable image, with the reason."""
    return I.quarantined(_decoded(spark, data_dir, with_pixels=False))


def image_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder: files, decodable share, colour modes, size range and bytes."""
    d = _decoded(spark, data_dir, with_pixels=False)
    ok = F.col("reason").isNull()
    ch = F.col("image.nChannels")

    def when_ok(c):
        return F.when(ok, c)

    return d.groupBy(I.folder_of("path").alias("folder")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(ok.cast("long")).alias("n_decodable"),
        F.sum((ok & (ch == 1)).cast("long")).alias("n_grey"),
        F.sum((ok & (ch == 3)).cast("long")).alias("n_colour"),
        F.sum((ok & (ch == 4)).cast("long")).alias("n_alpha"),
        F.min(when_ok(F.col("image.width"))).alias("min_width"),
        F.max(when_ok(F.col("image.width"))).alias("max_width"),
        F.min(when_ok(F.col("image.height"))).alias("min_height"),
        F.max(when_ok(F.col("image.height"))).alias("max_height"),
        F.sum("length").alias("total_bytes"),
    )


def incoming_images(files: DataFrame, tag: str = DEFAULT_TAG) -> DataFrame:
    """Decodable files below an Incoming folder, tagged with one class name."""
    incoming = files.where(F.col("path").contains("/Incoming/"))
    return (
        I.decodable(I.decode_files(incoming, with_pixels=False))
        .withColumn("batch", I.incoming_batch("path"))
        .withColumn("tag", F.lit(tag))
    )


def incoming_image_batch(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Decodable images below Incoming folders with their arrival batch and one tag."""
    return incoming_images(_files(spark, data_dir), tag).select("path", "batch", "tag")


# ------------------------------------------------- tensors and embeddings


def image_tensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable image as a normalised channel-first tensor."""
    return I.decodable(_decoded(spark, data_dir)).select(
        "path",
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        EMB.tensor(F.col("image")).alias("tensor"),
    )


def image_embedding(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Every decodable image embedded with the supplied (default: stand-in) model."""
    return I.decodable(EMB.embed_files(_files(spark, data_dir), model)).select("path", "embedding")


def image_scan(files: DataFrame, class_folders: DataFrame, model=None) -> DataFrame:
    """Labelled files decoded and embedded in one pass.

    One row per labelled file: path, label, width, height, embedding,
    modified_at and reason (null for a decodable image; otherwise why it
    fails, and no embedding). Files are matched to folders before any
    content is decoded, so unlabelled files are never decoded.
    """
    labelled = I.labelled_files(files, class_folders)
    return EMB.embed_files(labelled, model, keep=("label", "modified_at")).select(
        "path", "label", "width", "height", "embedding", "modified_at", "reason"
    )


def image_features(files: DataFrame, class_folders: DataFrame, model=None) -> tuple[DataFrame, DataFrame]:
    """(features, rejected) views of :func:`image_scan`."""
    scan = image_scan(files, class_folders, model)
    features = scan.where(F.col("reason").isNull()).drop("reason")
    rejected = scan.where(F.col("reason").isNotNull()).select("path", "label", "reason")
    return features, rejected


def store_image_features(scan: DataFrame, out_dir: str) -> str:
    """Write a scan once, partitioned by outcome and label (overwrite).

    Returns the feature table's folder (`outcome=valid`, partitioned by
    label); labelled files that failed to decode sit beside it under
    `outcome=rejected` with their reason.
    """
    table = posixpath.join(out_dir, "table")
    scan.withColumn("outcome", F.when(F.col("reason").isNull(), "valid").otherwise("rejected")).select(
        "path", "width", "height", "embedding", "modified_at", "reason", "outcome", "label"
    ).write.mode("overwrite").partitionBy("outcome", "label").parquet(table)
    return posixpath.join(table, "outcome=valid")


def read_image_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored image feature table with its declared schema."""
    return spark.read.schema(IMAGE_FEATURE_SCHEMA).parquet(path)


def extract_features(spark: SparkSession, data_dir: str, out_dir: str, model=None) -> DataFrame:
    """Scan, decode, embed and store labelled images; return the stored table."""
    scan = image_scan(_files(spark, data_dir), _folders(spark, data_dir), model)
    return read_image_features(spark, store_image_features(scan, out_dir))


def extract_image_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and store labelled image features below the shared folder and return them."""
    stored = extract_features(spark, data_dir, run_dir(spark, "extract_image_features"))
    return stored.select("path", "label", "width", "height", "embedding")


def embedded_files(files: DataFrame, class_folders: DataFrame, model=None) -> DataFrame:
    """Labelled and incoming images decoded and embedded in one scan.

    One row per decodable file that is either in a class folder (`label`
    set) or below an Incoming folder (`batch` set): path, label, batch,
    embedding. Only these small rows are kept (materialised once), so jobs
    that train on labelled images and score incoming ones read the file
    contents a single time.
    """
    folders = class_folders.select(F.col("folder").alias("_folder"), "label")
    tagged = (
        files.join(folders, I.folder_of("path") == F.col("_folder"), "left")
        .drop("_folder")
        .withColumn("batch", I.incoming_batch("path"))
        .where(F.col("label").isNotNull() | F.col("batch").isNotNull())
    )
    rows = I.decodable(EMB.embed_files(tagged, model, keep=("label", "batch")))
    return cut_lineage(rows.select("path", "label", "batch", "embedding"))


def _image_features(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    features, _ = image_features(_files(spark, data_dir), _folders(spark, data_dir), model)
    return features


def image_resize(spark: SparkSession, data_dir: str, height: int = 224, width: int = 224) -> DataFrame:
    """Every decodable image file and distinct decodable frame at 224 x 224.

    One row per image: source ('image_file' or 'video_frame'), key (path or
    frame id), height, width, n_channels, n_bytes and a SHA-256 digest of
    the resized RGB bytes.
    """
    from scenelens.sources import frames as FR

    images = I.decodable(_decoded(spark, data_dir)).select(
        F.lit("image_file").alias("source"), F.col("path").alias("key"), "image"
    )
    frames = FR.decodable(read_table(spark, data_dir, "video_frames")).select(
        F.lit("video_frame").alias("source"), F.col("frame_id").cast("string").alias("key"), "image"
    )
    resized = images.unionByName(frames).select("source", "key", EMB.resized(F.col("image"), height, width).alias("_r"))
    # Resize and digest on the map side; repeated frame deliveries are then
    # dropped on the small result instead of shuffling pixel bytes.
    return resized.select("source", "key", "_r.*").dropDuplicates(["source", "key"])


# ---------------------------------------------------- training on images


def image_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest, logistic and one-vs-rest models compared on one hash split of image features."""
    from scenelens.plans.model_reports import prepare, train_and_compare

    feats = D.with_split(_image_features(spark, data_dir), ["path"])
    train, test, indexer = prepare(feats)
    return train_and_compare(train, test, indexer, run_dir(spark, "image_model_comparison"))


def train_image_forest(features: DataFrame, out_dir: str | None = None):
    """Fit the 10-tree forest on labelled image features.

    First a forest fitted on the 70% hash split of paths is scored on the
    rest and its accuracy logged (and written to `out_dir/holdout_accuracy`);
    then the returned model is fitted on all rows.
    """
    data = cut_lineage(M.with_features(features))
    indexer = fit_indexer(data)
    split = D.with_split(data, ["path"])
    # The held-out check and the final model are independent fits; they run
    # as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        holdout = pool.submit(M.fit, split.where(F.col("split") == "train"), indexer, M.RANDOM_FOREST)
        final = pool.submit(M.fit, data, indexer, M.RANDOM_FOREST)
        holdout_model, final_model = holdout.result(), final.result()
    held_out = M.score(holdout_model, split.where(F.col("split") == "test"), with_probability=False)
    from scenelens.operators.evaluation import accuracy

    report = accuracy(held_out.select(F.col("label").alias("actual"), F.col(M.PREDICTED).alias("predicted")))
    if out_dir:
        report.write.mode("overwrite").parquet(posixpath.join(out_dir, "holdout_accuracy"))
    for row in report.collect():
        log.info("held-out accuracy %s (%s of %s)", row["accuracy"], row["n_correct"], row["n"])
    return final_model


def classify_incoming(model, incoming: DataFrame, tag: str = DEFAULT_TAG) -> DataFrame:
    """Score embedded incoming images (path, batch, embedding), all tagged `tag`."""
    scored = M.score(model, M.with_features(incoming.withColumn("tag", F.lit(tag))))
    return scored.select("path", "batch", "tag", M.PREDICTED, "probability")


def _train_and_classify(spark: SparkSession, data_dir: str, job: str, tag: str) -> DataFrame:
    embedded = embedded_files(_files(spark, data_dir), _folders(spark, data_dir))
    labelled = embedded.where(F.col("label").isNotNull()).select("path", "label", "embedding")
    incoming = embedded.where(F.col("batch").isNotNull()).select("path", "batch", "embedding")
    model = train_image_forest(labelled, run_dir(spark, job))
    return classify_incoming(model, incoming, tag)


def train_forest_classify_folder(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Train the forest on labelled images and classify every incoming image."""
    return _train_and_classify(spark, data_dir, "train_forest_classify_folder", tag).select(
        "path", "tag", M.PREDICTED, "probability"
    )


def incoming_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted classes of incoming images counted per arrival batch."""
    scored = _train_and_classify(spark, data_dir, "incoming_class_counts", DEFAULT_TAG)
    return scored.groupBy("batch", M.PREDICTED).agg(F.count(F.lit(1)).alias("n"))


def mislabel_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled images closer (by cosine) to another class centroid than to their own."""
    feats = cut_lineage(_image_features(spark, data_dir))
    model = CentroidModel.fit(feats)
    compared = feats.withColumn("_c", centroid_comparison(model))
    return compared.where(F.col("_c.best_label") != F.col("label")).select(
        "path",
        "label",
        F.col("_c.best_label").alias("nearest_label"),
        F.col("_c.own").alias("own_cosine"),
        F.col("_c.best").alias("nearest_cosine"),
        (F.col("_c.best") - F.col("_c.own")).alias("margin"),
    )


# ------------------------------------------------------ similar images


def similar_images_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every incoming image, the k labelled images of highest cosine (exact)."""
    from scenelens.operators.neighbours import top_k_cosine

    embedded = embedded_files(_files(spark, data_dir), _folders(spark, data_dir))
    incoming = embedded.where(F.col("batch").isNotNull()).select(
        F.col("path").alias("query_path"), "embedding"
    )
    labelled = embedded.where(F.col("label").isNotNull()).select(
        F.col("path").alias("match_path"), F.col("label").alias("match_label"), F.col("embedding").alias("_cv")
    )
    return top_k_cosine(
        incoming, labelled, k, ["query_path"], ["match_path"], "embedding", "_cv", exact=True
    ).select("query_path", "rank", "match_path", "match_label", "cosine")


# ------------------------------------------------- incremental refresh


REFRESH_SCHEMA = "path string, label string, modified_at timestamp_ntz, embedding array<double>"
RUN_SCHEMA = "version int, since timestamp_ntz, until timestamp_ntz, n_parts int, parts array<int>"
# Parts that a refreshed table is divided into by a hash of the path. A run
# rewrites only those that hold changed paths.
REFRESH_PARTS = 64


def _ntz(moment: datetime.datetime):
    """A TIMESTAMP_NTZ literal, free of any time-zone shift."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def _refresh_runs(spark: SparkSession, table_dir: str) -> list:
    """The runs recorded for a refreshed table, one small row each, in order."""
    runs_dir = posixpath.join(table_dir, "runs")
    if not path_exists(spark, runs_dir):
        return []
    return spark.read.schema(RUN_SCHEMA).parquet(runs_dir).orderBy("version").collect()


def read_refreshed(spark: SparkSession, table_dir: str, parts: set[int] | None = None) -> DataFrame:
    """The table that :func:`refresh_features` keeps, or only the given parts of it."""
    newest = {part: run["version"] for run in _refresh_runs(spark, table_dir) for part in run["parts"]}
    folders = [
        posixpath.join(table_dir, f"version={version}", f"part={part}")
        for part, version in newest.items()
        if parts is None or part in parts
    ]
    # A part whose last path has left the table has no folder.
    folders = [folder for folder in folders if path_exists(spark, folder)]
    if not folders:
        return spark.createDataFrame([], REFRESH_SCHEMA)
    return spark.read.schema(REFRESH_SCHEMA).parquet(*folders)


def refresh_features(spark: SparkSession, files: DataFrame, class_folders: DataFrame, table_dir: str,
                     since=None, until=None, model=None, n_parts: int = REFRESH_PARTS) -> list[int]:
    """Embed labelled files modified in [since, until) and upsert them by path.

    The table below `table_dir` is divided into parts by a hash of the path.
    A run writes the parts that hold changed paths anew, in a folder of its
    own, and then records itself in `table_dir/runs`; the newest version of
    each part counts, so a run that breaks off changes nothing. Without
    `since`, a run starts at the cut-off the previous run recorded (or at the
    beginning, on the first run). `n_parts` counts on the first run. Returns
    the parts written. Read the table with :func:`read_refreshed`.
    """
    runs = _refresh_runs(spark, table_dir)
    version = runs[-1]["version"] + 1 if runs else 1
    if runs:
        n_parts = runs[-1]["n_parts"]
        since = runs[-1]["until"] if since is None else since
    changed = files
    if since is not None:
        changed = changed.where(F.col("modified_at") >= _ntz(since))
    if until is not None:
        changed = changed.where(F.col("modified_at") < _ntz(until))
    part = F.pmod(F.xxhash64("path"), F.lit(n_parts)).cast("int").alias("part")
    parts = sorted(row["part"] for row in changed.select(part).distinct().collect())
    fresh, _ = image_features(changed, class_folders, model)
    # Files that can no longer be used leave the table too.
    kept = read_refreshed(spark, table_dir, set(parts)).join(changed.select("path"), "path", "left_anti")
    merged = kept.unionByName(fresh.select("path", "label", "modified_at", "embedding"))
    merged.select("*", part).hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(
        posixpath.join(table_dir, f"version={version}")
    )
    if until is None:
        # An open-ended run covers everything seen so far: the next run
        # starts after the newest modification time it processed.
        newest = files.agg(F.max("modified_at")).first()[0]
        until = newest + datetime.timedelta(microseconds=1) if newest is not None else since
    run = spark.createDataFrame([(version, since, until, n_parts, parts)], RUN_SCHEMA)
    run.write.mode("append").parquet(posixpath.join(table_dir, "runs"))
    return parts


def incremental_feature_refresh(spark: SparkSession, data_dir: str, cutoff: str = "2026-05-01 00:00:00") -> DataFrame:
    """Build the table from files modified before the cut-off, then merge
    the files modified at or after it."""
    instant = datetime.datetime.fromisoformat(cutoff)
    table_dir = run_dir(spark, "incremental_feature_refresh")
    files, folders = _files(spark, data_dir), _folders(spark, data_dir)
    refresh_features(spark, files, folders, table_dir, until=instant)
    # The second run starts where the first recorded its cut-off.
    refresh_features(spark, files, folders, table_dir)
    return read_refreshed(spark, table_dir)


# ------------------------------------------------ reference SQL (DuckDB)

LABELLED_FOLDER_SCAN_SQL = """
SELECT f.path, regexp_extract(f.path, '/([^/]*)/[^/]*$', 1) AS folder, c.label, f.length
FROM image_files f
JOIN class_folders c ON regexp_extract(f.path, '/([^/]*)/[^/]*$', 1) = c.folder
"""


# ------------------------------------------------------- duplicate files


def duplicate_files(files: DataFrame, class_folders: DataFrame) -> DataFrame:
    """Non-empty files whose bytes equal another file's, with the copies' labels.

    One row per such path: path, digest (SHA-256 of the content), folder,
    label (null outside class folders), n_copies (paths with that content),
    n_labels (distinct labels among them) and conflict (copies filed under
    more than one class). Copies are counted with a partial aggregation per
    digest and joined back; a digest shared by very many files is split by
    adaptive skew handling instead of landing whole in one task.
    """
    folders = class_folders.select(F.col("folder").alias("_folder"), "label")
    hashed = cut_lineage(
        files.where(F.col("length") > 0)
        .select("path", F.sha2(F.col("content"), 256).alias("digest"))
        .withColumn("folder", I.folder_of("path"))
        .join(folders, F.col("folder") == F.col("_folder"), "left")
        .drop("_folder")
    )
    groups = hashed.groupBy("digest").agg(
        F.count(F.lit(1)).alias("n_copies"), F.countDistinct("label").alias("n_labels")
    ).where(F.col("n_copies") > 1)
    return hashed.join(groups, "digest").select(
        "path", "digest", "folder", "label", "n_copies", "n_labels",
        (F.col("n_labels") > 1).alias("conflict"),
    )


def duplicate_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-identical copies among the image files, flagged when filed under different classes."""
    return duplicate_files(_files(spark, data_dir), _folders(spark, data_dir))
