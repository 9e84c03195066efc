"""Batch jobs over video frames and human reviews: pixel checks, frame
embeddings, nearest-centroid labels, clip classes, review ground truth,
reviewer agreement and camera health.

Repeated deliveries of a frame are identical rows; every job first reduces
frames to small rows on the map side and then drops the copies.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scenelens.operators import dataset as D
from scenelens.operators import embedding as EMB
from scenelens.operators import evaluation as E
from scenelens.operators import models as M
from scenelens.operators.centroids import CentroidModel
from scenelens.operators.labels import fit_indexer
from scenelens.plans.image_reports import _image_features
from scenelens.session import cut_lineage, run_dir
from scenelens.sources import frames as FR
from scenelens.sources.tables import read_table

# A frame arriving more than this many seconds after capture is late.
LATE_SECONDS = 3600


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "video_frames")


# ------------------------------------------------------------- pixels


def channel_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct colour frame: RGB channel sums and the top-left pixel after reordering from BGR."""
    colour = FR.decodable(_frames(spark, data_dir)).where(F.col("image.nChannels") == 3)
    return (
        colour.select("frame_id", FR.rgb_channel_sums(F.col("image")).alias("_s"))
        .select("frame_id", "_s.*")
        .dropDuplicates(["frame_id"])
    )


def embed_frames(frames: DataFrame, model=None) -> DataFrame:
    """Distinct decodable frames with their embedding (ids kept, pixels dropped)."""
    return (
        FR.decodable(frames)
        .select(
            "frame_id",
            "source_id",
            "clip_id",
            "frame_no",
            "captured_at",
            EMB.embed(F.col("image"), model).alias("embedding"),
        )
        .dropDuplicates(["frame_id"])
    )


def frame_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct decodable frame embedded with the stand-in model."""
    return embed_frames(_frames(spark, data_dir)).select(
        "frame_id", "source_id", "clip_id", "frame_no", "embedding"
    )


# Frames per ordering bucket when pairing each frame with the one before it.
FRAMES_PER_BUCKET = 4096


def previous_frames(frames: DataFrame, bucket_size: int = FRAMES_PER_BUCKET) -> DataFrame:
    """Each frame with the nearest earlier frame of its clip (number and embedding).

    Frames are ordered within buckets of `bucket_size` frame numbers, so a
    very long clip is spread over many tasks; each bucket's first frame is
    paired with the last frame of the nearest earlier non-empty bucket,
    found over one row per bucket.
    """
    bucketed = frames.withColumn("_b", F.floor(F.col("frame_no") / bucket_size))
    w = Window.partitionBy("clip_id", "_b").orderBy("frame_no")
    inner = bucketed.select(
        "clip_id",
        "_b",
        "frame_no",
        "embedding",
        F.lag("frame_no").over(w).alias("_prev_no"),
        F.lag("embedding").over(w).alias("_prev_vec"),
    )
    last = bucketed.groupBy("clip_id", "_b").agg(
        F.max_by(F.struct("frame_no", "embedding"), "frame_no").alias("_last")
    )
    carried = last.select(
        "clip_id", "_b", F.lag("_last").over(Window.partitionBy("clip_id").orderBy("_b")).alias("_carry")
    )
    joined = inner.join(carried, ["clip_id", "_b"])
    first_in_bucket = F.col("_prev_no").isNull()
    return joined.select(
        "clip_id",
        "frame_no",
        "embedding",
        F.when(first_in_bucket, F.col("_carry.frame_no")).otherwise(F.col("_prev_no")).alias("prev_frame_no"),
        F.when(first_in_bucket, F.col("_carry.embedding")).otherwise(F.col("_prev_vec")).alias("_prev"),
    )


def consecutive_frame_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each frame against the nearest earlier decodable frame of its clip."""
    from scenelens.functions import vectors as V

    paired = previous_frames(embed_frames(_frames(spark, data_dir)))
    return paired.where(F.col("prev_frame_no").isNotNull()).select(
        "clip_id", "frame_no", "prev_frame_no", V.cosine("embedding", "_prev").alias("cosine")
    )


# ------------------------------------------------ nearest-centroid labels


def image_centroids(spark: SparkSession, data_dir: str, model=None) -> CentroidModel:
    """Class centroids of the labelled image embeddings."""
    return CentroidModel.fit(_image_features(spark, data_dir, model))


def label_frames(frames: DataFrame, centroids: CentroidModel) -> DataFrame:
    """Frames with an embedding labelled by the nearest class centroid."""
    return frames.withColumn("_p", centroids.nearest("embedding")).select(
        "frame_id", "source_id", "clip_id", "_p.predicted_label", "_p.distance", "_p.margin"
    )


def _frame_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_frames(embed_frames(_frames(spark, data_dir)), image_centroids(spark, data_dir))


def frame_nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct decodable frame labelled by the nearest labelled-image centroid."""
    return _frame_labels(spark, data_dir).select("frame_id", "source_id", "predicted_label", "distance")


def majority(df: DataFrame, key: str, label: str) -> DataFrame:
    """Per key: n (rows), the most frequent label (ties to the smaller text),
    n_agree (rows with it) and n_labels (distinct labels).

    Counting (key, label) pairs first keeps the ranking window small: one row
    per key and label, never a whole group's rows.
    """
    counts = df.groupBy(key, label).agg(F.count(F.lit(1)).alias("n_agree"))
    group = Window.partitionBy(key)
    first = F.row_number().over(group.orderBy(F.col("n_agree").desc(), F.col(label).asc()))
    ranked = counts.select(
        "*", F.sum("n_agree").over(group).alias("n"), F.count(F.lit(1)).over(group).alias("n_labels"), first.alias("_rank")
    )
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def clip_majority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clip, the most frequent frame label and its share."""
    labels = cut_lineage(_frame_labels(spark, data_dir))
    sources = labels.groupBy("clip_id").agg(F.min("source_id").alias("source_id"))
    top = majority(labels, "clip_id", "predicted_label")
    return top.join(sources, "clip_id").select(
        "clip_id",
        "source_id",
        F.col("n").alias("n_frames"),
        F.col("predicted_label").alias("label"),
        (F.col("n_agree") / F.col("n")).alias("share"),
    )


# ----------------------------------------------------------- reviews


def normalised_reviews(reviews: DataFrame, class_folders: DataFrame) -> DataFrame:
    """Distinct reviews with `norm_label` (trimmed, lower-cased) and `usable`
    (it names a known class)."""
    labels = class_folders.select(F.col("label").alias("_class")).distinct()
    norm = F.lower(F.regexp_replace(F.col("label"), r"^\s+|\s+$", ""))
    distinct = reviews.dropDuplicates(["review_id"]).withColumn("norm_label", norm)
    joined = distinct.join(labels, F.col("norm_label") == F.col("_class"), "left")
    return joined.withColumn("usable", F.col("_class").isNotNull()).drop("_class")


def truth_from(normalised: DataFrame) -> DataFrame:
    """Majority class per frame from normalised reviews (see :func:`normalised_reviews`)."""
    top = majority(normalised.where("usable"), "frame_id", "norm_label")
    return top.select(
        "frame_id",
        F.col("norm_label").alias("label"),
        F.col("n").alias("n_reviews"),
        "n_agree",
        (F.col("n_labels") > 1).alias("conflict"),
    )


def ground_truth(reviews: DataFrame, class_folders: DataFrame) -> DataFrame:
    """One reviewed class per frame from normalised, de-duplicated reviews (majority wins)."""
    return truth_from(normalised_reviews(reviews, class_folders))


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "frame_reviews")


def _class_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_folders")


def frame_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reviewed class per frame from the review table."""
    return ground_truth(_reviews(spark, data_dir), _class_folders(spark, data_dir))


def review_queue(labelled: DataFrame, truth: DataFrame, per_camera: int = 5) -> DataFrame:
    """The frames to review next: per camera those with the least margin, at most one of each clip.

    Frames with a reviewed class in `truth` need no further review.
    """
    open_frames = labelled.join(truth.select("frame_id"), "frame_id", "left_anti").where("margin is not null")
    # Frames of a clip look alike, so one speaks for all. The least one is found before rows are shuffled.
    least = open_frames.groupBy("source_id", "clip_id").agg(F.min(F.struct("margin", "frame_id", "predicted_label")).alias("_f"))
    clips = least.select("source_id", "clip_id", "_f.*")
    return D.first_per_group(clips, "source_id", ["margin", "frame_id"], per_camera)


def frame_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camera, the five unreviewed frames from different clips that the classifier is least sure of."""
    queue = review_queue(_frame_labels(spark, data_dir), frame_ground_truth(spark, data_dir))
    return queue.select("source_id", "rank", "frame_id", "clip_id", "predicted_label", "margin")


def frame_review_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of frame labels against reviewed classes."""
    truth = frame_ground_truth(spark, data_dir).select("frame_id", F.col("label").alias("actual"))
    predicted = frame_nearest_centroid(spark, data_dir).select(
        "frame_id", F.col("predicted_label").alias("predicted")
    )
    return E.confusion_matrix(truth.join(predicted, "frame_id"))


def reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: usable reviews, agreement with the frame majority, unusable reviews."""
    # Normalised once; the ground truth is derived from the same rows.
    reviews = cut_lineage(normalised_reviews(_reviews(spark, data_dir), _class_folders(spark, data_dir)))
    truth = truth_from(reviews).select("frame_id", F.col("label").alias("_truth"))
    joined = reviews.join(truth, "frame_id", "left")
    agg = joined.groupBy("reviewer").agg(
        F.sum(F.col("usable").cast("long")).alias("n_reviews"),
        F.sum((F.col("usable") & (F.col("norm_label") == F.col("_truth"))).cast("long")).alias("n_agree"),
        F.sum((~F.col("usable")).cast("long")).alias("n_unusable"),
    )
    return agg.where(F.col("n_reviews") > 0).select(
        "reviewer",
        "n_reviews",
        F.coalesce(F.col("n_agree"), F.lit(0)).alias("n_agree"),
        (F.col("n_agree") / F.col("n_reviews")).alias("share"),
        "n_unusable",
    )


def compare_with_reviews(images: DataFrame, frames: DataFrame, out_dir: str) -> DataFrame:
    """Does training on reviewed frames help to classify frames?

    `images` are labelled image embeddings, `frames` labelled frame embeddings
    with their clip. Whole clips go to training or test. One forest is fitted
    on the images, one on images and training frames; both score the test
    frames. The second is saved in `out_dir/model`.
    """
    frames = D.with_split(frames.select("clip_id", "label", "embedding"), ["clip_id"])
    rows = images.select("label", "embedding", F.lit("images").alias("split")).unionByName(
        frames.select("label", "embedding", "split")
    )
    data = cut_lineage(M.with_features(rows).drop("embedding"))
    indexer = fit_indexer(data)
    test = data.where(F.col("split") == "test")
    report = []
    for name, splits in (("images", ["images"]), ("images_and_reviews", ["images", "train"])):
        train = data.where(F.col("split").isin(splits))
        model = M.fit(train, indexer, M.RANDOM_FOREST)
        n_test, n_correct = (
            M.score(model, test, with_probability=False)
            .select(F.count(F.lit(1)), F.count_if(F.col(M.PREDICTED) == F.col("label")))
            .first()
        )
        report.append((name, train.count(), n_test, n_correct, n_correct / n_test if n_test else None))
    model.write().overwrite().save(posixpath.join(out_dir, "model"))
    return images.sparkSession.createDataFrame(
        report, "training_set string, n_train long, n_test long, n_correct long, accuracy double"
    )


def retrain_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on reviewed frames of a forest trained without and with other reviewed frames."""
    truth = frame_ground_truth(spark, data_dir).select("frame_id", "label")
    # Only reviewed frames are embedded.
    reviewed = _frames(spark, data_dir).join(truth.select("frame_id"), "frame_id", "left_semi")
    frames = embed_frames(reviewed).join(truth, "frame_id")
    return compare_with_reviews(_image_features(spark, data_dir), frames, run_dir(spark, "retrain_with_reviews"))


def frame_embedding_onnx(spark: SparkSession, data_dir: str, network: str = "scene512") -> DataFrame:
    """Every distinct decodable frame embedded with an exported network of the model table."""
    model = EMB.read_network(read_table(spark, data_dir, "embedding_models"), network)
    return embed_frames(_frames(spark, data_dir), model).select(
        "frame_id", "source_id", "clip_id", "frame_no", "embedding"
    )


# ------------------------------------------------------- camera health


def frame_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camera: distinct frames and approximate 50th, 90th and 99th percentile arrival delay."""
    frames = (
        _frames(spark, data_dir)
        .select("frame_id", "source_id", FR.lag_seconds().alias("lag"))
        .dropDuplicates(["frame_id"])
    )
    return frames.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], 10000).alias("_q"),
    ).select(
        "source_id", "n_frames", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def source_frame_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camera: deliveries, frames, repeats, clips, invalid and late frames, capture span."""
    frames = _frames(spark, data_dir).select(
        "frame_id",
        "source_id",
        "clip_id",
        "captured_at",
        (~FR.is_decodable()).alias("_invalid"),
        (FR.lag_seconds() > LATE_SECONDS).alias("_late"),
    )
    # One row per frame first (copies are identical), then per camera.
    per_frame = frames.groupBy("frame_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("source_id").alias("source_id"),
        F.first("clip_id").alias("clip_id"),
        F.first("captured_at").alias("captured_at"),
        F.max("_invalid").alias("_invalid"),
        F.max("_late").alias("_late"),
    )
    per_source = per_frame.groupBy("source_id").agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_frames"),
        F.countDistinct("clip_id").alias("n_clips"),
        F.sum(F.col("_invalid").cast("long")).alias("n_invalid"),
        F.sum(F.col("_late").cast("long")).alias("n_late"),
        F.min("captured_at").alias("first_capture"),
        F.max("captured_at").alias("last_capture"),
    )
    sources = read_table(spark, data_dir, "video_sources").select("source_id", "name")
    joined = sources.join(per_source, "source_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "source_id",
        "name",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("n_frames", zero).alias("n_frames"),
        (F.coalesce("n_rows", zero) - F.coalesce("n_frames", zero)).alias("n_repeated"),
        F.coalesce("n_clips", zero).alias("n_clips"),
        F.coalesce("n_invalid", zero).alias("n_invalid"),
        F.coalesce("n_late", zero).alias("n_late"),
        "first_capture",
        "last_capture",
    )


# ------------------------------------------------ reference SQL (DuckDB)
# Plain SQL statements of what some of these jobs return, over the input
# tables registered as views under their own names. Tests run them with
# DuckDB and compare.

_DISTINCT_REVIEWS_SQL = """
reviews AS (
    SELECT DISTINCT ON (review_id) review_id, frame_id, reviewer, label FROM frame_reviews
),
flagged AS (
    SELECT r.*, lower(regexp_replace(r.label, '^\\s+|\\s+$', '', 'g')) AS norm_label,
           coalesce(lower(regexp_replace(r.label, '^\\s+|\\s+$', '', 'g'))
                    IN (SELECT label FROM class_folders), false) AS usable
    FROM reviews r
),
label_counts AS (
    SELECT frame_id, norm_label, count(*) AS n FROM flagged WHERE usable GROUP BY frame_id, norm_label
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY frame_id ORDER BY n DESC, norm_label) AS rk,
           sum(n) OVER (PARTITION BY frame_id) AS total,
           count(*) OVER (PARTITION BY frame_id) AS n_labels
    FROM label_counts
),
truth AS (
    SELECT frame_id, norm_label AS label, total AS n_reviews, n AS n_agree, n_labels > 1 AS conflict
    FROM ranked WHERE rk = 1
)
"""

FRAME_GROUND_TRUTH_SQL = "WITH " + _DISTINCT_REVIEWS_SQL + """
SELECT frame_id, label, n_reviews, n_agree, conflict FROM truth
"""

REVIEWER_AGREEMENT_SQL = "WITH " + _DISTINCT_REVIEWS_SQL + """
SELECT f.reviewer,
       sum(CASE WHEN f.usable THEN 1 ELSE 0 END) AS n_reviews,
       sum(CASE WHEN f.usable AND f.norm_label = t.label THEN 1 ELSE 0 END) AS n_agree,
       sum(CASE WHEN f.usable AND f.norm_label = t.label THEN 1 ELSE 0 END)::DOUBLE
           / sum(CASE WHEN f.usable THEN 1 ELSE 0 END) AS share,
       sum(CASE WHEN f.usable THEN 0 ELSE 1 END) AS n_unusable
FROM flagged f LEFT JOIN truth t ON f.frame_id = t.frame_id
GROUP BY f.reviewer
HAVING sum(CASE WHEN f.usable THEN 1 ELSE 0 END) > 0
"""

_FRAME_CHECKS_SQL = """
frames AS (
    SELECT DISTINCT ON (frame_id) * FROM video_frames
),
checked AS (
    SELECT *,
           coalesce(image IS NOT NULL AND image.height >= 1 AND image.width >= 1
                    AND image.nChannels IN (1, 3)
                    AND octet_length(image.data) = image.height * image.width * image.nChannels,
                    false) AS decodable,
           (epoch_us(received_at) - epoch_us(captured_at)) / 1e6 AS lag_seconds
    FROM frames
)
"""

SOURCE_FRAME_SUMMARY_SQL = "WITH " + _FRAME_CHECKS_SQL + """,
delivered AS (SELECT source_id, count(*) AS n_rows FROM video_frames GROUP BY source_id),
per_source AS (
    SELECT source_id,
           count(*) AS n_frames,
           count(DISTINCT clip_id) AS n_clips,
           sum(CASE WHEN decodable THEN 0 ELSE 1 END) AS n_invalid,
           sum(CASE WHEN lag_seconds > 3600 THEN 1 ELSE 0 END) AS n_late,
           min(captured_at) AS first_capture,
           max(captured_at) AS last_capture
    FROM checked GROUP BY source_id
)
SELECT s.source_id, s.name,
       coalesce(d.n_rows, 0) AS n_rows,
       coalesce(p.n_frames, 0) AS n_frames,
       coalesce(d.n_rows, 0) - coalesce(p.n_frames, 0) AS n_repeated,
       coalesce(p.n_clips, 0) AS n_clips,
       coalesce(p.n_invalid, 0) AS n_invalid,
       coalesce(p.n_late, 0) AS n_late,
       p.first_capture, p.last_capture
FROM video_sources s
LEFT JOIN delivered d ON s.source_id = d.source_id
LEFT JOIN per_source p ON s.source_id = p.source_id
"""

FRAME_STREAM_INGEST_SQL = "WITH " + _FRAME_CHECKS_SQL + """
SELECT frame_id, source_id, clip_id, frame_no, captured_at, received_at, lag_seconds,
       image.height AS height, image.width AS width, image.nChannels AS n_channels
FROM checked
WHERE decodable AND source_id IN (SELECT source_id FROM video_sources)
"""

CHANNEL_REORDER_SQL = """
WITH frames AS (
    SELECT DISTINCT ON (frame_id) frame_id, image.height AS h, image.width AS w, hex(image.data) AS hx
    FROM video_frames
    WHERE image IS NOT NULL AND image.nChannels = 3 AND image.height >= 1 AND image.width >= 1
      AND octet_length(image.data) = image.height * image.width * 3
),
pixel_bytes AS (
    SELECT frame_id,
           list_transform(range(h * w * 3), lambda i: ('0x' || substr(hx, 2 * i + 1, 2))::INTEGER) AS v
    FROM frames
)
SELECT frame_id,
       list_sum(list_filter(v, lambda x, i: (i - 1) % 3 = 2)) AS r_sum,
       list_sum(list_filter(v, lambda x, i: (i - 1) % 3 = 1)) AS g_sum,
       list_sum(list_filter(v, lambda x, i: (i - 1) % 3 = 0)) AS b_sum,
       [v[3], v[2], v[1]] AS first_rgb
FROM pixel_bytes
"""

# One stand-in embedding value: the normalised mean of one channel over one
# image quadrant, 0 when the quadrant is empty. Grey frames use their one
# byte for every channel; colour frames are stored blue, green, red.
_QUADRANT_MEAN_SQL = (
    "coalesce((list_avg(list_transform("
    "list_filter(range(h * w), lambda p: (p // w < h // 2) = {top} AND (p % w < w // 2) = {left}), "
    "lambda p: v[1 + CASE WHEN c = 1 THEN p ELSE p * 3 + {offset} END])) / 255.0 - {mean}) / {std}, 0.0)"
)
# Channel normalisation: means and standard deviations of red, green, blue.
_CHANNEL_MEAN = (0.485, 0.456, 0.406)
_CHANNEL_STD = (0.229, 0.224, 0.225)

FRAME_EMBEDDING_SQL = """
WITH frames AS (
    SELECT DISTINCT ON (frame_id) frame_id, source_id, clip_id, frame_no,
           image.height AS h, image.width AS w, image.nChannels AS c, hex(image.data) AS hx
    FROM video_frames
    WHERE image IS NOT NULL AND image.height >= 1 AND image.width >= 1 AND image.nChannels IN (1, 3)
      AND octet_length(image.data) = image.height * image.width * image.nChannels
),
pixel_bytes AS (
    SELECT *, list_transform(range(h * w * c), lambda i: ('0x' || substr(hx, 2 * i + 1, 2))::INTEGER) AS v
    FROM frames
)
SELECT frame_id, source_id, clip_id, frame_no, [
""" + ",\n".join(
    _QUADRANT_MEAN_SQL.format(
        top=top, left=left, offset=2 - channel, mean=_CHANNEL_MEAN[channel], std=_CHANNEL_STD[channel]
    )
    for top, left in (("true", "true"), ("true", "false"), ("false", "true"), ("false", "false"))
    for channel in range(3)
) + """
] AS embedding
FROM pixel_bytes
"""

CONSECUTIVE_FRAME_SIMILARITY_SQL = """
WITH embedded AS (""" + FRAME_EMBEDDING_SQL + """),
paired AS (
    SELECT clip_id, frame_no, embedding,
           lag(frame_no) OVER (PARTITION BY clip_id ORDER BY frame_no) AS prev_frame_no,
           lag(embedding) OVER (PARTITION BY clip_id ORDER BY frame_no) AS prev
    FROM embedded
)
SELECT clip_id, frame_no, prev_frame_no,
       list_dot_product(embedding, prev)
           / (greatest(sqrt(list_dot_product(embedding, embedding)), 1e-6)
              * greatest(sqrt(list_dot_product(prev, prev)), 1e-6)) AS cosine
FROM paired
WHERE prev_frame_no IS NOT NULL
"""
