"""Jobs over feature archives: import, validation, splits, label
dictionaries, centroids, nearest-centroid predictions and their evaluation,
and cosine-similarity reports.

Each public function takes a SparkSession and the folder holding the input
tables and returns a DataFrame. Jobs that store results write below the
session's shared folder (see :mod:`scenelens.session`).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenelens.functions import vectors as V
from scenelens.operators import dataset as D
from scenelens.operators import evaluation as E
from scenelens.operators.bounded import broadcast_if_small
from scenelens.operators.centroids import CentroidModel, centroid_comparison, centroid_long, centroid_table
from scenelens.operators.labels import decoder, fit_indexer, label_dictionary
from scenelens.operators.neighbours import coded_top_k_cosine, exact_top_k_cosine
from scenelens.session import cut_lineage, run_dir
from scenelens.sources import archives as A
from scenelens.sources.archive_files import folder_scan
from scenelens.sources.tables import read_table

KEY = ["archive", "label", "position"]

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.StringType()),
    ]
)


# ---------------------------------------------------------------- inputs


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_archives")


def valid_archive_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid archive vectors: (archive, label, position, embedding)."""
    return A.valid_vectors(_archives(spark, data_dir))


def split_archive_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid vectors with the seeded 70/30 hash split."""
    return D.with_split(valid_archive_vectors(spark, data_dir), KEY)


# ------------------------------------------------------- import and store


def write_feature_table(features: DataFrame, path: str) -> None:
    """Store a feature table partitioned by label, replacing earlier contents."""
    features.select("archive", "position", "embedding", "label").write.mode("overwrite").partitionBy(
        "label"
    ).parquet(path)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored feature table with its declared schema."""
    return spark.read.schema(FEATURE_SCHEMA).parquet(path).select(
        "archive", "label", "position", "embedding"
    )


def store_import(scan: DataFrame, out_dir: str) -> DataFrame:
    """Store both outcomes of an archive import in one pass and return the feature table.

    The rows are written once, partitioned by outcome and label:
    `out_dir/table/outcome=valid` is the feature table (partitioned by
    label), `out_dir/table/outcome=quarantine` holds what was set aside with
    archive, member, position and reason. Earlier contents are replaced.
    """
    table = posixpath.join(out_dir, "table")
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    scan.select("archive", "position", "embedding", "reason", outcome.alias("outcome"), "label").write.mode(
        "overwrite"
    ).partitionBy("outcome", "label").parquet(table)
    # Without a valid vector there is no `outcome=valid` folder, so the whole table is read and filtered.
    schema = T.StructType([*FEATURE_SCHEMA, T.StructField("outcome", T.StringType())])
    stored = scan.sparkSession.read.schema(schema).parquet(table)
    return stored.where("outcome = 'valid'").select("archive", "label", "position", "embedding")


def import_archives(spark: SparkSession, archive_df: DataFrame, out_dir: str,
                    width: int = A.EMBEDDING_WIDTH) -> DataFrame:
    """Import a table of archives in one pass over their bytes and return the feature table."""
    return store_import(A.archive_scan(archive_df, width), out_dir)


def import_archive_folder(spark: SparkSession, folder: str, out_dir: str, width: int = A.EMBEDDING_WIDTH) -> DataFrame:
    """Import the archive files below a folder and return the feature table."""
    return store_import(folder_scan(spark, folder, width), out_dir)


def feature_table_path(out_dir: str) -> str:
    """Where :func:`import_archives` keeps the feature table."""
    return posixpath.join(out_dir, "table", "outcome=valid")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """What :func:`import_archives` set aside: archive, member, position, reason."""
    return spark.read.parquet(posixpath.join(out_dir, "table", "outcome=quarantine")).select(
        "archive", F.col("label").alias("member"), "position", "reason"
    )


def import_feature_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every archive into a fresh feature table below the shared folder and return it."""
    return import_archives(spark, _archives(spark, data_dir), run_dir(spark, "import_feature_archives"))


def feature_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid vectors partitioned by label, read them back, compare sets."""
    # Unpacked once; both writes and the comparison read the same rows.
    written = cut_lineage(valid_archive_vectors(spark, data_dir))
    path = posixpath.join(run_dir(spark, "feature_store_roundtrip"), "features")
    write_feature_table(written, path)
    write_feature_table(written, path)  # a second overwrite must change nothing
    back = read_feature_table(spark, path)
    w = written.select(*KEY, V.fingerprint("embedding").alias("_fw"))
    b = back.select(*KEY, V.fingerprint("embedding").alias("_fb"), V.element_sum("embedding").alias("_s"))
    joined = w.join(b, KEY, "full_outer")
    return joined.groupBy("label").agg(
        F.count("_fb").alias("n_rows"),
        F.coalesce(F.sum("_s"), F.lit(0.0)).alias("value_sum"),
        (
            F.sum(
                F.when(
                    F.col("_fw").isNull() | F.col("_fb").isNull() | (F.col("_fw") != F.col("_fb")), 1
                ).otherwise(0)
            )
            == 0
        ).alias("same"),
    )


# ---------------------------------------------------------- validation


def archive_member_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive member with dtype, shape and import status; unreadable archives get one row."""
    return A.archive_members(_archives(spark, data_dir))


def feature_table_validation(spark: SparkSession, data_dir: str, width: int = A.EMBEDDING_WIDTH) -> DataFrame:
    """Per class, rows of importable members that pass or fail the width and finiteness checks."""
    rows = A.archive_rows(_archives(spark, data_dir))
    valid = A.is_valid(width)
    return rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(valid.cast("long")).alias("n_valid"),
        F.sum((F.col("n_values") != width).cast("long")).alias("n_wrong_width"),
        F.sum(((F.col("n_values") == width) & ~F.col("finite")).cast("long")).alias("n_non_finite"),
        F.sum((valid & F.col("zero")).cast("long")).alias("n_zero"),
    )


def archive_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extraction run folder: archives, unreadable ones, valid and invalid vectors, refused members, bytes."""
    table = _archives(spark, data_dir)
    stats = A.archive_stats(table)
    run = F.regexp_extract("archive", r"/([^/]*)/[^/]*$", 1)
    per_archive = stats.join(
        table.select(F.col("path").alias("archive"), "length"), "archive"
    )
    return per_archive.groupBy(run.alias("run")).agg(
        F.count(F.lit(1)).alias("n_archives"),
        F.sum((~F.col("readable")).cast("long")).alias("n_unreadable"),
        F.sum("n_valid").alias("n_valid"),
        F.sum("n_invalid").alias("n_invalid"),
        F.sum("n_refused").cast("long").alias("n_refused"),
        F.sum("length").alias("total_bytes"),
    )


# --------------------------------------------------- data-set operators


def select_classes(spark: SparkSession, data_dir: str, labels=("door", "stairs")) -> DataFrame:
    """Valid vectors of the chosen classes (exact label match) with their width."""
    return D.select_classes(valid_archive_vectors(spark, data_dir), labels).select(
        *KEY, F.size("embedding").alias("width")
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid vector with its hash bucket and train/test assignment (seed 42, 70/30)."""
    return split_archive_vectors(spark, data_dir).select(*KEY, "bucket", "split")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and class, plus one total per split with a null label."""
    return D.split_counts(split_archive_vectors(spark, data_dir).select("label", "split"))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class dictionary over all valid vectors: most frequent first, ties by label text."""
    return label_dictionary(valid_archive_vectors(spark, data_dir))


def class_exemplars(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The first k vectors of each class by archive and position."""
    return D.exemplars(valid_archive_vectors(spark, data_dir).drop("embedding"), k).select(
        "label", "rank", "archive", "position"
    )


def vector_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid vector through an MLlib vector and back, with width, length and exactness."""
    return D.vector_roundtrip(valid_archive_vectors(spark, data_dir))


def per_class_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: rows, archives, zero vectors, length range and mean element."""
    return D.feature_stats(valid_archive_vectors(spark, data_dir))


def class_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: rows with copies kept, distinct vectors and contributing archives."""
    return D.class_union(valid_archive_vectors(spark, data_dir))


def approx_distinct_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: exact rows and a HyperLogLog estimate of distinct vectors."""
    return D.approx_distinct_vectors(valid_archive_vectors(spark, data_dir))


def class_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every dimension per class, one row per class and dimension."""
    return centroid_long(valid_archive_vectors(spark, data_dir))


# -------------------------------------------- nearest-centroid predictions


def nearest_centroid(split: DataFrame) -> DataFrame:
    """Test rows labelled by the nearest training centroid. `split` is read twice, so pass a stored table."""
    model = CentroidModel.fit(split.where(F.col("split") == "train"))
    return (
        split.where(F.col("split") == "test")
        .withColumn("_p", model.nearest("embedding"))
        .select(*KEY, "_p.predicted_label", "_p.distance")
    )


def nearest_centroid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test vector labelled by the nearest training centroid."""
    return nearest_centroid(cut_lineage(split_archive_vectors(spark, data_dir)))


def _evaluated(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_centroid_predictions(spark, data_dir).select(
        F.col("label").alias("actual"), F.col("predicted_label").alias("predicted")
    )


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the nearest-centroid predictions."""
    return E.accuracy(_evaluated(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled confusion matrix of the nearest-centroid predictions."""
    return E.confusion_matrix(_evaluated(spark, data_dir))


def confusion_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells of the nearest-centroid predictions with All totals."""
    return E.confusion_margins(_evaluated(spark, data_dir))


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class precision, recall and F1 of the nearest-centroid predictions."""
    return E.class_metrics(_evaluated(spark, data_dir))


def prediction_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n nearest-centroid predictions in key order, marked correct or not."""
    preds = nearest_centroid_predictions(spark, data_dir)
    return D.preview(preds, KEY, n).select(
        *KEY, "predicted_label", (F.col("predicted_label") == F.col("label")).alias("correct")
    )


def label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index predicted labels with the fitted dictionary, then decode them."""
    # One unpacking feeds both the dictionary (all rows) and the predictions.
    split = cut_lineage(split_archive_vectors(spark, data_dir))
    indexer = fit_indexer(split)
    preds = nearest_centroid(split)
    indexed = indexer.copy().setInputCol("predicted_label").setOutputCol("predicted_index").transform(preds)
    decoded = decoder(indexer, "predicted_index", "_decoded").transform(indexed)
    return decoded.select(*KEY, "predicted_index", F.col("_decoded").alias("predicted_label"))


# ------------------------------------------------------ cosine reports


def _exemplar_vectors(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    return cut_lineage(D.exemplars(valid_archive_vectors(spark, data_dir), k))


def within_class_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector against its class's first exemplar (an equi-join on label
    with one exemplar per class, broadcast after a size check)."""
    rows = cut_lineage(valid_archive_vectors(spark, data_dir))
    first = cut_lineage(D.exemplars(rows, 1)).select(
        F.col("label").alias("_l"),
        F.col("archive").alias("_ea"),
        F.col("position").alias("_ep"),
        F.col("embedding").alias("_ev"),
    )
    joined = rows.join(broadcast_if_small(first), rows["label"] == F.col("_l"))
    return joined.where(
        ~((F.col("archive") == F.col("_ea")) & (F.col("position") == F.col("_ep")))
    ).select("label", "archive", "position", V.cosine("embedding", "_ev").alias("cosine"))


def _exemplar_pairs(ex: DataFrame, same_rank: int | None = None) -> DataFrame:
    a = ex.select(
        F.col("label").alias("label_a"), F.col("rank").alias("rank_a"), F.col("embedding").alias("_va")
    )
    b = ex.select(
        F.col("label").alias("label_b"), F.col("rank").alias("rank_b"), F.col("embedding").alias("_vb")
    )
    cond = F.col("label_a") < F.col("label_b")
    if same_rank is not None:
        a = a.where(F.col("rank_a") == same_rank)
        b = b.where(F.col("rank_b") == same_rank)
    return a.join(broadcast_if_small(b), cond).select(
        "label_a", "rank_a", "label_b", "rank_b", V.cosine("_va", "_vb").alias("cosine")
    )


def cross_class_similarity(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Exemplars of different classes, pairwise (both sides at most k per class)."""
    ex = _exemplar_vectors(spark, data_dir, k)
    return _exemplar_pairs(ex)


def cosine_similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two vectors within each class; first vectors across classes."""
    ex = _exemplar_vectors(spark, data_dir, 2)
    within = (
        ex.groupBy("label")
        .agg(
            F.max(F.when(F.col("rank") == 1, F.col("embedding"))).alias("_va"),
            F.max(F.when(F.col("rank") == 2, F.col("embedding"))).alias("_vb"),
        )
        .where(F.col("_vb").isNotNull())
        .select(
            F.col("label").alias("label_a"),
            F.col("label").alias("label_b"),
            F.lit(1).alias("rank_a"),
            F.lit(2).alias("rank_b"),
            V.cosine("_va", "_vb").alias("cosine"),
        )
    )
    across = _exemplar_pairs(ex, same_rank=1).select(
        "label_a", "label_b", F.col("rank_a").cast("int"), F.col("rank_b").cast("int"), "cosine"
    )
    return within.unionByName(across)


def centroid_similarity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class centroid scored against the fitted centroid model."""
    table = cut_lineage(centroid_table(valid_archive_vectors(spark, data_dir)))
    model = CentroidModel.from_table(table)
    return table.select(
        F.col("label").alias("label_a"),
        F.posexplode(
            F.arrays_zip(model.cosines("centroid").alias("c"), model.label_array().alias("l"))
        ).alias("_i", "_p"),
    ).select("label_a", F.col("_p.l").alias("label_b"), F.col("_p.c").alias("cosine"))


def _compared(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cut_lineage(valid_archive_vectors(spark, data_dir))
    model = CentroidModel.fit(rows)
    return rows.withColumn("_c", centroid_comparison(model)).select("label", "_c.*")


def similarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th/50th/95th percentile of cosine to the own centroid."""
    return _compared(spark, data_dir).groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("own", [0.05, 0.5, 0.95], 10000).alias("_q"),
    ).select(
        "label", "n", F.col("_q")[0].alias("q05"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q95")
    )


def class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: mean cosine to its own centroid and to the nearest other one."""
    return _compared(spark, data_dir).groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("own").alias("mean_own"),
        F.avg("other").alias("mean_other"),
        F.coalesce(F.sum((F.col("other") > F.col("own")).cast("long")), F.lit(0)).alias("n_closer_other"),
    )


QUERY_KEY = ["query_archive", "query_label", "query_position"]
MATCH_KEY = ["match_archive", "match_label", "match_position"]


def _search_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Test vectors as queries and training vectors as candidates of a search."""
    split = cut_lineage(split_archive_vectors(spark, data_dir).select(*KEY, "embedding", "split"))

    def side(name, keys, vector):
        renamed = [F.col(c).alias(k) for c, k in zip(KEY, keys)]
        return split.where(F.col("split") == name).select(*renamed, F.col("embedding").alias(vector))

    return side("test", QUERY_KEY, "embedding"), side("train", MATCH_KEY, "_cv")


def approx_similar_images(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every test vector, about the k training vectors of highest cosine,
    found by short codes of the vectors. The cosines are exact."""
    queries, candidates = _search_sides(spark, data_dir)
    return coded_top_k_cosine(queries, candidates, k, QUERY_KEY, MATCH_KEY, "embedding", "_cv")


def exact_similar_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every test vector, the k training vectors of highest cosine: the
    yardstick for :func:`approx_similar_images`."""
    queries, candidates = _search_sides(spark, data_dir)
    return exact_top_k_cosine(queries, candidates, k, QUERY_KEY, MATCH_KEY, "embedding", "_cv")


def leaked_vectors(split: DataFrame) -> DataFrame:
    """Per label, test vectors that also occur in training.

    Equal vectors meet by a digest of their values. Training rows are first
    reduced to one row per digest, so a vector copied very often costs no more
    than any other: the smallest and largest training label tell whether a
    label other than the test row's own is among them.
    """
    # Adding 0.0 turns -0.0 into 0.0, so both give the same digest.
    digest = F.sha2(F.to_json(F.struct(F.transform("embedding", lambda x: x + F.lit(0.0)).alias("v"))), 256)
    rows = split.select("label", "split", digest.alias("digest"))
    counted = rows.groupBy("digest", "label").agg(
        F.count_if(F.col("split") == "test").alias("n_test"), F.count_if(F.col("split") == "train").alias("n_train")
    )
    trained = counted.where("n_train > 0").groupBy("digest").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    other = (F.col("low") != F.col("label")) | (F.col("high") != F.col("label"))
    return (
        counted.where("n_test > 0")
        .join(trained, "digest", "left")
        .groupBy("label")
        .agg(
            F.sum("n_test").alias("n_test"),
            F.sum(F.when(F.col("low").isNotNull(), F.col("n_test")).otherwise(0)).alias("n_leaked"),
            F.sum(F.when(other, F.col("n_test")).otherwise(0)).alias("n_other_label"),
        )
        .withColumn("leaked_share", F.col("n_leaked") / F.col("n_test"))
    )


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, how many test vectors also occur in training, under any or another label."""
    return leaked_vectors(split_archive_vectors(spark, data_dir))


def archive_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid vectors per extraction run and class, with the class's share of
    its run, to spot a run that lost or over-produced a class."""
    run = F.regexp_extract("archive", r"/([^/]*)/[^/]*$", 1)
    counts = (
        valid_archive_vectors(spark, data_dir)
        .groupBy(run.alias("run"), "label")
        .agg(F.count(F.lit(1)).alias("n_valid"))
    )
    totals = counts.groupBy("run").agg(F.sum("n_valid").alias("_run_total"))
    return counts.join(totals, "run").select(
        "run", "label", "n_valid", (F.col("n_valid") / F.col("_run_total")).alias("share")
    )
