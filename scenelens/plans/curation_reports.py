"""Jobs that people curate image collections with: a clean training set from
labelled folders, and groups of similar pictures among unlabelled images."""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelens.operators import dataset as D
from scenelens.operators import embedding as EMB
from scenelens.operators import models as M
from scenelens.session import cut_lineage, run_dir
from scenelens.sources import images as I
from scenelens.sources.tables import read_table

TRAINING_SCHEMA = "picture_id string, path string, label string, n_files long, embedding array<double>, split string"
# Runs of k-means from different starts; the best one counts.
RUNS = 8


def store_training_set(files: DataFrame, class_folders: DataFrame, out_dir: str, model=None) -> DataFrame:
    """Store each labelled picture once, with its split, and return the training set.

    Files that show the same picture are one row, under the smallest path.
    `out_dir/pictures` is partitioned by split, so that each can be read alone;
    a picture is in one only. `out_dir/set_aside` lists the files of pictures
    with contradictory labels and those that fail to decode, with a reason.
    """
    scan = EMB.embed_files(I.labelled_files(files, class_folders), model, keep=("label",))
    scan = cut_lineage(scan.select("path", "label", "reason", "picture_id", "embedding"))
    pictures = scan.where("reason is null").groupBy("picture_id").agg(
        F.min(F.struct("path", "label", "embedding")).alias("_first"),
        F.count(F.lit(1)).alias("n_files"),
        (F.min("label") != F.max("label")).alias("_contradictory"),
    )
    clean = pictures.where("not _contradictory").select("picture_id", "_first.*", "n_files")
    clean = D.with_split(clean, ["picture_id"]).drop("bucket")
    clean.write.mode("overwrite").partitionBy("split").parquet(posixpath.join(out_dir, "pictures"))
    contradictory = pictures.where("_contradictory").select("picture_id", F.lit("contradictory_labels").alias("_problem"))
    problem = F.coalesce("reason", "_problem").alias("reason")
    aside = scan.join(contradictory, "picture_id", "left").select("path", "label", "picture_id", problem)
    aside.where("reason is not null").write.mode("overwrite").parquet(posixpath.join(out_dir, "set_aside"))
    return files.sparkSession.read.schema(TRAINING_SCHEMA).parquet(posixpath.join(out_dir, "pictures"))


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every picture of the labelled folders once, unless its labels contradict each other."""
    stored = store_training_set(
        read_table(spark, data_dir, "image_files"), read_table(spark, data_dir, "class_folders"), run_dir(spark, "training-set")
    )
    return stored.select("picture_id", "path", "label", "n_files", "split", "embedding")


def group_vectors(rows: DataFrame, groups: int = 8) -> DataFrame:
    """Divide rows by their `embedding` into groups of similar ones.

    Adds `group_no` (1 is the largest), `n_images`, and `distance`, the squared
    distance to the mean of the group. Equal embeddings share a group. There
    are `groups` groups, or as many as there are different embeddings.
    """
    rows = cut_lineage(rows)
    distinct = cut_lineage(M.with_features(rows.groupBy("embedding").agg(F.count(F.lit(1)).alias("n"))))
    few = distinct.limit(groups + 1).count() <= groups
    if few:
        grouped = distinct.withColumn("_group", F.xxhash64("embedding"))
    else:
        def fit(seed: int):
            means = KMeans(k=groups, featuresCol=M.FEATURES, predictionCol="_group", weightCol="n", seed=seed, maxIter=50)
            return means.fit(distinct)

        with ThreadPoolExecutor(max_workers=4) as pool:
            models = list(pool.map(fit, range(RUNS)))
        # A run may leave groups empty, but then its error is hardly ever the smallest.
        full = [m for m in models if len([n for n in m.summary.clusterSizes if n]) == groups]
        grouped = min(full or models, key=lambda m: m.summary.trainingCost).transform(distinct)
    # Means of the groups as they are, so that distances fit them exactly.
    members = rows.join(grouped.select("embedding", "_group"), "embedding")
    members = cut_lineage(members)
    means = members.select("_group", F.posexplode("embedding").alias("_at", "_x")).groupBy("_group", "_at").agg(F.avg("_x").alias("_mean"))
    centres = means.groupBy("_group").agg(F.sort_array(F.collect_list(F.struct("_at", "_mean"))).alias("_centre"))
    sizes = members.groupBy("_group").agg(F.count(F.lit(1)).alias("n_images"))
    ranked = sizes.orderBy(F.desc("n_images"), "_group").collect()  # one row per group
    numbers = rows.sparkSession.createDataFrame(
        [(row["_group"], no, row["n_images"]) for no, row in enumerate(ranked, 1)], "_group long, group_no int, n_images long"
    )
    gaps = F.zip_with("embedding", "_centre", lambda x, centre: (x - centre["_mean"]) * (x - centre["_mean"]))
    distance = F.round(F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x), 9)
    return members.join(centres, "_group").join(numbers, "_group").withColumn("distance", distance).drop("_group", "_centre")


def group_new_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images outside the class folders in eight groups of similar pictures."""
    files, folders = (read_table(spark, data_dir, name) for name in ("image_files", "class_folders"))
    unlabelled = files.join(folders, I.folder_of("path") == F.col("folder"), "left_anti")
    images = I.decodable(EMB.embed_files(unlabelled)).select("path", "embedding")
    return group_vectors(images).select("path", "group_no", "n_images", "distance")
