"""Training and scoring jobs over archive vectors.

All models of a comparison train on the same hash-split training rows and
score the same test rows. Shared training data is stored once and
read back from the shared folder.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelens.functions import vectors as V
from scenelens.operators import dataset as D
from scenelens.operators import evaluation as E
from scenelens.operators import models as M
from scenelens.operators.labels import fit_indexer
from scenelens.plans.archive_reports import KEY, split_archive_vectors
from scenelens.session import cut_lineage, run_dir
from scenelens.sources.archives import valid_vectors
from scenelens.sources.tables import read_table

MODEL_KINDS = (M.RANDOM_FOREST, M.LOGISTIC_REGRESSION, M.ONE_VS_REST)


def prepare(split: DataFrame):
    """(train, test, indexer) with feature vectors; the indexer sees all rows."""
    data = cut_lineage(M.with_features(split).drop("embedding"))
    indexer = fit_indexer(data)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    return train, test, indexer


def _prepared(spark: SparkSession, data_dir: str):
    return prepare(split_archive_vectors(spark, data_dir))


def _predict(spark: SparkSession, data_dir: str, kind: str, with_probability: bool) -> DataFrame:
    train, test, indexer = _prepared(spark, data_dir)
    model = M.fit(train, indexer, kind)
    scored = M.score(model, test)
    cols = [*KEY, M.PREDICTED] + (["probability"] if with_probability else [])
    return scored.select(*cols)


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest of 10 trees fitted on the training split; every test vector with its prediction."""
    return _predict(spark, data_dir, M.RANDOM_FOREST, True)


def logistic_regression_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net multinomial logistic model; every test vector with its prediction."""
    return _predict(spark, data_dir, M.LOGISTIC_REGRESSION, True)


def one_vs_rest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One binary logistic model per class; every test vector with the winning class."""
    return _predict(spark, data_dir, M.ONE_VS_REST, False)


def boosted_trees_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted-tree model per class; every test vector with the winning class."""
    return _predict(spark, data_dir, M.BOOSTED_ONE_VS_REST, False)


def margins_by_model(predictions: DataFrame) -> DataFrame:
    """Confusion cells and 'All' totals per model, in one grouping-sets pass."""
    grouped = predictions.select("model", "actual", "predicted").groupingSets(
        [["model", "actual", "predicted"], ["model", "actual"], ["model", "predicted"], ["model"]],
        "model",
        "actual",
        "predicted",
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.grouping("actual").alias("_ga"),
        F.grouping("predicted").alias("_gp"),
    )
    return grouped.select(
        "model",
        F.when(F.col("_ga") == 1, F.lit(E.TOTAL)).otherwise(F.col("actual")).alias("actual"),
        F.when(F.col("_gp") == 1, F.lit(E.TOTAL)).otherwise(F.col("predicted")).alias("predicted"),
        "n",
    )


def fit_and_score_all(train: DataFrame, test: DataFrame, indexer, kinds=MODEL_KINDS):
    """Fit each kind on `train`; return (models, tagged test predictions).

    The fits are independent Spark jobs, so they are submitted together from
    driver threads and share the cluster instead of waiting for each other.
    """
    with ThreadPoolExecutor(max_workers=len(kinds)) as pool:
        fitted = list(pool.map(lambda kind: M.fit(train, indexer, kind), kinds))
    models = dict(zip(kinds, fitted))
    scored = [
        M.score(models[kind], test, with_probability=False).select(
            F.lit(kind).alias("model"),
            F.col("label").alias("actual"),
            F.col(M.PREDICTED).alias("predicted"),
        )
        for kind in kinds
    ]
    predictions = scored[0]
    for more in scored[1:]:
        predictions = predictions.unionByName(more)
    return models, predictions


def model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells with All totals for each compared model on the shared test split."""
    train, test, indexer = _prepared(spark, data_dir)
    _, predictions = fit_and_score_all(train, test, indexer)
    return margins_by_model(predictions)


def train_and_compare(train: DataFrame, test: DataFrame, indexer, out_dir: str | None = None,
                      kinds=MODEL_KINDS) -> DataFrame:
    """Fit every kind on one split and report accuracy side by side.

    With `out_dir`, each fitted model is saved to `out_dir/models/<kind>` and
    the confusion matrices with totals to `out_dir/confusion`. A logistic
    model whose coefficients are all zero raises a warning.
    """
    models, predictions = fit_and_score_all(train, test, indexer, kinds)
    if M.LOGISTIC_REGRESSION in models:
        M.check_logistic_coefficients(models[M.LOGISTIC_REGRESSION])
    predictions = cut_lineage(predictions)
    if out_dir:
        def save(kind):
            models[kind].write().overwrite().save(posixpath.join(out_dir, "models", kind))

        with ThreadPoolExecutor(max_workers=len(models)) as pool:
            list(pool.map(save, models))
        margins_by_model(predictions).write.mode("overwrite").parquet(posixpath.join(out_dir, "confusion"))
    n_train = train.count()
    spark = train.sparkSession
    counts = spark.createDataFrame([(k, n_train) for k in kinds], "model string, n_train bigint")
    return E.compare_models(predictions, counts)


def check_width(features: DataFrame, width: int = 512) -> None:
    """Fail unless every vector of a feature table has `width` values."""
    widths = sorted(r.w for r in features.select(F.size("embedding").alias("w")).distinct().collect())
    if widths not in ([], [width]):
        raise ValueError(f"feature table holds vectors of widths {widths}, expected {width}")


def train_compare_from_archives(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Import archives into a feature table, read it back with its declared
    schema, check vector widths, then train and compare the three models.

    Models, confusion matrices and the accuracy report land in `out_dir`.
    """
    from scenelens.plans.archive_reports import _archives, import_archives

    stored = import_archives(spark, _archives(spark, data_dir), posixpath.join(out_dir, "import"))
    check_width(stored)
    train, test, indexer = prepare(D.with_split(stored, KEY))
    report = train_and_compare(train, test, indexer, out_dir)
    report.write.mode("overwrite").parquet(posixpath.join(out_dir, "accuracy"))
    return spark.read.parquet(posixpath.join(out_dir, "accuracy"))


def train_compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import, train the three models on one split, store them and report their accuracy."""
    return train_compare_from_archives(spark, data_dir, run_dir(spark, "train_compare_classifiers"))


def logistic_coefficient_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero coefficients of the elastic-net model, warning when all are zero."""
    train, test, indexer = _prepared(spark, data_dir)
    model = M.fit(train, indexer, M.LOGISTIC_REGRESSION)
    n_coefficients, n_nonzero = M.check_logistic_coefficients(model)
    predicted = M.score(model, test).agg(F.countDistinct(M.PREDICTED).alias("n_predicted_labels"))
    return predicted.select(
        F.lit(len(indexer.labels)).cast("long").alias("n_labels"),
        F.lit(n_coefficients).cast("long").alias("n_coefficients"),
        F.lit(n_nonzero).cast("long").alias("n_nonzero"),
        "n_predicted_labels",
        F.lit(n_nonzero == 0).alias("all_zero"),
    )


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted forest, load it back, and check both score alike."""
    train, test, indexer = _prepared(spark, data_dir)
    model = M.fit(train, indexer, M.RANDOM_FOREST)
    path = posixpath.join(run_dir(spark, "model_save_load"), "random_forest")
    model.write().overwrite().save(path)
    loaded = M.load(path)
    mem = model.transform(test).select(
        *KEY,
        F.col(M.PREDICTED).alias("_p_mem"),
        F.col("probability").alias("_prob_mem"),
    )
    disk = loaded.transform(test).select(
        *KEY, F.col(M.PREDICTED).alias(M.PREDICTED), F.col("probability").alias("_prob_disk")
    )
    both = disk.join(mem, KEY)
    same = (F.col(M.PREDICTED) == F.col("_p_mem")) & (
        V.to_array("_prob_disk") == V.to_array("_prob_mem")
    )
    return both.select(*KEY, M.PREDICTED, same.alias("same"))


def train_boosted_trees_binary(spark: SparkSession, data_dir: str, labels=("door", "face")) -> DataFrame:
    """Boosted trees on door and face vectors; held-out accuracy, or an error for other class counts."""
    split = split_archive_vectors(spark, data_dir).where(F.col("label").isin(list(labels)))
    return boosted_binary(split, run_dir(spark, "train_boosted_trees_binary"))


def boosted_binary(split: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Fit two-class boosted trees on a split table and report test accuracy.

    Raises ValueError naming the class count unless exactly two remain.
    """
    data = cut_lineage(M.with_features(split))
    n_labels = data.select("label").distinct().count()
    if n_labels != 2:
        raise ValueError(f"boosted trees need exactly 2 classes, got {n_labels}")
    indexer = fit_indexer(data)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    model = M.fit(train, indexer, M.BOOSTED_TREES)
    predictions = M.score(model, test, with_probability=False).select(
        *KEY, F.col("label").alias("actual"), F.col(M.PREDICTED).alias("predicted")
    )
    if out_dir:
        predictions.write.mode("overwrite").parquet(posixpath.join(out_dir, "test_predictions"))
    n_train = train.count()
    return E.accuracy(predictions).select(
        F.lit(n_train).cast("long").alias("n_train"),
        F.col("n").alias("n_test"),
        "n_correct",
        "accuracy",
    )


PENALTIES = (0.3, 0.03, 0.003)
L1_SHARES = (0.8, 0.0)


def tune_logistic(split: DataFrame, out_dir: str, penalties=PENALTIES, l1_shares=L1_SHARES, folds: int = 3) -> DataFrame:
    """Cross-validate the logistic model's penalty on the training rows of a split table.

    A row's fold is its hash bucket modulo `folds`, so folds don't depend on
    partitioning. The setting with the most correct rows (then the larger
    penalty, then the larger L1 share) is fitted again on all training rows,
    saved in `out_dir/model` and measured on the test rows.
    """
    train, test, indexer = prepare(split)
    settings = [(penalty, share) for penalty in penalties for share in l1_shares]
    fold = F.col("bucket") % folds

    def fitted(rows, setting):
        return M.fit(rows, indexer, M.LOGISTIC_REGRESSION, regParam=setting[0], elasticNetParam=setting[1])

    def correct(model, rows):
        predictions = M.score(model, rows, with_probability=False)
        return predictions.select(F.count_if(F.col(M.PREDICTED) == F.col("label"))).first()[0]

    def validate(run):
        setting, left_out = run
        return correct(fitted(train.where(fold != left_out), setting), train.where(fold == left_out))

    # The fits are independent jobs and share the cluster.
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(validate, [(setting, k) for setting in settings for k in range(folds)]))
    n_correct = {setting: sum(counts[i * folds : (i + 1) * folds]) for i, setting in enumerate(settings)}
    best = max(settings, key=lambda setting: (n_correct[setting], *setting))
    model = fitted(train, best)
    model.write().overwrite().save(posixpath.join(out_dir, "model"))
    n_train, n_test = train.count(), test.count()
    test_accuracy = correct(model, test) / n_test if n_test else None
    rows = [
        (*setting, n_train, n, n / n_train, setting == best, test_accuracy if setting == best else None)
        for setting, n in n_correct.items()
    ]
    return split.sparkSession.createDataFrame(
        rows,
        "penalty double, l1_share double, n_scored long, n_correct long, cv_accuracy double, best boolean, "
        "test_accuracy double",
    )


def tune_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of each penalty setting; the best model is saved and tested."""
    return tune_logistic(split_archive_vectors(spark, data_dir), run_dir(spark, "tune_logistic_regression"))


def retraining_by_month(vectors: DataFrame) -> DataFrame:
    """How a forest trained once and one trained anew do on each later month.

    `vectors` has `month`, `label` and `embedding`. One forest is fitted on the
    earliest month alone, and for every later month another one on all months
    before it. Both score all vectors of that month; labels that training lacks
    count as wrong. Fits run month by month, of which there are few.
    """
    data = cut_lineage(M.with_features(vectors).select("month", "label", M.FEATURES))
    sizes = {row["month"]: row["count"] for row in data.groupBy("month").count().collect()}
    months = sorted(sizes)

    def fitted(train: DataFrame):
        return M.fit(train, fit_indexer(train), M.RANDOM_FOREST)

    def accuracy(model, test: DataFrame) -> float:
        scored = M.score(model, test.withColumnRenamed("label", "actual"), with_probability=False)
        return scored.agg(F.avg((F.col(M.PREDICTED) == F.col("actual")).cast("int"))).first()[0]

    report, first = [], None
    for i, month in enumerate(months[1:], 1):
        test = data.where(F.col("month") == F.lit(month))
        retrained = fitted(data.where(F.col("month") < F.lit(month)))
        first = first or retrained  # before the second month there is only the first
        n_train = sum(sizes[m] for m in months[:i])
        report.append((month, n_train, sizes[month], accuracy(first, test), accuracy(retrained, test)))
    return vectors.sparkSession.createDataFrame(
        report, "month date, n_train long, n_test long, first_accuracy double, retrained_accuracy double"
    )


def first_copies(archives: DataFrame) -> DataFrame:
    """Archives without those whose content another one had earlier; ties go to the smallest path."""
    content = F.sha2("content", 256)
    firsts = archives.groupBy(content).agg(F.min(F.struct("written_at", "path")).alias("_first"))
    return archives.join(firsts.select("_first.path"), "path", "left_semi")


def retraining_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month of new archives, the accuracy of the first forest and of one trained on all earlier months."""
    archives = first_copies(read_table(spark, data_dir, "feature_archives"))
    dated = archives.select(F.col("path").alias("archive"), F.trunc(F.to_date("written_at"), "month").alias("month"))
    return retraining_by_month(valid_vectors(archives).join(dated, "archive"))
