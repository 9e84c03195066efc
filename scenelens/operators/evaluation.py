"""Evaluation of prediction tables: accuracy, confusion matrices, per-class
metrics and model comparison.

All of them are aggregations with partial (map-side) combining; only the
aggregated cells leave the executors.
"""

from __future__ import annotations

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelens.session import cut_lineage

# Name of the total row and column of a confusion matrix with margins.
TOTAL = "All"


def accuracy(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: n, n_correct, accuracy (null when there are no rows)."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum((F.col(actual) == F.col(predicted)).cast("long")), F.lit(0)).alias(
            "n_correct"
        ),
    ).withColumn(
        "accuracy", F.when(F.col("n") > 0, F.col("n_correct") / F.col("n")).cast("double")
    )


def evaluator_accuracy(df: DataFrame, label_col: str = "label_index",
                       prediction_col: str = "prediction") -> float:
    """MLlib's accuracy, with the metric named explicitly (its default is F1)."""
    return MulticlassClassificationEvaluator(
        labelCol=label_col, predictionCol=prediction_col, metricName="accuracy"
    ).evaluate(df)


def confusion_counts(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Observed (actual, predicted, n) cells, no zero cells."""
    return df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )


def confusion_matrix(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Zero-filled (actual, predicted, n) over observed axes.

    Rows are the observed actual labels, columns the observed predicted
    labels, so the matrix may not be square.
    """
    cells = cut_lineage(confusion_counts(df, actual, predicted))  # small, and read three times
    # One row per pair of classes is the result itself, so the axes are crossed.
    axes = cells.select("actual").distinct().crossJoin(
        cells.select(F.col("predicted").alias("_predicted")).where("_predicted is not null").distinct()
    ).withColumnRenamed("actual", "_actual")
    same = F.col("actual").eqNullSafe(F.col("_actual")) & (F.col("predicted") == F.col("_predicted"))
    return axes.join(cells, same, "left").select(
        F.col("_actual").alias("actual"), F.col("_predicted").alias("predicted"), F.coalesce("n", F.lit(0)).alias("n")
    )


def confusion_margins(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Observed cells plus row, column and grand totals labelled 'All'."""
    return (
        df.select(F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
        .cube("actual", "predicted")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.grouping("actual").alias("_ga"),
            F.grouping("predicted").alias("_gp"),
        )
        .select(
            F.when(F.col("_ga") == 1, F.lit(TOTAL)).otherwise(F.col("actual")).alias("actual"),
            F.when(F.col("_gp") == 1, F.lit(TOTAL)).otherwise(F.col("predicted")).alias("predicted"),
            "n",
        )
    )


def class_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per label: tp, fp, fn, precision, recall and F1."""
    hit = F.col(actual) == F.col(predicted)
    entries = F.array(
        F.struct(
            F.col(actual).alias("label"),
            hit.cast("long").alias("tp"),
            F.lit(0).cast("long").alias("fp"),
            (~hit).cast("long").alias("fn"),
        ),
        F.struct(
            F.col(predicted).alias("label"),
            F.lit(0).cast("long").alias("tp"),
            (~hit).cast("long").alias("fp"),
            F.lit(0).cast("long").alias("fn"),
        ),
    )
    counts = (
        df.select(F.explode(entries).alias("e"))
        .select("e.*")
        .groupBy("label")
        .agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"))
    )
    precision = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
    recall = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    p, r = F.col("precision"), F.col("recall")
    f1 = F.when(p.isNull() | r.isNull(), F.lit(None)).when(p + r == 0, F.lit(0.0)).otherwise(
        2 * p * r / (p + r)
    )
    return (
        counts.withColumn("precision", precision.cast("double"))
        .withColumn("recall", recall.cast("double"))
        .withColumn("f1", f1.cast("double"))
    )


def compare_models(predictions: DataFrame, n_train: DataFrame, model_col: str = "model",
                   actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row per model: n_train, n_test, n_correct, accuracy.

    `predictions` holds the test predictions of all models tagged by
    `model_col`; `n_train` has one row per model with its training count.
    """
    scored = predictions.groupBy(model_col).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum((F.col(actual) == F.col(predicted)).cast("long")).alias("n_correct"),
    )
    return scored.join(n_train, model_col).select(
        model_col,
        F.col("n_train").cast("long"),
        "n_test",
        "n_correct",
        (F.col("n_correct") / F.col("n_test")).cast("double").alias("accuracy"),
    )
