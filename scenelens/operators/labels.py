"""Label dictionaries: class name <-> numeric index, most frequent first."""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_dictionary(df: DataFrame, label_col: str = "label") -> DataFrame:
    """(label, n, label_index): index by count descending, then label text.

    The window runs over one row per class after the aggregation, so its
    single partition holds only the dictionary.
    """
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(label_col).asc())
    return counts.select(
        F.col(label_col).alias("label"),
        "n",
        (F.row_number().over(w) - 1).cast("double").alias("label_index"),
    )


def fit_indexer(
    df: DataFrame, label_col: str = "label", index_col: str = "label_index"
) -> StringIndexerModel:
    """MLlib label indexer with the same order as :func:`label_dictionary`.

    Fit it on all rows before splitting, so every test label is known.
    """
    return StringIndexer(
        inputCol=label_col,
        outputCol=index_col,
        stringOrderType="frequencyDesc",
    ).fit(df)


def decoder(indexer: StringIndexerModel, input_col: str = "prediction",
            output_col: str = "predicted_label") -> IndexToString:
    """Index -> class name with the labels of a fitted indexer."""
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=indexer.labels)

