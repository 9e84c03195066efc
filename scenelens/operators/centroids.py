"""Class centroids and the nearest-centroid classifier.

Centroids are fitted with one distributed aggregation (MLlib's vector
`Summarizer`, which combines partial means before the shuffle, so a class
holding a third of all rows costs nothing extra). The fitted model holds
one mean vector per class -- like an MLlib model it is small and lives with
the job -- and scoring is a map-only, Arrow-batched NumPy step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenelens.functions import vectors as V
from scenelens.session import ship_package

# Distances are rounded to this many decimals before the nearest is chosen,
# so ties between near-equal centroids resolve by label text.
DISTANCE_DECIMALS = 9


def centroid_table(df: DataFrame, label_col: str = "label", vec_col: str = "embedding") -> DataFrame:
    """(label, centroid array<double>, n) with one distributed aggregation."""
    return (
        df.select(label_col, V.to_vector(vec_col).alias("_v"))
        .groupBy(label_col)
        .agg(Summarizer.mean(F.col("_v")).alias("_mean"), F.count(F.lit(1)).alias("n"))
        .select(F.col(label_col).alias("label"), V.to_array("_mean").alias("centroid"), "n")
    )


def centroid_long(df: DataFrame, label_col: str = "label", vec_col: str = "embedding") -> DataFrame:
    """(label, dim, mean, n): one row per class and dimension."""
    return centroid_table(df, label_col, vec_col).select(
        "label", F.posexplode("centroid").alias("dim", "mean"), "n"
    ).select("label", F.col("dim").cast("int"), "mean", "n")


def _stack(vectors: pd.Series, width: int) -> np.ndarray:
    """A pandas batch of arrays as an (n, width) float matrix."""
    if len(vectors) == 0:
        return np.zeros((0, width))
    return np.stack(vectors.to_numpy()).astype(np.float64)


@dataclass
class CentroidModel:
    """Fitted class centroids, labels in ascending text order."""

    labels: list[str]
    matrix: np.ndarray
    counts: list[int]

    @classmethod
    def fit(cls, df: DataFrame, label_col: str = "label", vec_col: str = "embedding") -> "CentroidModel":
        return cls.from_table(centroid_table(df, label_col, vec_col))

    @classmethod
    def from_table(cls, centroids: DataFrame) -> "CentroidModel":
        """The model of a :func:`centroid_table`, which has one row per class."""
        rows = sorted(centroids.collect(), key=lambda r: r["label"])
        matrix = np.array([r["centroid"] for r in rows], dtype=np.float64)
        return cls([r["label"] for r in rows], matrix, [r["n"] for r in rows])

    def label_array(self) -> Column:
        """The model's labels as an array literal, aligned with score arrays."""
        return F.array(*[F.lit(x) for x in self.labels])

    def nearest(self, vec_col: str = "embedding") -> Column:
        """struct(predicted_label, distance, margin): least rounded squared distance,
        ties to the smaller label.

        `margin` is how much farther the next class is; it is null if there is none.
        """
        labels, matrix = list(self.labels), self.matrix
        ship_package()

        @F.pandas_udf(
            T.StructType(
                [
                    T.StructField("predicted_label", T.StringType()),
                    T.StructField("distance", T.DoubleType()),
                    T.StructField("margin", T.DoubleType()),
                ]
            )
        )
        def _nearest(vectors: pd.Series) -> pd.DataFrame:
            x = _stack(vectors, matrix.shape[1])
            d = np.empty((len(x), len(labels)))
            for j in range(len(labels)):
                d[:, j] = ((x - matrix[j]) ** 2).sum(axis=1)
            d = np.round(d, DISTANCE_DECIMALS)
            best = np.argmin(d, axis=1)
            least = np.sort(d, axis=1)
            margin = np.round(least[:, 1] - least[:, 0], DISTANCE_DECIMALS) if len(labels) > 1 else None
            return pd.DataFrame(
                {
                    "predicted_label": [labels[i] for i in best],
                    "distance": d[np.arange(len(x)), best],
                    "margin": margin,
                }
            )

        return _nearest(F.col(vec_col))

    def cosines(self, vec_col: str = "embedding", eps: float = V.COSINE_EPS) -> Column:
        """array<double>: cosine to each centroid, in :meth:`label_array` order."""
        matrix = self.matrix
        c_norm = np.maximum(np.linalg.norm(matrix, axis=1), eps)
        ship_package()

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def _cosines(vectors: pd.Series) -> pd.Series:
            x = _stack(vectors, matrix.shape[1])
            x_norm = np.maximum(np.linalg.norm(x, axis=1), eps)
            cos = (x @ matrix.T) / np.outer(x_norm, c_norm)
            return pd.Series(list(cos))

        return _cosines(F.col(vec_col))


def centroid_comparison(model: CentroidModel, vec_col: str = "embedding",
                        label_col: str = "label", eps: float = V.COSINE_EPS) -> Column:
    """struct(own, other, best_label, best) per row, by cosine to centroids.

    own is the cosine to the row's own class centroid (null when the class
    has none), other the highest cosine to any other centroid (null when no
    other class exists), best_label/best the overall highest, ties to the
    smaller label text.
    """
    labels, matrix = list(model.labels), model.matrix
    c_norm = np.maximum(np.linalg.norm(matrix, axis=1), eps)
    position = {label: i for i, label in enumerate(labels)}
    ship_package()

    @F.pandas_udf(
        T.StructType(
            [
                T.StructField("own", T.DoubleType()),
                T.StructField("other", T.DoubleType()),
                T.StructField("best_label", T.StringType()),
                T.StructField("best", T.DoubleType()),
            ]
        )
    )
    def _compare(vectors: pd.Series, own_labels: pd.Series) -> pd.DataFrame:
        x = _stack(vectors, matrix.shape[1])
        x_norm = np.maximum(np.linalg.norm(x, axis=1), eps)
        cos = (x @ matrix.T) / np.outer(x_norm, c_norm)
        best = np.argmax(cos, axis=1)
        own_idx = np.array([position.get(v, -1) for v in own_labels])
        rows = np.arange(len(x))
        own = np.where(own_idx >= 0, cos[rows, np.maximum(own_idx, 0)], np.nan)
        masked = cos.copy()
        masked[rows[own_idx >= 0], own_idx[own_idx >= 0]] = -np.inf
        other = masked.max(axis=1) if len(labels) else np.full(len(x), np.nan)
        other = np.where(np.isfinite(other), other, np.nan)
        return pd.DataFrame(
            {
                "own": own,
                "other": other,
                "best_label": [labels[i] for i in best],
                "best": cos[rows, best],
            }
        )

    return _compare(F.col(vec_col), F.col(label_col))
