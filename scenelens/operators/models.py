"""Classifiers as MLlib pipelines: index labels -> classify -> decode.

The label indexer is fitted on all rows before the split (so every test
label is known) and enters the pipeline as a fitted stage. Models are
stock `PipelineModel`s that save, load, and score batches or streams.
"""

from __future__ import annotations

import logging
import warnings

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelens.functions import vectors as V
from scenelens.operators.labels import decoder

log = logging.getLogger(__name__)

DEFAULT_SEED = 42
FEATURES = "features"
LABEL_INDEX = "label_index"
PREDICTED = "predicted_label"

RANDOM_FOREST = "random_forest"
LOGISTIC_REGRESSION = "logistic_regression"
ONE_VS_REST = "one_vs_rest"
BOOSTED_TREES = "boosted_trees"
BOOSTED_ONE_VS_REST = "boosted_one_vs_rest"

# Training rows of one partition of a forest.
ROWS_PER_PARTITION = 10_000


def with_features(df: DataFrame, vec_col: str = "embedding", features_col: str = FEATURES) -> DataFrame:
    """Add the MLlib vector column the classifiers read (JVM-side conversion)."""
    return df.withColumn(features_col, V.to_vector(vec_col))


def classifier(kind: str, seed: int = DEFAULT_SEED, parallelism: int = 4, **params):
    """An unfitted classifier of one of the supported kinds.

    Defaults: random forest of 10 trees; multinomial logistic regression with
    10 iterations, penalty 0.3 and L1 share 0.8; one-vs-rest over unpenalised
    binary logistic models (10 iterations, tolerance 1e-6); boosted trees of
    10 rounds. `params` override the defaults.
    """
    common = dict(labelCol=LABEL_INDEX, featuresCol=FEATURES)
    if kind == RANDOM_FOREST:
        return RandomForestClassifier(**{**common, "numTrees": 10, "seed": seed, **params})
    if kind == LOGISTIC_REGRESSION:
        return LogisticRegression(
            **{**common, "family": "multinomial", "maxIter": 10, "regParam": 0.3, "elasticNetParam": 0.8, **params}
        )
    if kind == ONE_VS_REST:
        base = LogisticRegression(**{"maxIter": 10, "tol": 1e-6, "fitIntercept": True, **params})
        return OneVsRest(classifier=base, parallelism=parallelism, **common)
    if kind == BOOSTED_TREES:
        return GBTClassifier(**{**common, "maxIter": 10, "seed": seed, **params})
    if kind == BOOSTED_ONE_VS_REST:
        base = GBTClassifier(**{"maxIter": 10, "seed": seed, **params})
        return OneVsRest(classifier=base, parallelism=parallelism, **common)
    raise ValueError(f"unknown classifier kind {kind!r}")


def in_fixed_order(train: DataFrame, *columns: str) -> DataFrame:
    """The given columns of the training rows, placed and ordered by their content alone.

    Trees draw their samples partition by partition, so the same rows in other
    places would give another forest.
    """
    parts = train.count() // ROWS_PER_PARTITION + 1
    content = F.xxhash64(V.to_array(FEATURES), *[F.col(c) for c in columns if c != FEATURES])
    return train.select(*columns, content.alias("_content")).repartition(parts, "_content").sortWithinPartitions(
        "_content", *[c for c in columns if c != FEATURES]
    ).drop("_content")


def fit(train: DataFrame, indexer: StringIndexerModel, kind: str, **params) -> PipelineModel:
    """Fit index -> classify -> decode on `train` (which needs `features`).

    A forest depends only on its rows and seed, not on how they are partitioned.
    """
    if kind == RANDOM_FOREST:
        train = in_fixed_order(train, FEATURES, indexer.getInputCol())
    stages = [indexer, classifier(kind, **params), decoder(indexer, "prediction", PREDICTED)]
    return Pipeline(stages=stages).fit(train)


def predicted_probability() -> Column:
    """The model's probability for its predicted class."""
    return F.element_at(
        V.to_array("probability"), F.col("prediction").cast("int") + 1
    )


def score(model: PipelineModel, df: DataFrame, with_probability: bool = True) -> DataFrame:
    """Append `predicted_label` (and `probability` of it, where the model has one).

    The input needs the `features` vector column; a label column is optional.
    """
    out = model.transform(df)
    if with_probability and "probability" in out.columns:
        out = out.withColumn("probability", predicted_probability())
    return out


def classifier_stage(model: PipelineModel):
    return model.stages[1]


def check_logistic_coefficients(model: PipelineModel) -> tuple[int, int]:
    """(n_coefficients, n_nonzero) of a fitted logistic stage; warns when all are 0.

    Strong elastic-net penalties can zero every coefficient, leaving a model
    that predicts one class from the intercepts alone.
    """
    stage = classifier_stage(model)
    if not isinstance(stage, LogisticRegressionModel):
        raise TypeError("not a logistic regression pipeline")
    matrix = stage.coefficientMatrix.toArray()
    n_nonzero = int((matrix != 0).sum())
    if n_nonzero == 0:
        message = "logistic regression model has all coefficients zero; it predicts from intercepts only"
        warnings.warn(message, RuntimeWarning, stacklevel=2)
        log.warning(message)
    return int(matrix.size), n_nonzero


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
