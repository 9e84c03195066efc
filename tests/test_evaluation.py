"""Evaluation operators against pandas on made-up predictions."""

import numpy as np
import pandas as pd
import pytest

from scenelens.operators import evaluation as E


@pytest.fixture(scope="module")
def predictions(spark):
    rng = np.random.default_rng(3)
    actual = rng.choice(["door", "face", "stairs", "All?"], size=200)
    predicted = rng.choice(["door", "face", "pedestrian"], size=200)
    pdf = pd.DataFrame({"actual": actual, "predicted": predicted})
    return spark.createDataFrame(pdf), pdf


def test_confusion_matrix_zero_filled(predictions):
    df, pdf = predictions
    got = {(r.actual, r.predicted): r.n for r in E.confusion_matrix(df).collect()}
    table = pd.crosstab(pdf.actual, pdf.predicted)
    expected = {(a, p): int(table.loc[a, p]) for a in table.index for p in table.columns}
    assert got == expected
    assert sum(got.values()) == len(pdf)


def test_margins(predictions):
    df, pdf = predictions
    got = {(r.actual, r.predicted): r.n for r in E.confusion_margins(df).collect()}
    table = pd.crosstab(pdf.actual, pdf.predicted, margins=True)
    for a in table.index:
        for p in table.columns:
            if table.loc[a, p] or a == "All" or p == "All":
                assert got[(a, p)] == table.loc[a, p]


def test_class_metrics(predictions):
    df, pdf = predictions
    rows = {r.label: r for r in E.class_metrics(df).collect()}
    for label in set(pdf.actual) | set(pdf.predicted):
        tp = int(((pdf.actual == label) & (pdf.predicted == label)).sum())
        fp = int(((pdf.actual != label) & (pdf.predicted == label)).sum())
        fn = int(((pdf.actual == label) & (pdf.predicted != label)).sum())
        r = rows[label]
        assert (r.tp, r.fp, r.fn) == (tp, fp, fn)
        if tp + fp == 0:
            assert r.precision is None
        if tp + fn == 0:
            assert r.recall is None
    assert rows["pedestrian"].recall is None and rows["pedestrian"].f1 is None
    assert rows["All?"].precision is None


def test_accuracy_empty_and_full(spark, predictions):
    df, pdf = predictions
    r = E.accuracy(df).first()
    assert r.n == 200 and r.n_correct == int((pdf.actual == pdf.predicted).sum())
    empty = E.accuracy(df.limit(0)).first()
    assert empty.n == 0 and empty.n_correct == 0 and empty.accuracy is None


def test_accuracy_agrees_with_mllib_evaluator(spark, predictions):
    from pyspark.ml.feature import StringIndexer

    df, _ = predictions
    indexer = StringIndexer(inputCol="actual", outputCol="label_index").fit(
        df.select("actual").union(df.select("predicted"))
    )
    indexed = indexer.transform(df)
    indexed = indexer.copy().setInputCol("predicted").setOutputCol("prediction").transform(indexed)
    ours = E.accuracy(df).first().accuracy
    assert E.evaluator_accuracy(indexed) == pytest.approx(ours)
