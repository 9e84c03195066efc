"""Classifier pipelines on a planted-signal feature table.

The label is planted in the features on purpose (0.5 added to every
component whose position modulo 4 is the class number), so the right
prediction is known; accuracy here says nothing about real data.
"""

import posixpath
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scenelens.operators import dataset as D
from scenelens.operators import models as M
from scenelens.operators.labels import fit_indexer
from scenelens.plans.model_reports import boosted_binary, margins_by_model, prepare, train_and_compare

CLASSES = ["door", "face", "stairs", "pedestrian"]


@pytest.fixture(scope="module")
def planted(spark, sf001):
    emb = spark.read.parquet(posixpath.join(sf001, "embeddings.parquet")).withColumn(
        "_c", F.col("label") % 4
    )
    c = F.col("_c")
    labels = F.element_at(F.array(*[F.lit(x) for x in CLASSES]), (c + 1).cast("int"))
    vec = F.transform("embedding", lambda x, i: x.cast("double") + F.when(i % 4 == c, 0.5).otherwise(0.0))
    df = emb.select(
        F.lit("planted").alias("archive"),
        labels.alias("label"),
        F.col("vec_id").alias("position"),
        vec.alias("embedding"),
    )
    return D.with_split(df, ["archive", "label", "position"]).persist()


def test_three_models_learn_planted_signal(planted):
    train, test, indexer = prepare(planted)
    result = {r.model: r for r in train_and_compare(train, test, indexer).collect()}
    assert set(result) == {"random_forest", "logistic_regression", "one_vs_rest"}
    n_test = test.count()
    for r in result.values():
        assert r.n_test == n_test and r.n_train == train.count()
        assert r.accuracy >= 0.95


def test_boosted_trees_need_two_classes(planted):
    two = planted.where(F.col("label").isin("door", "face"))
    assert boosted_binary(two).first().accuracy >= 0.9
    with pytest.raises(ValueError, match="got 3"):
        boosted_binary(planted.where(F.col("label").isin("door", "face", "stairs")))


def test_save_and_load_score_alike(planted, tmp_path):
    train, test, indexer = prepare(planted)
    model = M.fit(train, indexer, M.RANDOM_FOREST)
    path = str(tmp_path / "forest")
    model.write().overwrite().save(path)
    a = M.score(model, test).select("position", M.PREDICTED, "probability").collect()
    b = M.score(M.load(path), test).select("position", M.PREDICTED, "probability").collect()
    assert sorted(a) == sorted(b)


def test_all_zero_logistic_model_warns(planted):
    train, _, indexer = prepare(planted)
    model = M.fit(train, indexer, M.LOGISTIC_REGRESSION, regParam=100.0)
    with pytest.warns(RuntimeWarning, match="all coefficients zero"):
        n, nonzero = M.check_logistic_coefficients(model)
    assert nonzero == 0 and n == 4 * 64


def test_scoring_without_label_column(planted):
    train, test, indexer = prepare(planted)
    model = M.fit(train, indexer, M.RANDOM_FOREST)
    unlabelled = test.drop("label")
    assert M.score(model, unlabelled).where(F.col(M.PREDICTED).isNull()).count() == 0


def test_forest_does_not_depend_on_partitioning(spark, sf001):
    rows = spark.read.parquet(posixpath.join(sf001, "embeddings.parquet")).select(
        F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    rows = M.with_features(rows)  # labels that can hardly be learned make trees that differ easily
    forests = [
        M.classifier_stage(M.fit(shuffled, fit_indexer(rows), M.RANDOM_FOREST)).toDebugString.split("\n", 1)[1]
        for shuffled in (rows.repartition(5), rows.coalesce(1).orderBy(F.desc("embedding")))
    ]
    assert forests[0] == forests[1]


def test_one_boosted_model_per_class_learns_planted_signal(planted):
    small = planted.where("position < 200")
    train, test, indexer = prepare(small)
    scored = M.score(M.fit(train, indexer, M.BOOSTED_ONE_VS_REST, maxIter=3), test).select("label", M.PREDICTED).collect()
    assert {r["label"] for r in scored} == set(CLASSES)
    assert sum(r["label"] == r[M.PREDICTED] for r in scored) >= 0.8 * len(scored)


def test_margins_add_up_per_model(spark):
    rows = [("a", "door", "door"), ("a", "door", "face"), ("a", "face", "face"), ("b", "door", "face"), ("b", "All", "door")]
    got = margins_by_model(spark.createDataFrame(rows, "model string, actual string, predicted string")).collect()
    expected = Counter()
    for model, actual, predicted in rows:
        expected.update([(model, actual, predicted), (model, actual, None), (model, None, predicted), (model, None, None)])
    named = lambda key: tuple(x or "All" for x in key)
    assert sorted(tuple(r) for r in got) == sorted((*named(key), n) for key, n in expected.items())
