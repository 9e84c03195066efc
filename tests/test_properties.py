"""Properties over generated inputs."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scenelens.functions import png
from scenelens.functions import vectors as V
from scenelens.operators import dataset as D
from scenelens.operators.labels import decoder, fit_indexer
from tests.builders import encode_png

SPARK_SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings(max_examples=40, deadline=None)
@given(
    st.integers(1, 9), st.integers(1, 9), st.sampled_from([1, 2, 3, 4]), st.integers(0, 2**32 - 1),
    st.lists(st.integers(0, 4), min_size=1, max_size=5),
)
def test_png_round_trip(h, w, c, seed, filters):
    pixels = np.random.default_rng(seed).integers(0, 256, size=(h, w, c), dtype=np.uint8)
    assert np.array_equal(png.decode_png(encode_png(pixels, filters=tuple(filters))), pixels)


vectors = st.lists(
    st.lists(st.floats(-1e3, 1e3, allow_nan=False, width=32), min_size=3, max_size=3), min_size=2, max_size=12
)


@SPARK_SETTINGS
@given(vectors)
def test_cosine_symmetric_and_bounded(spark, vecs):
    rows = [(a, b) for a in vecs for b in vecs]
    df = spark.createDataFrame(rows, "a array<double>, b array<double>")
    out = df.select(V.cosine("a", "b").alias("ab"), V.cosine("b", "a").alias("ba")).collect()
    for r in out:
        assert abs(r.ab - r.ba) < 1e-12
        assert -1 - 1e-9 <= r.ab <= 1 + 1e-9


@SPARK_SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["door", "face", "10", "2"]), st.integers(0, 10**6)), min_size=1, max_size=40, unique_by=lambda t: t[1]))
def test_split_disjoint_complete_and_stable(spark, rows):
    df = spark.createDataFrame(rows, "label string, position long").withColumn("archive", F.lit("a"))
    key = ["archive", "label", "position"]
    one = D.with_split(df.repartition(1), key).select(*key, "split").collect()
    three = D.with_split(df.repartition(3), key).select(*key, "split").collect()
    assert sorted(one) == sorted(three)
    assert len(one) == len(rows) and {r.split for r in one} <= {"train", "test"}


@SPARK_SETTINGS
@given(st.lists(st.sampled_from(["door", "face", "stairs", "10", "2", "All"]), min_size=1, max_size=30))
def test_decoding_inverts_indexing(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    indexer = fit_indexer(df)
    back = decoder(indexer, "label_index", "decoded").transform(indexer.transform(df))
    assert all(r.label == r.decoded for r in back.collect())


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(0, 2**32 - 1), st.integers(2, 8), st.integers(1, 6))
def test_exact_top_k_equals_brute_force(spark, seed, n_cells, k):
    from scenelens.operators.neighbours import top_k_cosine

    rng = np.random.default_rng(seed)
    cands = rng.integers(-2, 3, size=(40, 4)).astype(float)  # small integers give exact ties
    cands[3] = 0.0  # a zero vector
    cands[7] = cands[8]  # a duplicate
    queries = rng.integers(-2, 3, size=(6, 4)).astype(float)
    q = spark.createDataFrame([(f"q{i}", v.tolist()) for i, v in enumerate(queries)], "qid string, embedding array<double>")
    c = spark.createDataFrame([(f"c{i:02d}", v.tolist()) for i, v in enumerate(cands)], "cid string, cv array<double>")
    got = {}
    for r in top_k_cosine(q, c, k, ["qid"], ["cid"], "embedding", "cv", exact=True, n_cells=n_cells).collect():
        got.setdefault(r.qid, []).append((r.rank, r.cid))

    def cos(a, b):
        return a @ b / (max(np.linalg.norm(a), 1e-6) * max(np.linalg.norm(b), 1e-6))

    for i, v in enumerate(queries):
        scored = sorted((-round(cos(v, w), 12), f"c{j:02d}") for j, w in enumerate(cands))[:k]
        assert [cid for _, cid in sorted(got[f"q{i}"])] == [cid for _, cid in scored]
