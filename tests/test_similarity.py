"""Cosine, centroid and top-k search against NumPy brute force."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scenelens.functions import vectors as V
from scenelens.operators.centroids import CentroidModel, centroid_comparison
from scenelens.operators import neighbours
from scenelens.operators.neighbours import CellModel, coded_top_k_cosine, exact_top_k_cosine, top_k_cosine


def _cos(a, b, eps=1e-6):
    return float(a @ b / (max(np.linalg.norm(a), eps) * max(np.linalg.norm(b), eps)))


def test_cosine_expression(spark):
    rows = [
        ([1.0, 2.0, 3.0], [3.0, 2.0, 1.0]),
        ([0.0, 0.0, 0.0], [1.0, 1.0, 1.0]),  # zero vector gives 0
        ([1e-8, 0.0, 0.0], [1.0, 0.0, 0.0]),  # length below eps
        ([1.0, 2.0], [1.0, 2.0, 3.0]),  # unequal lengths give null
    ]
    df = spark.createDataFrame(rows, "a array<double>, b array<double>")
    got = [r.c for r in df.select(V.cosine("a", "b").alias("c")).collect()]
    for (a, b), value in zip(rows[:3], got[:3]):
        assert value == pytest.approx(_cos(np.array(a), np.array(b)))
    assert got[1] == 0.0
    assert got[3] is None


@pytest.fixture(scope="module")
def clustered(spark):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(4, 16)) * 3
    rows = []
    for i in range(400):
        label = ["door", "face", "stairs", "pedestrian"][i % 4]
        v = centres[i % 4] + rng.normal(size=16)
        if i % 97 == 0:
            v = np.zeros(16)
        rows.append((f"id{i:04d}", label, v.tolist()))
    return spark.createDataFrame(rows, "id string, label string, embedding array<double>"), rows


def test_nearest_centroid_brute_force(clustered):
    df, rows = clustered
    model = CentroidModel.fit(df)
    got = {r.id: (r.p.predicted_label, r.p.distance) for r in df.select("id", model.nearest().alias("p")).collect()}
    labels = sorted({r[1] for r in rows})
    cents = {l: np.mean([np.array(r[2]) for r in rows if r[1] == l], axis=0) for l in labels}
    for rid, _, v in rows:
        d = {l: round(float(((np.array(v) - c) ** 2).sum()), 9) for l, c in cents.items()}
        best = min(labels, key=lambda l: (d[l], l))
        assert got[rid][0] == best
        assert got[rid][1] == pytest.approx(d[best])


def test_centroid_comparison(clustered):
    df, rows = clustered
    model = CentroidModel.fit(df)
    out = df.select("id", "label", "embedding", centroid_comparison(model).alias("c")).collect()
    for r in out[:50]:
        v = np.array(r.embedding)
        cos = {l: _cos(v, model.matrix[i]) for i, l in enumerate(model.labels)}
        assert r.c.own == pytest.approx(cos[r.label])
        assert r.c.other == pytest.approx(max(c for l, c in cos.items() if l != r.label))


@pytest.mark.parametrize("exact", [True, False])
def test_top_k(spark, clustered, exact):
    df, rows = clustered
    queries = df.where(F.col("id") < "id0080").select(F.col("id").alias("qid"), "embedding")
    cands = df.where(F.col("id") >= "id0080").select(
        F.col("id").alias("cid"), F.col("label").alias("clabel"), F.col("embedding").alias("cv"))
    got = top_k_cosine(queries, cands, 5, ["qid"], ["cid"], "embedding", "cv", exact=exact, n_cells=8).collect()
    mine = {}
    for r in got:
        mine.setdefault(r.qid, {})[r.rank] = (r.cid, r.cosine)
    cand_rows = [r for r in rows if r[0] >= "id0080"]
    hits = total = 0
    for qid, _, v in (r for r in rows if r[0] < "id0080"):
        scores = sorted(((-round(_cos(np.array(v), np.array(c[2])), 12), c[0]) for c in cand_rows))[:5]
        expected = [cid for _, cid in scores]
        ranked = [mine[qid][k][0] for k in sorted(mine[qid])]
        for k, (cid, value) in mine[qid].items():
            cvec = next(np.array(c[2]) for c in cand_rows if c[0] == cid)
            assert value == pytest.approx(_cos(np.array(v), cvec), abs=1e-9)
        if exact:
            assert ranked == expected
        hits += len(set(ranked) & set(expected))
        total += len(expected)
    assert hits / total >= 0.9


def test_class_separation_and_quantiles_brute_force(spark, sf001):
    import math

    from scenelens.plans import archive_reports

    rows = archive_reports.valid_archive_vectors(spark, sf001).collect()
    by_label = {}
    for r in rows:
        by_label.setdefault(r.label, []).append(np.array(r.embedding))
    cents = {label: np.mean(vs, axis=0) for label, vs in by_label.items()}
    sep = {r.label: r for r in archive_reports.class_separation(spark, sf001).collect()}
    quant = {r.label: r for r in archive_reports.similarity_quantiles(spark, sf001).collect()}
    for label, vs in by_label.items():
        own = [_cos(v, cents[label]) for v in vs]
        other = [max(_cos(v, c) for l, c in cents.items() if l != label) for v in vs]
        assert sep[label].n == len(vs)
        assert sep[label].mean_own == pytest.approx(np.mean(own))
        assert sep[label].mean_other == pytest.approx(np.mean(other))
        assert sep[label].n_closer_other == sum(o > w for o, w in zip(other, own))
        ordered = sorted(own)
        n = len(ordered)
        for p, value in ((0.05, quant[label].q05), (0.5, quant[label].q50), (0.95, quant[label].q95)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if abs(v - value) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_archive_reports_brute_force(spark, sf001):
    import hashlib

    from scenelens.plans import archive_reports as R

    rows = R.valid_archive_vectors(spark, sf001).collect()
    vec = {(r.archive, r.label, r.position): np.array(r.embedding) for r in rows}
    bucket = {
        k: int(hashlib.md5(f"42:{k[0]}|{k[1]}|{k[2]}".encode()).hexdigest()[:8], 16) % 100 for k in vec
    }
    train = [k for k in vec if bucket[k] < 70]
    labels = sorted({k[1] for k in train})
    cents = {l: np.mean([vec[k] for k in train if k[1] == l], axis=0) for l in labels}

    preds = {(r.archive, r.label, r.position): r for r in R.nearest_centroid_predictions(spark, sf001).collect()}
    assert set(preds) == {k for k in vec if bucket[k] >= 70}
    for k, r in preds.items():
        d = {l: round(float(((vec[k] - c) ** 2).sum()), 9) for l, c in cents.items()}
        best = min(labels, key=lambda l: (d[l], l))
        assert r.predicted_label == best and r.distance == pytest.approx(d[best])

    decoded = R.label_decode(spark, sf001).collect()
    assert all(r.predicted_label == preds[(r.archive, r.label, r.position)].predicted_label for r in decoded)

    ordered = {l: sorted(k for k in vec if k[1] == l) for l in {k[1] for k in vec}}
    report = {(r.label_a, r.label_b): r.cosine for r in R.cosine_similarity_report(spark, sf001).collect()}
    for l, keys in ordered.items():
        if len(keys) >= 2:
            assert report[(l, l)] == pytest.approx(_cos(vec[keys[0]], vec[keys[1]]))
    for a in ordered:
        for b in ordered:
            if a < b:
                assert report[(a, b)] == pytest.approx(_cos(vec[ordered[a][0]], vec[ordered[b][0]]))

    within = {(r.archive, r.position, r.label): r.cosine for r in R.within_class_similarity(spark, sf001).collect()}
    for l, keys in ordered.items():
        first = keys[0]
        for k in keys[1:]:
            assert within[(k[0], k[2], l)] == pytest.approx(_cos(vec[k], vec[first]))
    assert len(within) == len(vec) - len(ordered)

    cross = R.cross_class_similarity(spark, sf001).collect()
    sizes = {l: min(5, len(keys)) for l, keys in ordered.items()}
    assert len(cross) == sum(sizes[a] * sizes[b] for a in sizes for b in sizes if a < b)
    for r in cross:
        a = ordered[r.label_a][r.rank_a - 1]
        b = ordered[r.label_b][r.rank_b - 1]
        assert r.cosine == pytest.approx(_cos(vec[a], vec[b]))


def test_approximate_search_keeps_its_recall_with_many_cells(spark):
    random = np.random.default_rng(3)
    means = random.normal(size=(4, 128))
    vectors = lambda n: [(i, (means[i % 4] + 0.7 * random.normal(size=128)).tolist()) for i in range(n)]
    queries = spark.createDataFrame(vectors(80), "q long, embedding array<double>")
    candidates = spark.createDataFrame(vectors(1500), "c long, _cv array<double>")
    sides = (queries, candidates, 10, ["q"], ["c"], "embedding", "_cv")
    near = {(r["q"], r["c"]) for r in top_k_cosine(*sides, exact=False, probes=3, n_cells=52).collect()}
    exact = {(r["q"], r["c"]) for r in exact_top_k_cosine(*sides).collect()}
    assert len(near & exact) >= 0.9 * len(exact)


def test_search_by_codes_finds_most_with_exact_cosines(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 32)) * rng.choice([1e-3, 1, 1e3], size=(600, 1))
    vectors[:2] = 0  # zero vectors have cosine 0 with all
    vectors[300:305] = vectors[10]  # copies tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    queries = spark.createDataFrame(rows[:100] + rows[20:21], "q long, embedding array<double>")
    candidates = spark.createDataFrame(rows, "c long, embedding array<double>")
    found = coded_top_k_cosine(queries, candidates, 10, ["q"], ["c"], block_rows=64).collect()
    assert len(found) == 1010
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
    cosines = unit @ unit.T
    assert all(row.cosine == pytest.approx(cosines[row.q, row.c], abs=1e-9) for row in found)
    best = {(q, int(c)) for q in range(2, 100) for c in np.lexsort((range(600), -np.round(cosines[q], 12)))[:10]}
    assert len(best & {(row.q, row.c) for row in found}) >= 0.98 * len(best)
    assert [row.c for row in sorted(found, key=lambda row: row.rank) if row.q == 10][:6] == [10, 300, 301, 302, 303, 304]
    assert coded_top_k_cosine(queries, candidates.limit(0), 10, ["q"], ["c"]).count() == 0


def test_cells_of_queries_are_handed_on_in_parts(monkeypatch):
    monkeypatch.setattr(neighbours, "CELLS_HELD", 1000)
    rng = np.random.default_rng(8)
    model = CellModel(rng.normal(size=(300, 4)), np.zeros(300), np.ones(300))
    queries = pd.DataFrame({"u": list(rng.normal(size=(50, 4)))})
    parts = list(model.chosen_cells(lambda order, *_: order, iter([queries])))
    assert max(sum(map(len, part)) for part in parts) < 1000 + 300
    for u, cells in zip(queries["u"], pd.concat(parts), strict=True):
        assert cells.tolist() == np.argsort(((model.centres - u) ** 2).sum(axis=1)).tolist()


def test_queries_are_stored_with_the_cells_they_need(spark):
    # Centres on a circle: cells without extent, so only the one in the query's direction can hold its cosine.
    angles = np.arange(64) * 2 * np.pi / 64
    model = CellModel(np.stack([np.cos(angles), np.sin(angles)], 1), np.zeros(64), np.ones(64))
    rows = spark.createDataFrame([([1.0, 0.0], 0.99), ([1.0, 0.0], None)], "u array<double>, least double")
    near, far = zip(*rows.select(model.nearest_cells("u", 2), model.other_cells("u", "least", 2)).collect())
    assert [len(cells) for cells in near] == [2, 2] and near[0][0] == 0
    assert sorted([*near[0], *far[0]]) == [0, 1, 63]
    assert sorted([*near[1], *far[1]]) == list(range(64))
