"""Exact search, leakage between splits, tuning and damaged archives, on rows the tests build."""

import io
import zipfile

import numpy as np

from scenelens.functions import npz, pixels, png
from scenelens.operators.embedding import embedded
from scenelens.operators.neighbours import coded_top_k_cosine, exact_top_k_cosine
from scenelens.plans.archive_reports import leaked_vectors
from scenelens.plans.model_reports import tune_logistic
from tests.builders import encode_png, npz_bytes


def test_exact_search_matches_brute_force_over_many_blocks(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-2, 3, (60, 4)).astype(float)  # small integers give many ties
    vectors[5] = 0.0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    queries = spark.createDataFrame(rows[:15], "q long, embedding array<double>")
    candidates = spark.createDataFrame(rows, "c long, embedding array<double>")
    found = exact_top_k_cosine(queries, candidates, 4, ["q"], ["c"], block_rows=7).collect()
    lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-6)
    cosines = np.round(vectors @ vectors.T / np.outer(lengths, lengths), 9)
    expected = {(q, r + 1): c for q in range(15) for r, c in enumerate(np.lexsort((range(60), -cosines[q]))[:4])}
    assert {(r["q"], r["rank"]): r["c"] for r in found} == expected


def test_leaked_vectors_count_each_test_row_once(spark):
    a, b, c = [1.0, 0.0], [2.0, 3.0], [4.0, 4.0]
    rows = [
        ("door", "test", a), ("door", "test", a), ("door", "test", c), ("face", "test", b), ("face", "test", a),
        ("door", "train", [1.0, -0.0]), ("door", "train", a), ("face", "train", b), ("stairs", "train", b),
    ]
    out = leaked_vectors(spark.createDataFrame(rows, "label string, split string, embedding array<double>"))
    assert {r["label"]: tuple(r)[1:] for r in out.collect()} == {"door": (3, 2, 0, 2 / 3), "face": (2, 2, 2, 1.0)}


def test_tuning_scores_every_training_row_and_marks_one_best(spark, tmp_path):
    rows = [
        (label, i, "test" if i % 5 == 0 else "train", [centre + i % 3 / 10, 1.0])
        for label, centre in (("door", 0.0), ("face", 5.0)) for i in range(30)
    ]
    split = spark.createDataFrame(rows, "label string, bucket int, split string, embedding array<double>")
    out = tune_logistic(split, str(tmp_path), penalties=(0.3, 0.003), l1_shares=(0.0,)).collect()
    assert [(r["penalty"], r["n_scored"], r["n_correct"], r["best"]) for r in out] == [
        (0.3, 48, 48, True), (0.003, 48, 48, False),
    ]
    assert [r["test_accuracy"] for r in out] == [1.0, None]
    assert (tmp_path / "model" / "metadata").exists()


def test_damaged_member_leaves_the_others_usable():
    content = bytearray(npz_bytes({"door": np.ones((2, 3)), "face": np.zeros((1, 3))}))
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        start = archive.getinfo("door.npy").header_offset
    content[start + 170] ^= 0xFF  # breaks the member's checksum
    members = {m.name: m.status for m in npz.read_archive(bytes(content))}
    assert members == {"door": npz.UNREADABLE, "face": npz.OK}
    assert npz.read_archive(bytes(content[:200])) is None


def test_at_most_one_batch_of_preprocessed_images_is_held():
    taken, seen = [], []

    class Model:
        input_size = (8, 8)

        def __call__(self, batch):
            seen.append((len(taken), len(batch)))
            return batch.reshape(len(batch), -1)[:, :1]

    def images():
        for i in range(10):
            taken.append(i)
            yield None if i == 3 else np.full((i + 1, 5, 3), i, np.uint8)

    vectors = embedded(images(), Model(), batch_size=4)
    assert seen == [(5, 4), (9, 4), (10, 1)]
    assert [v is None for v in vectors] == [i == 3 for i in range(10)]
    assert vectors[9][0] == pixels.normalised(np.full((1, 1, 3), 9, np.uint8))[0, 0, 0]


def test_png_rows_of_every_filter_decode():
    rng = np.random.default_rng(1)
    for shape in ((1, 1, 3), (9, 1, 4), (1, 9, 1), (23, 17, 3)):
        image = rng.integers(0, 256, shape, dtype=np.uint8)
        assert (png.decode_png(encode_png(image)) == image).all()


def test_resize_matches_values_worked_out_by_hand():
    grey = np.array([[[0], [100]]], dtype=np.uint8)
    # Outputs sit at -0.25, 0.25, 0.75 and 1.25 of the old pixels; edges repeat.
    assert pixels.resize_bilinear(grey, 1, 4).ravel().tolist() == [0, 25, 75, 100]


def test_search_of_all_pairs_shuffles_no_vector_twice(spark):
    vectors = np.random.default_rng(8).normal(size=(60, 8)).tolist()
    queries = spark.createDataFrame(list(enumerate(vectors)), "q long, embedding array<double>")
    candidates = spark.createDataFrame(list(enumerate(vectors)), "c long, embedding array<double>")
    for search in (exact_top_k_cosine, coded_top_k_cosine):
        found = search(queries, candidates, 3, ["q"], ["c"], block_rows=7)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Generate" not in plan  # which would copy vectors for every block of the other side
        assert {(row.q, row.c) for row in found.where("rank = 1").collect()} == {(i, i) for i in range(60)}
