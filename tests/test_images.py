"""Image decoding, quarantine, tensors and the stand-in embedding."""

import datetime
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scenelens.functions import pixels as P
from scenelens.operators import embedding as EMB
from scenelens.plans import image_reports
from scenelens.sources import images as I
from scenelens.sources.tables import SCHEMAS
from tests.builders import encode_png


@pytest.fixture(scope="module")
def files(spark):
    rng = np.random.default_rng(5)
    when = datetime.datetime(2026, 5, 2)
    made = {
        "/scenes/Doors/a b.PNG": rng.integers(0, 256, (6, 9, 3), dtype=np.uint8),
        "/scenes/Faces/grey.png": rng.integers(0, 256, (5, 4, 1), dtype=np.uint8),
        "/scenes/Faces/alpha.png": rng.integers(0, 256, (3, 7, 4), dtype=np.uint8),
        "/scenes/Faces/one.png": rng.integers(0, 256, (1, 1, 3), dtype=np.uint8),
        "/scenes/Faces/rejected/r.png": rng.integers(0, 256, (4, 4, 3), dtype=np.uint8),
    }
    rows = [(p, when, 0, encode_png(px)) for p, px in made.items()]
    # A deliberately truncated PNG, made up for the test.
    truncated = encode_png(rng.integers(0, 256, (8, 8, 3), dtype=np.uint8))[:-30]
    rows += [
        ("/scenes/Faces/cut.png", when, 0, truncated),
        ("/scenes/Stairs/._x.png", when, 0, b"\x00\x05\x16\x07resource fork"),  # made-up junk
        ("/scenes/Stairs/empty.png", when, 0, b""),
    ]
    rows = [(p, w, len(c), c) for p, w, _, c in rows]
    return spark.createDataFrame(rows, SCHEMAS["image_files"]), made


def test_decode_and_quarantine_partition_the_files(files):
    df, made = files
    decoded = {r.path: r for r in I.decode_files(df).collect()}
    assert {p for p, r in decoded.items() if r.reason is None} == set(made)
    assert decoded["/scenes/Faces/cut.png"].reason == "corrupt"
    assert decoded["/scenes/Stairs/._x.png"].reason == "not_image"
    assert decoded["/scenes/Stairs/empty.png"].reason == "empty"
    for path, px in made.items():
        r = decoded[path]
        assert (r.image.height, r.image.width, r.image.nChannels) == px.shape
        assert r.pixel_sum == int(px.sum())


def test_decode_agrees_with_spark_image_source(spark, files, tmp_path):
    df, made = files
    for i, (path, px) in enumerate(made.items()):
        if px.shape[2] == 3:
            with open(os.path.join(tmp_path, f"img{i}.png"), "wb") as fh:
                fh.write(encode_png(px))
    spark_rows = spark.read.format("image").load(str(tmp_path)).select("image.*").collect()
    ours = {r.image.data for r in I.decodable(I.decode_files(df)).collect() if r.image.nChannels == 3}
    assert {bytes(r.data) for r in spark_rows} <= ours


def test_labelled_scan_skips_subfolders(spark, files):
    df, _ = files
    folders = spark.createDataFrame([("Doors", "door"), ("Faces", "face")], "folder string, label string")
    paths = {r.path: r.label for r in I.labelled_files(df.select("path", "length"), folders).collect()}
    assert "/scenes/Faces/rejected/r.png" not in paths
    assert paths["/scenes/Doors/a b.PNG"] == "door"


def test_tensor_and_stand_in_embedding(files):
    df, made = files
    rows = (
        I.decodable(I.decode_files(df))
        .select("path", EMB.tensor(F.col("image")).alias("t"), EMB.embed(F.col("image")).alias("e"))
        .collect()
    )
    mean, std = np.array([0.485, 0.456, 0.406]), np.array([0.229, 0.224, 0.225])
    for r in rows:
        px = made[r.path]
        rgb = np.repeat(px[:, :, :1], 3, axis=2) if px.shape[2] == 1 else px[:, :, :3]
        t = ((rgb / 255.0 - mean) / std).transpose(2, 0, 1)
        assert np.allclose(np.array(r.t), t.reshape(-1))
        h, w = px.shape[:2]
        expected = []
        for rows_ in (slice(0, h // 2), slice(h // 2, h)):
            for cols in (slice(0, w // 2), slice(w // 2, w)):
                part = t[:, rows_, cols]
                expected += [0.0] * 3 if part.size == 0 else part.reshape(3, -1).mean(axis=1).tolist()
        assert np.allclose(np.array(r.e), expected)


def test_resize_keeps_constant_images_constant():
    px = np.full((5, 9, 3), 77, dtype=np.uint8)
    out = P.resize_bilinear(px, 224, 224)
    assert out.shape == (224, 224, 3) and (out == 77).all()


def test_image_jobs_on_odd_tables(spark, odd):
    decode = image_reports.image_decode(spark, odd).select("path")
    quarantine = image_reports.image_quarantine(spark, odd).select("path")
    files = spark.read.parquet(os.path.join(odd, "image_files.parquet")).select("path")
    assert decode.join(quarantine, "path").count() == 0
    assert decode.union(quarantine).distinct().count() == files.distinct().count()


def test_duplicate_files_brute_force(spark, sf001):
    import hashlib
    from collections import defaultdict

    import pyarrow.parquet as pq

    files = pq.read_table(os.path.join(sf001, "image_files.parquet")).to_pylist()
    folders = {r["folder"]: r["label"] for r in pq.read_table(os.path.join(sf001, "class_folders.parquet")).to_pylist()}
    groups = defaultdict(list)
    for f in files:
        if f["length"] > 0:
            folder = f["path"].rsplit("/", 2)[-2]
            groups[hashlib.sha256(f["content"]).hexdigest()].append((f["path"], folders.get(folder)))
    expected = {}
    for digest, members in groups.items():
        if len(members) > 1:
            labels = {label for _, label in members if label is not None}
            for path, label in members:
                expected[path] = (digest, label, len(members), len(labels), len(labels) > 1)
    got = {
        r.path: (r.digest, r.label, r.n_copies, r.n_labels, r.conflict)
        for r in image_reports.duplicate_image_files(spark, sf001).collect()
    }
    assert got == expected
    assert expected


def test_folder_scan_matches_table_decode(spark, files, tmp_path):
    df, made = files
    for path, px in made.items():
        target = tmp_path / path.lstrip("/")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(encode_png(px))
    scanned = I.scan_image_folder(spark, str(tmp_path))
    assert set(scanned.columns) == {"path", "modified_at", "length", "content"}
    from_folder = {
        r.path.split(str(tmp_path))[-1]: r.pixel_sum for r in I.decodable(I.decode_files(scanned)).collect()
    }
    assert from_folder == {p: int(px.sum()) for p, px in made.items()}
    spark_rows = I.read_image_rows(spark, str(tmp_path)).select(EMB.embed(F.col("image")).alias("e")).collect()
    assert len(spark_rows) >= 3 and all(len(r.e) == 12 for r in spark_rows)


def test_image_folder_stream(spark, files, tmp_path):
    from scenelens.streaming.sinks import image_file_stream

    _, made = files
    folder = tmp_path / "frames"
    folder.mkdir()
    colour = [px for px in made.values() if px.shape[2] == 3]
    for i, px in enumerate(colour):
        (folder / f"f{i}.png").write_bytes(encode_png(px))
    stream = image_file_stream(spark, str(folder), max_files=1).select(
        "path", EMB.embed(F.col("image")).alias("embedding")
    )
    query = stream.writeStream.format("memory").queryName("frames_from_files").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("frames_from_files").count() == len(colour)


@pytest.mark.parametrize("cutoff", ["2026-04-01 00:00:00", "2026-05-01 00:00:00", "2026-07-01 00:00:00"])
def test_incremental_refresh_is_independent_of_cutoff(spark, sf001, cutoff):
    refreshed = image_reports.incremental_feature_refresh(spark, sf001, cutoff)
    full = image_reports._image_features(spark, sf001).select("path", "label", "modified_at", "embedding")
    assert sorted(refreshed.collect()) == sorted(full.collect())


def test_refresh_rewrites_only_parts_with_changed_paths(spark, tmp_path):
    folders = spark.createDataFrame([("Doors", "door")], "folder string, label string")
    picture, day = encode_png(np.full((4, 4, 3), 9, np.uint8)), datetime.datetime(2026, 5, 1)

    def refresh(names, when, content=picture):
        rows = [(f"/share/Doors/{name}.png", when, len(content), bytearray(content)) for name in names]
        return image_reports.refresh_features(spark, spark.createDataFrame(rows, SCHEMAS["image_files"]), folders, str(tmp_path))

    assert len(refresh(range(100), day)) > 40
    [changed] = refresh([7], day + datetime.timedelta(1))
    assert [f.name for f in (tmp_path / "version=2").iterdir() if f.is_dir()] == [f"part={changed}"]
    refresh([8], day + datetime.timedelta(2), b"no image")  # leaves the table
    rows = {r["path"]: r["modified_at"] for r in image_reports.read_refreshed(spark, str(tmp_path)).collect()}
    assert len(rows) == 99 and "/share/Doors/8.png" not in rows
    assert rows["/share/Doors/7.png"] == day + datetime.timedelta(1) and rows["/share/Doors/9.png"] == day


def test_onnx_model_embeds_resized_images(files, tmp_path):
    pytest.importorskip("onnxruntime")
    from tests.builders import global_average_pool_onnx

    df, made = files
    path = tmp_path / "means.onnx"
    path.write_bytes(global_average_pool_onnx())
    model = EMB.OnnxModel(str(path), input_size=(16, 16))
    rows = I.decodable(I.decode_files(df)).select("path", EMB.embed(F.col("image"), model).alias("e")).collect()
    assert len(rows) == len(made)
    for r in rows:
        px = made[r.path]
        rgb = np.repeat(px[:, :, :1], 3, axis=2) if px.shape[2] in (1, 2) else px[:, :, :3]
        tensor = P.normalised(P.resize_bilinear(np.ascontiguousarray(rgb), 16, 16))
        assert np.allclose(r.e, tensor.reshape(3, -1).mean(axis=1), atol=1e-5)


def test_size_profile_brute_force(spark, odd):
    import pyarrow.parquet as pq

    from scenelens.functions import png

    rows = pq.read_table(os.path.join(odd, "image_files.parquet")).to_pylist()
    expected = {}
    for r in rows:
        folder = r["path"].rsplit("/", 2)[-2]
        e = expected.setdefault(folder, {"n_files": 0, "n_decodable": 0, "channels": [], "w": [], "h": [], "bytes": 0})
        e["n_files"] += 1
        e["bytes"] += r["length"]
        reason, px = png.classify(r["content"])
        if reason is None:
            e["n_decodable"] += 1
            e["channels"].append(px.shape[2])
            e["h"].append(px.shape[0])
            e["w"].append(px.shape[1])
    got = {r.folder: r for r in image_reports.image_size_profile(spark, odd).collect()}
    assert set(got) == set(expected)
    for folder, e in expected.items():
        r = got[folder]
        assert (r.n_files, r.n_decodable, r.total_bytes) == (e["n_files"], e["n_decodable"], e["bytes"])
        assert (r.n_grey, r.n_colour, r.n_alpha) == tuple(e["channels"].count(c) for c in (1, 3, 4))
        assert r.min_width == (min(e["w"]) if e["w"] else None)
        assert r.max_height == (max(e["h"]) if e["h"] else None)


def test_few_pixels_are_held_at_a_time(monkeypatch):
    import pandas as pd

    image = (2, 3, 3, bytes(range(18)))
    images = pd.DataFrame([image, (0, 0, 0, None), image, image], columns=["height", "width", "nChannels", "data"])
    monkeypatch.setattr(EMB, "TENSOR_VALUES", 36)
    assert [[t is not None and len(t) for t in part] for part in EMB.tensors(iter([images]))] == [[18, False, 18], [18]]

    png = encode_png(np.zeros((2, 2, 3), np.uint8))
    files = pa.RecordBatch.from_pydict({"path": [str(i) for i in range(40)], "length": [1] * 40, "content": [png] * 40})
    parts = list(I._decode([files], (), True))
    assert [part.num_rows for part in parts] == [16, 16, 8]
    assert [path for part in parts for path in part["path"].to_pylist()] == [str(i) for i in range(40)]


class _Watched:
    """A model that notes the batches it gets and returns each image's mean."""

    input_size = (224, 224)
    dtype = np.float32

    def __init__(self):
        self.batches = []

    def __call__(self, batch):
        self.batches.append((batch.dtype, batch.size))
        return batch.mean(axis=(1, 2, 3), dtype=np.float64)[:, None]


def test_models_get_few_large_images_at_a_time():
    images = [np.full((9, 7, 3), i, np.uint8) for i in range(40)]
    model = _Watched()
    vectors = EMB.embedded(iter(images), model)
    assert max(size for _, size in model.batches) < EMB.MODEL_VALUES + 3 * 224 * 224
    expected = [np.mean((i / 255 - P.MEAN) / P.STD) for i in range(40)]
    assert np.ravel(vectors) == pytest.approx(expected, abs=1e-5)


def test_images_are_normalised_in_the_type_a_model_takes():
    model = _Watched()
    EMB.embedded([np.zeros((5, 5, 3), np.uint8)], model)
    assert model.batches == [(np.float32, 3 * 224 * 224)]
    pixels = np.arange(256 * 3, dtype=np.uint8).reshape(16, 16, 3)
    exact = np.transpose((pixels / 255.0 - P.MEAN) / P.STD, (2, 0, 1))
    assert np.array_equal(P.normalised(pixels), exact)
    assert np.array_equal(P.normalised(pixels, np.float32), exact.astype(np.float32))


def test_large_images_are_resized_in_bands():
    pixels = np.random.default_rng(3).integers(0, 256, (1500, 400, 3)).astype(np.uint8)
    tracemalloc.start()
    try:
        small = P.resize_bilinear(pixels, 20, 30)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2 * pixels.nbytes  # as floating-point numbers, the whole image takes 8 times its bytes
    assert np.array_equal(small[:, :, 1:2], P.resize_bilinear(pixels[:, :, 1:2], 20, 30))
