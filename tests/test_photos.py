"""Jobs over folders of photos and stills, on a small folder tree."""

import os

import duckdb
import numpy as np
import pytest

from scenelens.operators.embedding import QuadrantMeans
from scenelens.plans import cli
from scenelens.plans import photo_reports as P
from scenelens.sources.photos import embedded_photos, read_photos
from tests.builders import encode_png


@pytest.fixture(scope="module")
def photo_folder(data_root, tmp_path_factory):
    """Made-up PNG files beside two real JPEG files, one of them cut short."""
    root = tmp_path_factory.mktemp("photos")
    table = os.path.join(data_root, "sf0.01", "photo_files.parquet")
    [(jpeg,)] = duckdb.sql(
        f"SELECT content FROM '{table}' WHERE hex(content) LIKE 'FFD8%FFD9' ORDER BY length LIMIT 1"
    ).fetchall()
    dark, light = np.full((6, 8, 3), 30, np.uint8), np.full((5, 4, 4), 220, np.uint8)
    contents = {
        "Doors old/a+b 1.png": encode_png(dark),
        "Doors old/2.PNG": encode_png(dark[:4]),
        "Faces/1.png": encode_png(light),
        "Faces/whole.jpg": jpeg,
        "Faces/short.jpg": jpeg[: len(jpeg) // 2],
        "Faces/empty.jpg": b"",
        "Faces/short.png": encode_png(light)[:-20],
        "Faces/rejected/1.png": encode_png(dark),
        "Incoming/day/new.png": encode_png(dark),
        "Incoming/day/notes.txt": b"not an image",
    }
    for name, content in contents.items():
        target = root / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    return root


@pytest.fixture(scope="module")
def classifier(spark, photo_folder, tmp_path_factory):
    out = tmp_path_factory.mktemp("features")
    folders = spark.createDataFrame([("Doors old", "door"), ("Faces", "face")], "folder string, label string")
    stored = P.store_photo_features(spark, str(photo_folder), folders, QuadrantMeans(), str(out / "table"))
    P.save_photo_classifier(stored, str(out / "classifier"))
    return stored, out


def name(row):
    return "/".join(row["path"].split("/")[-2:])


def test_only_whole_labelled_photos_become_features(spark, classifier):
    stored, out = classifier
    rows = {name(r): r for r in stored.collect()}
    assert {k: r["label"] for k, r in rows.items()} == {
        "Doors old/a+b 1.png": "door", "Doors old/2.PNG": "door", "Faces/1.png": "face", "Faces/whole.jpg": "face",
    }
    assert (rows["Faces/1.png"]["width"], rows["Faces/1.png"]["height"]) == (4, 5)
    rejected = spark.read.parquet(str(out / "table")).where("outcome = 'rejected'").collect()
    # Spark's file sources skip empty files.
    assert {name(r): r["reason"] for r in rejected} == {"Faces/short.jpg": "corrupt", "Faces/short.png": "corrupt"}


def test_each_photo_is_read_in_full_once(spark, photo_folder):
    plan = embedded_photos(read_photos(spark, str(photo_folder)), QuadrantMeans())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_saved_classifier_scores_new_photos(spark, photo_folder, classifier, tmp_path):
    rows = P.classify_photos(
        spark, str(photo_folder), QuadrantMeans(), str(classifier[1] / "classifier"), str(tmp_path), tag="new"
    ).collect()
    assert [(name(r), r["tag"], r["predicted_label"]) for r in rows] == [("day/new.png", "new", "door")]
    assert 0.5 <= rows[0]["probability"] <= 1
    rejected = spark.read.parquet(str(tmp_path / "photos")).where("outcome = 'rejected'").collect()
    assert [(name(r), r["reason"]) for r in rejected] == [("day/notes.txt", "not_image")]


def test_stills_land_once_across_restarts(spark, classifier, tmp_path):
    files, out = tmp_path / "stills", str(tmp_path / "out")
    sources = spark.createDataFrame([(7, "gate 1"), (3, "gate 1")], "source_id long, name string")
    picture = encode_png(np.full((6, 8, 3), 30, np.uint8))

    def arrive(*names):
        for still in names:
            (files / still).parent.mkdir(parents=True, exist_ok=True)
            (files / still).write_bytes(picture)
        P.classify_stills(
            spark, str(files), sources, QuadrantMeans(), str(classifier[1] / "classifier"), out, files_per_batch=2
        )

    # 02:30 on this day does not exist in zones that change their clocks.
    arrive("gate 1/20260329T023000_12.jpg", "gate 1/20260230T000000_1.jpg", "other/20260301T000000_1.jpg")
    arrive("gate 1/20250101T000000_5.jpg")
    rows = P.read_still_predictions(spark, out).collect()
    assert sorted((r["source_id"], str(r["captured_at"]), r["still_no"], r["predicted_label"]) for r in rows) == [
        (3, "2025-01-01 00:00:00", 5, "door"), (3, "2026-03-29 02:30:00", 12, "door"),
    ]
    rejected = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert sorted((name(r), r["reason"]) for r in rejected) == [
        ("gate 1/20260230T000000_1.jpg", "bad_path"), ("other/20260301T000000_1.jpg", "unknown_camera"),
    ]


def test_commands_name_their_missing_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["classify-photos", "--out", "x", "--files", "y"])
    assert "needs --network" in capsys.readouterr().err
