"""Training sets, image groups, review queues and retraining, on rows made up for the tests."""

import datetime
import hashlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from scenelens.plans import curation_reports as C
from scenelens.plans.frame_reports import review_queue
from scenelens.plans.model_reports import first_copies, retraining_by_month
from scenelens.sources.tables import SCHEMAS
from tests.builders import encode_png


def test_training_set_has_each_picture_once(spark, tmp_path):
    rng = np.random.default_rng(1)
    one, two, three = (rng.integers(0, 256, (4, 6, 3), dtype=np.uint8) for _ in range(3))
    grey = rng.integers(0, 256, (5, 5, 1), dtype=np.uint8)
    contents = {
        "Doors/b.png": encode_png(one),
        "Doors/a.png": encode_png(one, filters=(0,)),  # the same picture in another file format
        "Other/a.png": encode_png(one),  # not labelled, so it changes nothing
        "Doors/x.png": encode_png(two),
        "Faces/x.png": encode_png(two),  # contradicts the one above
        "Faces/grey.png": encode_png(grey),
        "Faces/colour.png": encode_png(np.repeat(grey, 3, axis=2)),
        "Faces/short.png": encode_png(three)[:-30],
    }
    rows = [(f"/s/{name}", datetime.datetime(2026, 5, 1), len(c), bytearray(c)) for name, c in contents.items()]
    folders = spark.createDataFrame([("Doors", "door"), ("Faces", "face")], "folder string, label string")
    stored = C.store_training_set(spark.createDataFrame(rows, SCHEMAS["image_files"]), folders, str(tmp_path))
    name = lambda rgb: hashlib.md5(f"{rgb.shape[1]}x{rgb.shape[0]}:".encode() + rgb.tobytes()).hexdigest()
    split = lambda picture: "train" if int(hashlib.md5(f"42:{picture}".encode()).hexdigest()[:8], 16) % 100 < 70 else "test"
    want = {(name(one), "/s/Doors/a.png", "door", 2), (name(np.repeat(grey, 3, axis=2)), "/s/Faces/colour.png", "face", 2)}
    found = stored.collect()
    assert {(r.picture_id, r.path, r.label, r.n_files) for r in found} == want
    assert all(r.split == split(r.picture_id) and len(r.embedding) == 12 for r in found)
    aside = spark.read.parquet(str(tmp_path / "set_aside")).collect()
    assert {(r.path, r.label, r.reason) for r in aside} == {
        ("/s/Doors/x.png", "door", "contradictory_labels"),
        ("/s/Faces/x.png", "face", "contradictory_labels"),
        ("/s/Faces/short.png", "face", "corrupt"),
    }


def least_error(points, groups, runs=20):
    """The smallest sum of squared distances that plain k-means reaches from different starts."""
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(runs):
        centres = points[rng.choice(len(points), groups, replace=False)]
        for _ in range(50):
            near = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[near == g].mean(0) if (near == g).any() else centres[g] for g in range(groups)])
        best = min(best, ((points[:, None] - centres) ** 2).sum(2).min(1).sum())
    return best


def test_groups_are_about_as_tight_as_can_be(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(rng.integers(0, 4, (300, 1)) * 3.0, 1.0, (300, 3))
    points[280:] = points[5]  # copies stay together
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "path long, embedding array<double>")
    found = C.group_vectors(rows, groups=6).collect()
    members = defaultdict(list)
    for r in found:
        members[r.group_no].append(r)
    assert sorted(members) == [1, 2, 3, 4, 5, 6] and len(found) == 300
    sizes = [len(members[g]) for g in sorted(members)]
    assert sizes == sorted(sizes, reverse=True)
    for own in members.values():
        centre = points[[r.path for r in own]].mean(0)
        assert all(r.n_images == len(own) and abs(r.distance - ((points[r.path] - centre) ** 2).sum()) < 1e-6 for r in own)
    assert len({r.group_no for r in found if r.path >= 280}) == 1
    assert sum(r.distance for r in found) <= 1.1 * least_error(points, 6)


def test_few_different_images_make_few_groups(spark):
    rows = spark.createDataFrame([(i, [float(i % 3)]) for i in range(10)], "path long, embedding array<double>")
    assert {(r.path % 3, r.group_no, r.n_images, r.distance) for r in C.group_vectors(rows).collect()} in (
        {(0, 1, 4, 0.0), (1, 2, 3, 0.0), (2, 3, 3, 0.0)}, {(0, 1, 4, 0.0), (1, 3, 3, 0.0), (2, 2, 3, 0.0)},
    )


def test_unsure_frames_of_different_clips_are_reviewed_first(spark):
    rng = np.random.default_rng(3)
    frames = [(i, i % 3, f"clip {i % 21}", "door", float(rng.integers(0, 9))) for i in range(200)]
    labelled = spark.createDataFrame(frames, "frame_id long, source_id long, clip_id string, predicted_label string, margin double")
    reviewed = {i for i in range(200) if i % 4 == 0}
    truth = spark.createDataFrame([(i,) for i in reviewed], "frame_id long")
    best = {}
    for frame_id, source, clip, _, margin in frames:
        if frame_id not in reviewed:
            best[source, clip] = min(best.get((source, clip), (99.0, 0)), (margin, frame_id))
    want = []
    for source in range(3):
        own = sorted(hit for (s, _), hit in best.items() if s == source)[:5]
        want += [(source, rank, frame_id, margin) for rank, (margin, frame_id) in enumerate(own, 1)]
    found = review_queue(labelled, truth).collect()
    assert sorted((r.source_id, r.rank, r.frame_id, r.margin) for r in found) == want
    assert review_queue(labelled.withColumn("margin", F.lit(None).cast("double")), truth).count() == 0


def test_retraining_learns_what_the_first_month_lacks(spark):
    month = lambda n: datetime.date(2026, n, 1)
    rows = [(month(3), label, [x, i / 50]) for label, x in (("door", 0.0), ("face", 5.0)) for i in range(20)]
    rows += [(month(n), "stairs", [9.0, i / 50]) for n in (4, 5) for i in range(10)] + [(month(5), "door", [0.1, 0.1])] * 10
    report = retraining_by_month(spark.createDataFrame(rows, "month date, label string, embedding array<double>"))
    assert sorted(tuple(r) for r in report.collect()) == [(month(4), 40, 10, 0.0, 0.0), (month(5), 50, 20, 0.5, 1.0)]


def test_only_the_first_copy_of_an_archive_counts(spark):
    at = lambda day: datetime.datetime(2026, 5, day)
    rows = [("b", at(2), b"x"), ("c", at(2), b"x"), ("a", at(3), b"x"), ("d", at(9), b"y")]
    table = spark.createDataFrame(rows, "path string, written_at timestamp_ntz, content binary")
    assert {r.path for r in first_copies(table).collect()} == {"b", "d"}
