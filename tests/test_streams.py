"""Streams against batch results, including restarts and replays.

The landing folder is filled in steps with parts of the frame table, the
way files arrive; restarting from the checkpoint must neither lose nor
repeat frames.
"""

import datetime
import os
import posixpath

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scenelens.operators import models as M
from scenelens.operators.centroids import CentroidModel
from scenelens.plans.frame_reports import embed_frames
from scenelens.plans.image_reports import _image_features, train_image_forest
from scenelens.sources.tables import SCHEMAS, read_table
from scenelens.streaming import frames as SF
from scenelens.streaming import sinks
from scenelens.streaming.sinks import read_table_stream
from tests.builders import npz_bytes


@pytest.fixture(scope="module")
def frame_parts(data_root, tmp_path_factory):
    """The sf0.01 frame table cut into three files, each with frames of the whole period."""
    table = pq.read_table(os.path.join(data_root, "sf0.01", "video_frames.parquet"))
    table = table.take(np.random.default_rng(1).permutation(table.num_rows))
    folder = tmp_path_factory.mktemp("parts")
    step = (table.num_rows + 2) // 3
    paths = []
    for i in range(3):
        path = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _land(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            with open(p, "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())


def test_ingest_resumes_without_loss_or_repeats(spark, sf001, frame_parts, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    sources = read_table(spark, sf001, "video_sources")
    _land(frame_parts[:2], landing)
    stream = read_table_stream(spark, landing, "*.parquet", schema=SCHEMAS["video_frames"], max_files=1)
    SF.ingest_frames(stream, sources, out, ck)
    _land(frame_parts, landing)
    stream = read_table_stream(spark, landing, "*.parquet", schema=SCHEMAS["video_frames"], max_files=1)
    SF.ingest_frames(stream, sources, out, ck)
    landed = SF.read_landed_frames(spark, out)
    ids = [r.frame_id for r in landed.select("frame_id").collect()]
    assert len(ids) == len(set(ids))
    frames = read_table(spark, sf001, "video_frames")
    from scenelens.sources import frames as FR

    expected = {
        r.frame_id
        for r in FR.decodable(frames).join(sources.select("source_id"), "source_id").select("frame_id").distinct().collect()
    }
    assert set(ids) == expected


@pytest.fixture(scope="module")
def saved_forest(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("forest"))
    model = train_image_forest(_image_features(spark, sf001), folder)
    path = posixpath.join(folder, "model")
    model.write().overwrite().save(path)
    return path


def test_stream_equals_batch(spark, sf001, frame_parts, saved_forest, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "pred"), str(tmp_path / "ck")
    _land(frame_parts[:1], landing)
    stream = read_table_stream(spark, landing, "*.parquet", schema=SCHEMAS["video_frames"], max_files=1)
    SF.classify_stream(stream, saved_forest, out, ck)
    _land(frame_parts, landing)
    stream = read_table_stream(spark, landing, "*.parquet", schema=SCHEMAS["video_frames"], max_files=1)
    SF.classify_stream(stream, saved_forest, out, ck)
    streamed = spark.read.parquet(out).select("frame_id", "source_id", M.PREDICTED).collect()
    model = M.load(saved_forest)
    batch = M.score(model, M.with_features(embed_frames(read_table(spark, sf001, "video_frames"))))
    expected = batch.select("frame_id", "source_id", M.PREDICTED).collect()
    assert len(streamed) == len({r.frame_id for r in streamed})
    assert sorted(streamed) == sorted(expected)


def test_one_vs_rest_batches_replay_idempotently(spark, sf001, frame_parts, tmp_path):
    from scenelens.plans.stream_reports import save_image_one_vs_rest

    model_path = save_image_one_vs_rest(spark, sf001, str(tmp_path / "ovr"))
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "pred"), str(tmp_path / "ck")
    _land(frame_parts, landing)

    def run():
        stream = read_table_stream(spark, landing, "*.parquet", schema=SCHEMAS["video_frames"], max_files=1)
        SF.classify_stream_by_batch(stream, model_path, out, ck)

    run()
    first = sorted(spark.read.parquet(out).select("frame_id", M.PREDICTED).collect())
    # Forget that the last batch was committed: the restart replays it.
    commits = os.path.join(ck, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run()
    again = sorted(spark.read.parquet(out).select("frame_id", M.PREDICTED).collect())
    assert again == first
    assert len(again) == len({r.frame_id for r in again})


def test_hourly_counts_match_batch(spark, sf001, frame_parts, saved_forest, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "counts"), str(tmp_path / "ck")
    _land(frame_parts[:2], landing)
    stream = read_table_stream(spark, landing, "*.parquet", schema=SCHEMAS["video_frames"], max_files=1)
    SF.hourly_class_counts(stream, saved_forest, out, ck)
    _land(frame_parts, landing)
    stream = read_table_stream(spark, landing, "*.parquet", schema=SCHEMAS["video_frames"], max_files=1)
    SF.hourly_class_counts(stream, saved_forest, out, ck)
    got = {(r.source_id, r.hour, r.predicted_label): r.n_frames for r in SF.latest_counts(spark, out).collect()}
    model = M.load(saved_forest)
    batch = M.score(model, M.with_features(embed_frames(read_table(spark, sf001, "video_frames"))))
    from pyspark.sql import functions as F

    expected = {
        (r.source_id, r.hour, r.predicted_label): r.n
        for r in batch.groupBy("source_id", F.date_trunc("hour", "captured_at").cast("timestamp_ntz").alias("hour"), M.PREDICTED)
        .count()
        .withColumnRenamed("count", "n")
        .collect()
    }
    assert got == expected


def small_frames(spark, rows, folder):
    """A frame file of made-up 2x2 frames: (frame_id, source_id, captured_at or None, grey level)."""
    image = lambda level: ("made-up", 2, 2, 1, 0, bytearray([level] * 4))
    frames = [(i, source, "clip", i, at, at, image(level)) for i, source, at, level in rows]
    spark.createDataFrame(frames, SCHEMAS["video_frames"]).coalesce(1).write.mode("append").parquet(folder)
    return read_table_stream(spark, folder, "*.parquet", schema=SCHEMAS["video_frames"], max_files=1)


def moment(day, second=0):
    return datetime.datetime(2026, 5, day) + datetime.timedelta(seconds=second)


def test_undated_frames_land_once(spark, sf001, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    rows = [(i, 1, None if i % 2 else moment(1), 9) for i in range(20)]
    sources = spark.createDataFrame([(1,)], "source_id long")
    for _ in range(2):  # the same frames are delivered twice
        SF.ingest_frames(small_frames(spark, rows, landing), sources, out, ck)
    landed = SF.read_landed_frames(spark, out)
    assert sorted(r["frame_id"] for r in landed.collect()) == list(range(20))
    assert SF.read_quarantined_frames(spark, out).count() == 0


def test_streams_of_empty_tables_give_empty_tables(spark, tmp_path, saved_forest):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    stream = small_frames(spark, [], landing)
    SF.ingest_frames(stream, spark.createDataFrame([], "source_id long"), out, str(tmp_path / "ck1"))
    SF.classify_stream(stream, saved_forest, out + "/predictions", str(tmp_path / "ck2"))
    SF.hourly_class_counts(stream, saved_forest, out, str(tmp_path / "ck3"))
    assert SF.read_landed_frames(spark, out).count() == 0
    assert SF.read_predictions(spark, out + "/predictions").count() == 0
    assert SF.latest_counts(spark, out).count() == 0


def test_a_batch_reads_only_its_own_dates(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    sources = spark.createDataFrame([(1,)], "source_id long")
    SF.ingest_frames(small_frames(spark, [(i, 1, moment(1 + i), 9) for i in range(9)], landing), sources, out, ck)
    dates = [moment(3).date(), None, moment(30).date()]
    found = sinks.read_landed(spark, out + "/frames", "frame_id long", dates)
    assert {path.split("/")[-2] for path in found.inputFiles()} == {"capture_date=2026-05-03"}
    assert [r["frame_id"] for r in found.collect()] == [2]


def test_compaction_keeps_every_frame(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    sources = spark.createDataFrame([(1,)], "source_id long")
    for part in range(4):
        rows = [(10 * part + i, 1, moment(1 + i % 2) if i else None, 9) for i in range(6)]
        SF.ingest_frames(small_frames(spark, rows, landing), sources, out, ck)
    before = sorted(SF.read_landed_frames(spark, out).collect(), key=lambda r: r["frame_id"])
    files = lambda day: len(sinks.read_landed(spark, out + "/frames", "frame_id long", [moment(day).date()]).inputFiles())
    assert (files(1), files(2)) == (4, 4)
    sinks.compact_dates(spark, out + "/frames", moment(2).date())
    assert (files(1), files(2)) == (1, 4)
    assert sorted(SF.read_landed_frames(spark, out).collect(), key=lambda r: r["frame_id"]) == before


def test_late_frames_correct_events(spark, tmp_path):
    centroids = CentroidModel(["dark", "light"], np.array([[-2.0] * 12, [2.0] * 12]), [1, 1])
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    midnight = 86_400
    first = [(1, 1, moment(1, 0), 0), (2, 1, moment(1, 9), 0), (3, 1, moment(1, 19), 0), (4, 1, moment(1, 5), 255)]
    first += [(5, 1, moment(1, midnight - 4), 0), (6, 1, moment(1, midnight + 5), 0), (7, 2, moment(1, 3), 0), (8, 1, None, 0)]
    late = [(9, 1, moment(1, 14), 0), (2, 1, moment(1, 9), 0)]  # joins two events; the other is a repeat

    def events(rows):
        SF.track_class_events(small_frames(spark, rows, landing), centroids, out, ck)
        found = SF.read_class_events(spark, out).collect()
        return sorted((r["source_id"], r["label"], r["started_at"], r["ended_at"], r["n_frames"]) for r in found)

    over_midnight = (1, "dark", moment(1, midnight - 4), moment(2, 5), 2)
    others = [over_midnight, (1, "light", moment(1, 5), moment(1, 5), 1), (2, "dark", moment(1, 3), moment(1, 3), 1)]
    assert events(first) == [(1, "dark", moment(1), moment(1, 9), 2), (1, "dark", moment(1, 19), moment(1, 19), 1), *others]
    assert events(late) == [(1, "dark", moment(1), moment(1, 19), 4), *others]


def test_archive_stream_equals_batch_import(spark, sf001, tmp_path):
    from scenelens.plans.archive_reports import _archives
    from scenelens.sources import archives as A
    from scenelens.streaming import archives as SA

    table = pq.read_table(os.path.join(sf001, "feature_archives.parquet"))
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for i in range(table.num_rows):
        pq.write_table(table.slice(i, 1), landing / f"archive-{i}.parquet")
        stream = read_table_stream(spark, str(landing), "*.parquet", schema=SCHEMAS["feature_archives"], max_files=1)
        SA.import_archive_stream(stream, out, ck)
    got = sorted((r.archive, r.label, r.position, tuple(r.embedding)) for r in SA.read_imported(spark, out).collect())
    expected = sorted(
        (r.archive, r.label, r.position, tuple(r.embedding))
        for r in A.valid_vectors(_archives(spark, sf001)).collect()
    )
    assert got == expected


@pytest.mark.parametrize("parts", [["feature_archives.parquet"], ["feature_archives.parquet/a.parquet", "feature_archives.parquet/b.parquet"]])
def test_archive_table_streams_as_file_or_folder(spark, tmp_path, parts):
    from scenelens.plans.stream_reports import archive_stream_import

    rows = [(f"run/{i}.npz", None, 1, npz_bytes({"door": np.full((2, 512), i, np.float32)})) for i in range(len(parts))]
    for part, row in zip([*parts, "other.parquet"], [*rows, rows[0]]):
        (tmp_path / part).parent.mkdir(exist_ok=True)
        columns = dict(zip(SCHEMAS["feature_archives"].names, ([value] for value in row)))
        columns["written_at"] = pa.array([None], pa.timestamp("us"))
        pq.write_table(pa.table(columns), tmp_path / part)
    got = archive_stream_import(spark, str(tmp_path)).select("archive", "position").collect()
    assert sorted(map(tuple, got)) == [(row[0], position) for row in rows for position in (0, 1)]
