"""Cases that plain inputs don't show: odd labels, clock changes, few classes."""

import datetime

import pytest

from scenelens.operators import evaluation, models
from scenelens.operators.labels import fit_indexer
from scenelens.sources.frames import lag_seconds
from scenelens.streaming.sinks import land_new, read_landed


def test_labels_that_differ_in_case_have_their_own_cells(spark):
    df = spark.createDataFrame([("Door", "door"), ("door", "door"), ("door", "Door")], "actual string, predicted string")
    cells = {(r.actual, r.predicted): r.n for r in evaluation.confusion_matrix(df).collect()}
    assert cells == {("Door", "door"): 1, ("Door", "Door"): 0, ("door", "door"): 1, ("door", "Door"): 1}


def test_lag_ignores_clock_changes(spark):
    times = [(datetime.datetime(2026, 3, 29, 1, 30), datetime.datetime(2026, 3, 29, 3, 30))]
    df = spark.createDataFrame(times, "captured_at timestamp_ntz, received_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        assert df.select(lag_seconds()).first()[0] == 7200
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_two_classes_have_coefficients_each(spark):
    rows = [("a" if i % 2 else "b", [float(i % 2), 1.0, float(i), 0.5]) for i in range(20)]
    data = models.with_features(spark.createDataFrame(rows, "label string, embedding array<double>"))
    fitted = models.fit(data, fit_indexer(data), models.LOGISTIC_REGRESSION)
    matrix = next(stage for stage in fitted.stages if hasattr(stage, "coefficientMatrix")).coefficientMatrix
    assert (matrix.numRows, matrix.numCols) == (2, 4)


@pytest.mark.parametrize("replayed", [False, True])
def test_frames_are_new_once_in_any_order(spark, tmp_path, replayed):
    root = str(tmp_path / "frames")
    day = lambda i: datetime.datetime(2026, 5, 1 + i, 12)
    batches = [[(1, day(3)), (2, day(0)), (2, day(0))], [(2, day(0)), (3, day(0))], [(1, day(3)), (4, day(1))]]
    for number, rows in enumerate(batches, 1):
        df = spark.createDataFrame(rows, "frame_id long, captured_at timestamp_ntz")
        for _ in range(1 + replayed):
            dates = land_new(df, root)
        assert set(dates) == {at.date() for _, at in rows}
        landed = [r.frame_id for r in read_landed(spark, root, "frame_id long").collect()]
        assert sorted(landed) == sorted({frame_id for batch in batches[:number] for frame_id, _ in batch})
