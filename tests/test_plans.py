"""Physical plans: Python only in Arrow-batched steps, partial work before
shuffles, and scans that read only the columns a job needs."""

import pytest

from scenelens.plans import archive_reports, frame_reports, image_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        archive_reports.nearest_centroid_predictions,
        archive_reports.class_union,
        image_reports.image_embedding,
        image_reports.image_tensor,
        frame_reports.frame_embedding,
        frame_reports.channel_reorder,
    ],
)
def test_no_row_at_a_time_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan


def test_exemplars_limit_before_shuffle(spark, sf001):
    plan = _plan(archive_reports.class_exemplars(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_listing_reads_no_content(spark, sf001):
    plan = _plan(image_reports.labelled_folder_scan(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "image_files" in line)
    assert "content" not in scan.split("ReadSchema")[-1]


def test_incoming_filter_reaches_the_scan(spark, sf001):
    plan = _plan(image_reports.incoming_image_batch(spark, sf001))
    assert "StringContains(path,/Incoming/)" in plan


def test_review_labels_broadcast(spark, sf001):
    plan = _plan(frame_reports.frame_ground_truth(spark, sf001))
    assert "BroadcastHashJoin" in plan
