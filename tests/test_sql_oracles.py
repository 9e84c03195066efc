"""Spark jobs against plain SQL statements of their results (run by DuckDB)."""

import pytest

from scenelens.plans import frame_reports, image_reports, stream_reports
from tests.oracle import assert_same, duck

CASES = [
    ("frame_ground_truth", frame_reports.frame_ground_truth, frame_reports.FRAME_GROUND_TRUTH_SQL),
    ("reviewer_agreement", frame_reports.reviewer_agreement, frame_reports.REVIEWER_AGREEMENT_SQL),
    ("source_frame_summary", frame_reports.source_frame_summary, frame_reports.SOURCE_FRAME_SUMMARY_SQL),
    ("labelled_folder_scan", image_reports.labelled_folder_scan, image_reports.LABELLED_FOLDER_SCAN_SQL),
    ("frame_stream_ingest", stream_reports.frame_stream_ingest, frame_reports.FRAME_STREAM_INGEST_SQL),
    ("channel_reorder", frame_reports.channel_reorder, frame_reports.CHANNEL_REORDER_SQL),
    ("frame_embedding", frame_reports.frame_embedding, frame_reports.FRAME_EMBEDDING_SQL),
    ("consecutive_frame_similarity", frame_reports.consecutive_frame_similarity,
     frame_reports.CONSECUTIVE_FRAME_SIMILARITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)
