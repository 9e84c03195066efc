"""Frame jobs against brute force over the frame table."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq

from scenelens.plans import frame_reports


def test_arrival_lag_percentiles_within_rank_tolerance(spark, sf001):
    rows = pq.read_table(
        os.path.join(sf001, "video_frames.parquet"), columns=["frame_id", "source_id", "captured_at", "received_at"]
    ).to_pylist()
    lags = defaultdict(dict)
    for r in rows:
        lags[r["source_id"]][r["frame_id"]] = (r["received_at"] - r["captured_at"]).total_seconds()
    got = {r.source_id: r for r in frame_reports.frame_arrival_lag(spark, sf001).collect()}
    assert set(got) == set(lags)
    for source, by_frame in lags.items():
        values = sorted(by_frame.values())
        n = len(values)
        assert got[source].n_frames == n
        tolerance = max(1, 0.01 * n)
        for p, value in ((0.5, got[source].p50), (0.9, got[source].p90), (0.99, got[source].p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rank - target) for rank in ranks) <= tolerance


def test_clip_majority_matches_frame_labels(spark, sf001):
    from collections import Counter

    labels = frame_reports._frame_labels(spark, sf001).collect()
    by_clip = defaultdict(list)
    for r in labels:
        by_clip[r.clip_id].append(r.predicted_label)
    got = {r.clip_id: r for r in frame_reports.clip_majority_class(spark, sf001).collect()}
    assert set(got) == set(by_clip)
    for clip, names in by_clip.items():
        counts = Counter(names)
        best = min(counts, key=lambda l: (-counts[l], l))
        assert got[clip].label == best
        assert got[clip].n_frames == len(names)
        assert abs(got[clip].share - counts[best] / len(names)) < 1e-12


def test_mislabel_candidates_brute_force(spark, sf001):
    import numpy as np

    from scenelens.plans import image_reports

    feats = image_reports._image_features(spark, sf001).collect()
    vecs = {r.path: (r.label, np.array(r.embedding)) for r in feats}
    labels = sorted({l for l, _ in vecs.values()})
    cents = {l: np.mean([v for ll, v in vecs.values() if ll == l], axis=0) for l in labels}

    def cos(a, b):
        return float(a @ b / (max(np.linalg.norm(a), 1e-6) * max(np.linalg.norm(b), 1e-6)))

    expected = {}
    for path, (label, v) in vecs.items():
        scores = {l: cos(v, c) for l, c in cents.items()}
        best = min(labels, key=lambda l: (-scores[l], l))
        if best != label:
            expected[path] = (best, scores[label], scores[best])
    got = {r.path: r for r in image_reports.mislabel_candidates(spark, sf001).collect()}
    assert set(got) == set(expected)
    for path, (best, own, near) in expected.items():
        assert got[path].nearest_label == best
        assert abs(got[path].own_cosine - own) < 1e-9 and abs(got[path].margin - (near - own)) < 1e-9


def test_previous_frames_across_buckets(spark):
    # Made-up frame numbers with gaps and empty buckets between them.
    numbers = {"c1": [0, 1, 2, 5, 9, 10, 31, 32], "c2": [7], "c3": [3, 40]}
    rows = [(clip, n, [float(n), 1.0]) for clip, ns in numbers.items() for n in ns]
    df = spark.createDataFrame(rows, "clip_id string, frame_no long, embedding array<double>")
    got = {
        (r.clip_id, r.frame_no): r.prev_frame_no
        for r in frame_reports.previous_frames(df, bucket_size=4).collect()
    }
    for clip, ns in numbers.items():
        for i, n in enumerate(ns):
            assert got[(clip, n)] == (ns[i - 1] if i else None)
