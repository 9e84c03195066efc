"""Archives read from folders against the same archives read from a table."""

import io

import numpy as np
import pytest

from scenelens.plans import archive_reports
from scenelens.sources import archives as A
from scenelens.sources.archive_files import folder_scan
from tests.builders import npz_bytes, odd_archive


def compressed(members):
    out = io.BytesIO()
    np.savez_compressed(out, **members)
    return out.getvalue()


@pytest.fixture(scope="module")
def archive_files(tmp_path_factory):
    """Files at several depths with odd names, among them a large one, a compressed one and a damaged one."""
    rng = np.random.default_rng(3)
    large = {"door": rng.random((700, 512)).astype(np.float32), "face": np.asfortranarray(rng.random((90, 512)))}
    large["door"][333, 5] = np.inf
    damaged = bytearray(compressed({"door": rng.random((60, 512)), "face": rng.random((3, 512))}))
    damaged[5000:5100] = bytes(100)
    contents = {
        "run 1/odd+100%.npz": npz_bytes(odd_archive(rng)),
        "run 1/deep/er/no_extension": npz_bytes(large),
        "run-2/small.zip": compressed(large),
        "broken.npz": npz_bytes(large)[:5000],
        "damaged.npz": bytes(damaged),
        "notes.txt": b"no archive",
    }
    root = tmp_path_factory.mktemp("archives")
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root), {f"file:{root}/{name}": content for name, content in contents.items()}


def rows(scan):
    return sorted(((r["archive"], r["label"], r["position"], r["embedding"], r["reason"]) for r in scan.collect()), key=repr)


@pytest.mark.parametrize("part_bytes", [20_000, 32 << 20])
def test_folder_gives_the_rows_of_the_table(spark, archive_files, part_bytes):
    folder, contents = archive_files
    table = spark.createDataFrame([(path, bytearray(c)) for path, c in contents.items()], "path string, content binary")
    assert rows(folder_scan(spark, folder, part_bytes=part_bytes)) == rows(A.archive_scan(table))


def test_a_large_archive_is_shared_by_many_tasks(spark, archive_files):
    folder, _ = archive_files
    scan = folder_scan(spark, folder, part_bytes=20_000).where("archive like '%no_extension' and label = 'door'")
    from pyspark.sql import functions as F

    tasks = scan.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 700


def test_folder_import_stores_both_outcomes(spark, archive_files, tmp_path):
    folder, contents = archive_files
    stored = archive_reports.import_archive_folder(spark, folder, str(tmp_path))
    table = spark.createDataFrame([(path, bytearray(c)) for path, c in contents.items()], "path string, content binary")
    assert stored.count() == A.valid_vectors(table).count() > 1500
    set_aside = {(r["archive"].rsplit("/", 1)[1], r["reason"]) for r in archive_reports.read_quarantine(spark, str(tmp_path)).collect()}
    assert {("broken.npz", "unreadable"), ("notes.txt", "unreadable"), ("odd+100%.npz", "pickled")} <= set_aside


def test_an_empty_folder_has_no_rows(spark, tmp_path):
    assert folder_scan(spark, str(tmp_path)).count() == 0
