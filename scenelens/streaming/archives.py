"""Import feature archives as they land, with Structured Streaming.

Each micro-batch of archive rows is unpacked on the executors in one pass;
its valid vectors and everything set aside are written together into a
batch-id folder, partitioned by outcome and label, so that a batch
replayed after a failure replaces its own output. The checkpoint records
which archive files were taken, so a restart imports none twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelens.sources import archives as A
from scenelens.streaming.sinks import read_batches, run_until_caught_up, write_batch


# Labels are member names and stay text, also when they look like numbers.
LANDED_SCHEMA = "archive string, position long, embedding array<double>, reason string, outcome string, label string"


def import_archive_stream(stream: DataFrame, out_dir: str, checkpoint: str,
                          width: int = A.EMBEDDING_WIDTH, once: bool = True):
    root = posixpath.join(out_dir, "batches")

    def land(batch: DataFrame, batch_id: int) -> None:
        scanned = A.archive_scan(batch, width).withColumn(
            "outcome", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
        )
        write_batch(scanned, root, batch_id, ["outcome", "label"])

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        run_until_caught_up(query)
    return query


def read_imported(spark: SparkSession, out_dir: str) -> DataFrame:
    """The feature table so far: valid vectors of every committed batch."""
    rows = read_batches(spark, posixpath.join(out_dir, "batches"), LANDED_SCHEMA)
    return rows.where(F.col("outcome") == "valid").select("archive", "label", "position", "embedding")


def read_quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, posixpath.join(out_dir, "batches"), LANDED_SCHEMA)
    return rows.where(F.col("outcome") == "quarantine").select(
        "archive", F.col("label").alias("member"), "position", "reason"
    )
