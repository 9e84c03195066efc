"""Stream sources and restart-safe sinks.

Frames land in tables with one folder per capture date. A batch looks only into
the folders of its own dates and adds the frames that are missing there, so a
batch that is replayed after a failure adds nothing twice. Summaries of a date
are computed anew from its landed frames whenever a batch touches it.

Other streams write every micro-batch to its own folder named by batch id, in
overwrite mode: a replayed batch replaces its own earlier output. Readers take
the union of the batch folders.
"""

from __future__ import annotations

import datetime
import posixpath
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenelens.session import path_exists
from scenelens.sources.tables import SCHEMAS

BATCH_COLUMN = "batch_id"
CAPTURE_DATE = "capture_date"
# The folder in which Spark keeps the rows of a null partition value.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def read_table_stream(spark: SparkSession, folder: str, name: str | None = None,
                      schema: T.StructType | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder with a declared schema.

    `name` picks one table from a folder that holds several: `<name>.parquet`,
    which is a file or a folder of part files. A name with a `*` picks all
    files that match it.
    """
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if name is None:
        return reader.parquet(folder)
    if "*" in name:
        return reader.option("pathGlobFilter", name).parquet(folder)
    # Spark streams a single file only if its path is a pattern; the braces make it one.
    return reader.parquet(posixpath.join(folder, f"{{{name}.parquet}}"))


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to `root/batch_id=<id>`, replacing a replay's output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(posixpath.join(root, f"{BATCH_COLUMN}={batch_id}"))


def read_batches(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """All batches written by :func:`write_batch` (with a `batch_id` column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def read_landed(spark: SparkSession, root: str, schema: str, dates: Iterable[datetime.date | None] | None = None) -> DataFrame:
    """The frames landed below `root`, of the given capture dates only or of all.

    Only the folders of these dates are listed. Null stands for frames without
    a capture time. Where nothing has landed yet there are no rows.
    """
    schema = f"{schema}, {CAPTURE_DATE} date"
    paths = [root] if dates is None else [posixpath.join(root, f"{CAPTURE_DATE}={date or NO_DATE}") for date in dates]
    paths = [path for path in paths if path_exists(spark, path)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths)


def land_new(batch: DataFrame, root: str, then: Callable[[DataFrame], DataFrame] = lambda new: new) -> list[datetime.date | None]:
    """Add the frames of a batch that `root` lacks, one row per frame_id, and return the batch's capture dates.

    Copies of a frame share its capture time, so only these dates are looked
    up. `then` is applied to the new frames before they are written.
    """
    batch = batch.dropDuplicates(["frame_id"]).withColumn(CAPTURE_DATE, F.to_date("captured_at"))
    dates = [row[0] for row in batch.select(CAPTURE_DATE).distinct().collect()]  # one per day
    landed = read_landed(batch.sparkSession, root, "frame_id long", dates)
    new = then(batch.join(landed.select("frame_id"), "frame_id", "left_anti"))
    new.hint("rebalance", CAPTURE_DATE).write.mode("append").partitionBy(CAPTURE_DATE).parquet(root)
    return dates


def replace_dates(rows: DataFrame, root: str) -> None:
    """Write rows by capture date; dates that they hold lose their earlier rows, others stay."""
    by_date = rows.hint("rebalance", CAPTURE_DATE).write.mode("overwrite").partitionBy(CAPTURE_DATE)
    by_date.option("partitionOverwriteMode", "dynamic").parquet(root)


def compact_dates(spark: SparkSession, root: str, before: datetime.date) -> None:
    """Rewrite the many small files that batches leave for a capture date as few large ones.

    Takes all dates before `before`. Run it while no stream writes to `root`:
    Spark swaps the folder of a date when its new files are complete, and until
    then keeps these in a hidden folder below `root`.
    """
    landed = spark.read.parquet(root)
    replace_dates(landed.where(F.col(CAPTURE_DATE) < F.lit(before)), root)


def run_until_caught_up(query) -> None:
    """Wait for an `availableNow` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def image_file_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Frames that arrive as image files in a folder, decoded by Spark's
    image source, as a stream of (path, image)."""
    from scenelens.sources.tables import IMAGE_STRUCT

    reader = spark.readStream.format("image").schema(T.StructType([T.StructField("image", IMAGE_STRUCT)]))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder).select(F.col("image.origin").alias("path"), "image")
