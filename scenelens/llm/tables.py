"""Reading the input tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scenelens.session import run_dir

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `documents` table below a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` below the cluster's shared folder and read it back.

    Later steps start from the written rows, so a lost executor costs no
    replay, and the planner knows the table's real size.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """Add `_row`, a name that no other row has, to a table.

    It tells rows apart whose ids repeat or are null, and stays the same
    however often the table is read: it is the row's place in its Parquet
    file. Rows that don't come from files are stored first.
    """
    place = F.concat_ws(":", "_metadata.file_path", "_metadata.row_index")
    try:
        return df.withColumn("_row", place)
    except AnalysisException:  # no file, so no place in it
        return stored(df, "numbered-rows").withColumn("_row", place)


def buckets_for(rows: int, rows_per_bucket: int = 10_000) -> int:
    """Number of buckets that hold about `rows_per_bucket` rows each."""
    return rows // rows_per_bucket + 1


def running_total(
    df: DataFrame, group: str, bucket: str, order: list[Column], value: Column, out: str
) -> DataFrame:
    """Add `out`: the sum of `value` over the rows of a group before this one.

    A group is read in order of `bucket`, then `order`. Only the rows of one
    bucket are ever sorted in one task: what earlier buckets add comes from
    one sum per bucket. Neither `group` nor `bucket` may be null. `df` is
    read twice, so pass a stored table.
    """
    df = df.withColumn("_value", value)
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(group, bucket)
        .agg(F.sum("_value").alias("_sum"))
        .select(group, bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    )
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(offsets, [group, bucket])
        .withColumn(out, F.col("_offset") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .drop("_value", "_offset")
    )
