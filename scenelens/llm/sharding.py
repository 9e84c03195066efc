"""Spread documents over shards by jump consistent hashing.

The shard of a row follows from its key and the number of shards alone, with
no ring table to keep. Appending a shard moves only the rows that the new
shard takes, about one in `shards + 1`. Whole rows are written, each shard into
a folder of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scenelens.llm.tables import read_documents, stored
from scenelens.operators.bounded import broadcast_if_small
from scenelens.session import run_dir, ship_package


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard number, 0 to `shards` - 1, of every unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    landing = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = landing[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        landing[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[landing[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of each row by the value of `key`; rows with a null key share one shard."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def write_shards(docs: DataFrame, shards: int, path: str, key: str = "doc_id") -> DataFrame:
    """Write all rows of `docs` below `path`, one folder per shard, and read them back.

    Rows with equal keys go to one shard, and so do those with a null key.
    Spark splits a large shard over several files, even one that holds a
    single key, and each file is sorted by key. Three columns are added, in
    place of any that `docs` has under these names: `shard`; `grown_shard`,
    the row's shard once another one is appended, which is its present one or
    the new one; and `slot`, which numbers the rows of a shard from 0 without
    gaps. An empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    shard = {"shard": shard_of(F.col(key), shards), "grown_shard": shard_of(F.col(key), shards + 1)}
    placed = docs.withColumns(shard).hint("rebalance", "shard").sortWithinPartitions("shard", key).drop("slot")
    placed.write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(placed.schema).parquet(path)
    return with_slots(written).select(*placed.columns, "slot")


def with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of every written shard: a row's slot is its place in its
    file, after the rows of the shard's earlier files. The list of files is sent to
    the rows if it is small, so that whole rows needn't be shuffled for it."""
    file = rows.metadataColumn("_metadata")
    rows = rows.withColumns({"_file": file["file_name"], "_place": file["row_index"]})
    earlier = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("shard", "_file").agg(F.count("*").alias("_rows"))
    files = files.select("shard", "_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    files = broadcast_if_small(stored(files, "shard-files"))
    return rows.join(files, ["shard", "_file"]).withColumn("slot", F.col("_before") + F.col("_place"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents into eight shards, and return where each one lies,
    with the size and checksum of its text there (a null text counts as empty)."""
    text = F.coalesce("text", F.lit(""))
    return write_shards(read_documents(spark, data_dir), 8, run_dir(spark, "sharded-documents")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )
