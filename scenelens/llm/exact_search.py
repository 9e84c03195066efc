"""Exact top-k search by inner product, in tiles.

Blocks of queries meet shards of vectors as matrix products. Each tile keeps
the k best of every query, and the lists of all tiles are merged as a tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelens.llm.vectors import HITS, best_of_tile, merge_top, tile_hits, usable, with_row
from scenelens.session import ship_package

SHARD_ROWS = 8192
BLOCK_QUERIES = 16384
# Queries whose scores are in memory at a time.
TILE_QUERIES = 512
LARGEST = 2**63 - 1


def integer_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of integer rows, exact; beyond 64 bits they stop at the largest such number."""
    width = queries.shape[1]
    bound = width * int(np.abs(queries.astype(float)).max(initial=0)) * int(np.abs(vectors.astype(float)).max(initial=0))
    if bound < 2**53:  # every partial sum is exact in floating point, which multiplies much faster
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return np.clip(queries.astype(object) @ vectors.T.astype(object), -LARGEST, LARGEST).astype(np.int64)


def exact_top_k(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The k vectors with the highest inner product for every query.

    `vectors` has `id` (long) and `vector` (array of long); `is_query` is a
    condition on it. Returns `query_id`, `rank` from 1, `vec_id` and `score`.
    A query doesn't find itself, ties go to the smaller id, and only vectors of
    equal width are compared. Rows that share an id are found, and answered,
    each by itself. With fewer than k other vectors all are returned.
    """
    ship_package(vectors.sparkSession)
    vectors = with_row(vectors, "scaled-vectors")
    queries = vectors.where(is_query)
    shards, blocks = vectors.count() // SHARD_ROWS + 1, queries.count() // BLOCK_QUERIES + 1
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))
    dealt = vectors.select(
        F.size("vector").alias("width"),
        F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"),
        F.explode(every(blocks)).alias("block"),
        "id",
        "row",
        "vector",
    )
    asked = queries.select(
        F.size("vector").alias("width"),
        F.explode(every(shards)).alias("shard"),
        F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"),
        F.col("id").alias("query_id"),
        F.col("row").alias("query_row"),
        F.col("vector").alias("query"),
    )

    def tile(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame()]
        if len(asked) and len(held):
            own = np.stack(held["vector"])
            for at in range(0, len(asked), TILE_QUERIES):
                part = asked.iloc[at : at + TILE_QUERIES]
                scores = integer_products(np.stack(part["query"]), own)
                # One more than needed, as a query may find itself.
                rows, columns = best_of_tile(scores, k + 1)
                out.append(tile_hits(part, held, rows, columns, scores[rows, columns], key[1], k))
        return pd.concat(out)

    groups = ["width", "shard", "block"]
    found = asked.groupBy(*groups).cogroup(dealt.groupBy(*groups)).applyInPandas(
        tile, HITS.format("long")
    )
    return merge_top(found, shards, k)


def scaled(vector, factor: int = 64):
    """Components as the whole numbers at or below `factor` times their value; huge ones stop at the largest long."""
    return F.transform(
        vector,
        lambda x: F.least(
            F.greatest(F.floor(F.least(F.greatest(x.cast("double") * factor, F.lit(-9e18)), F.lit(9e18))), F.lit(-LARGEST)),
            F.lit(LARGEST),
        ),
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, on scaled whole numbers."""
    rows = usable(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    return exact_top_k(rows.select("id", scaled(F.col("vector")).alias("vector")), F.col("id") % 20 == 0)
