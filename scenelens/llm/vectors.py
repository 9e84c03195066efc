"""What exact and approximate vector search share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelens.llm.tables import stored

# Lists that are merged at a time.
FAN_IN = 16


def finite(vector: Column) -> Column:
    """True for vectors without null or non-finite components."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) != float("inf"))
    )


def usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """`id` and `vector` of all rows with an id and finite components."""
    return df.where(F.col(id_col).isNotNull() & finite(F.col(vector_col))).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector")
    )


def with_row(vectors: DataFrame, job: str) -> DataFrame:
    """Store the table with a `row` number, which tells rows apart that share an id."""
    return stored(vectors.withColumn("row", F.monotonically_increasing_id()), job)


def best_of_tile(scores: np.ndarray, k: int, slack: float = 0) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of all scores that reach the k-th highest of their row, less `slack`.

    Scores of minus infinity are never returned.
    """
    k = min(k, scores.shape[1])
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k] - slack
    return np.nonzero((scores >= least[:, None]) & (scores > -np.inf))


def first_of_rows(queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first k hits of every query by falling score, then id. A row counts once per query."""
    order = np.lexsort((rows, ids, -scores, queries))
    queries, rows = queries[order], rows[order]
    again = np.zeros(len(queries), bool)
    again[1:] = (queries[1:] == queries[:-1]) & (rows[1:] == rows[:-1])
    order, queries = order[~again], queries[~again]
    return order[np.arange(len(queries)) - np.searchsorted(queries, queries) < k]


# What a tile reports: a query's id and row, the part searched, and a hit's id, row and score.
HITS = "query_id long, query_row long, part long, vec_id long, row long, score {}"


def tile_hits(asked: pd.DataFrame, held: pd.DataFrame, queries: np.ndarray, hits: np.ndarray, scores: np.ndarray, part: int, k: int) -> pd.DataFrame:
    """The k best hits of every query in a tile, itself left out.

    Hit i is between row `queries[i]` of `asked` and row `hits[i]` of `held`.
    """
    query_rows, rows, ids = asked["query_row"].to_numpy()[queries], held["row"].to_numpy()[hits], held["id"].to_numpy()[hits]
    other = np.flatnonzero(query_rows != rows)
    best = other[first_of_rows(queries[other], ids[other], rows[other], scores[other], k)]
    return pd.DataFrame(
        {
            "query_id": asked["query_id"].to_numpy()[queries[best]],
            "query_row": query_rows[best],
            "part": part,
            "vec_id": ids[best],
            "row": rows[best],
            "score": scores[best],
        }
    )


def merge_top(found: DataFrame, parts: int, k: int) -> DataFrame:
    """Merge the top lists of `parts` parts into `query_id`, `rank`, `vec_id`, `score`.

    `found` has the columns of HITS, at most k rows per query and part. Lists
    are merged FAN_IN at a time, level by level, so no task ever holds more
    than FAN_IN lists of a query. A row that several parts found counts once.
    """
    entry = F.struct((-F.col("score")).alias("below"), "vec_id", "row")
    group = ["query_row", "query_id", F.floor(F.col("part") / FAN_IN).alias("part")]
    lists = found.groupBy(*group).agg(F.collect_set(entry).alias("top"))
    lists = lists.withColumn("top", F.slice(F.sort_array("top"), 1, k))
    parts = -(-parts // FAN_IN)
    while parts > 1:
        lists = lists.groupBy(*group).agg(
            F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("top")))), 1, k).alias("top")
        )
        parts = -(-parts // FAN_IN)
    return lists.select("query_id", F.posexplode("top").alias("rank", "hit")).select(
        "query_id",
        (F.col("rank") + 1).cast("int").alias("rank"),
        F.col("hit.vec_id").alias("vec_id"),
        (-F.col("hit.below")).alias("score"),
    )
