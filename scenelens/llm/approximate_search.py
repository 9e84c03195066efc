"""Approximate nearest neighbours by inner product, over balanced posting lists.

Vectors near the border of a cluster are listed in several clusters. A graph
over the cluster centres finds the nearest lists of a vector without looking
at all of them, and a query reads only lists that are not much farther than
its nearest one. Searching by inner product becomes searching by distance
with one more component, which gives all vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelens.llm.tables import stored
from scenelens.llm.vectors import HITS, best_of_tile, merge_top, tile_hits, usable, with_row
from scenelens.session import ship_package

# There are as many lists as the root of the table's rows, but no more than this. The centres are
# fitted on a sample of so many vectors per list, 160,000 at most.
MOST_LISTS = 4096
SAMPLE_PER_LIST = 40
# Lists of a vector at most, and how much farther, squared, than the nearest they may be.
COPIES = 2
BORDER = 1.15
# How much farther than the nearest list, squared, a query reads.
REACH = 1.32
# Entries that a query reads at least, which makes the search of small tables exact.
LEAST_READ = 1024
# Links of a centre to its nearest ones, and to random ones that keep the graph together.
NEAR_LINKS, FAR_LINKS = 16, 4
# Rows of the index that one task searches at a time, and queries whose scores are in memory.
GROUP_ROWS = 8192
TILE_QUERIES = 512


@dataclass
class CentreGraph:
    """Cluster centres, each linked to some others."""

    centres: np.ndarray
    links: np.ndarray
    spread: float  # mean squared distance of a vector to its nearest centre

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, rounds: int = 10, seed: int = 3) -> CentreGraph:
        """Cluster the sample into lists of similar size: centres of small lists move into large ones."""
        random = np.random.default_rng(seed)
        lists = min(lists, len(sample))
        centres = sample[random.permutation(len(sample))[:lists]].copy()
        for i in range(rounds):
            near = np.concatenate(
                [distances(sample[at : at + 4096], centres).argmin(1) for at in range(0, len(sample), 4096)]
            )
            sizes = np.bincount(near, minlength=lists)
            order = np.argsort(near, kind="stable")
            edges = np.concatenate([[0], np.cumsum(sizes)])
            filled = np.flatnonzero(sizes)
            centres[filled] = np.add.reduceat(sample[order], edges[filled]) / sizes[filled, None]
            small = np.flatnonzero(sizes < len(sample) / lists / 4)
            if i < rounds - 2:
                large = np.argsort(-sizes, kind="stable")[: len(small)]
                for to, source in zip(small, large, strict=True):
                    members = order[edges[source] : edges[source + 1]]
                    centres[to] = sample[random.choice(members)]
        near_links = np.concatenate(
            [np.argsort(distances(centres[at : at + 1024], centres), 1)[:, 1 : NEAR_LINKS + 1] for at in range(0, lists, 1024)]
        )
        links = np.concatenate([near_links, random.integers(0, lists, (lists, FAR_LINKS))], axis=1)
        for own, row in enumerate(links):  # links that occur twice become links to the centre itself
            distinct = np.unique(row)
            row[:] = own
            row[: len(distinct)] = distinct
        spread = np.mean([distances(sample[at : at + 4096], centres).min(1).mean() for at in range(0, len(sample), 4096)])
        return cls(centres, links, float(spread))

    def nearest(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """About the `count` nearest centres of every point, nearest first, with squared distances.

        All points walk the graph together. Each keeps its best centres so
        far and follows the links of the nearest that it hasn't followed yet.
        """
        each = np.arange(len(points))[:, None]
        count = min(count, len(self.centres))
        start = np.linspace(0, len(self.centres) - 1, count).astype(int)
        best = np.tile(start, (len(points), 1))
        far = distances(points, self.centres[start])
        seen = np.zeros((len(points), len(self.centres)), bool)
        seen[:, start] = True
        followed = np.zeros(best.shape, bool)
        while not followed.all():
            step = np.where(followed, np.inf, far).argmin(1)[:, None]
            followed[each, step] = True
            links = self.links[best[each, step][:, 0]]
            ahead = self.centres[links] - points[:, None]
            gap = np.einsum("pld,pld->pl", ahead, ahead)
            gap[seen[each, links]] = np.inf
            seen[each, links] = True
            best, far = np.hstack([best, links]), np.hstack([far, gap])
            followed = np.hstack([followed, np.isinf(gap)])
            keep = np.argpartition(far, count - 1, axis=1)[:, :count]
            best, far, followed = best[each, keep], far[each, keep], followed[each, keep]
        order = np.argsort(far, axis=1)
        return best[each, order], far[each, order]

    def within(self, points: np.ndarray, ratio: float, sizes: np.ndarray, least: int) -> list[np.ndarray]:
        """For every point, the lists at most `ratio` times as far, squared, as its nearest.

        A point close to a centre counts as if it were at the mean distance,
        and lists are added until they hold `least` entries.
        """
        count = 64
        while True:
            lists, far = self.nearest(points, count)
            close = far <= ratio * np.maximum(far[:, :1], self.spread)
            close |= np.cumsum(sizes[lists], axis=1) - sizes[lists] < least
            if count >= len(self.centres) or not close[:, -1].any():
                return [own[kept] for own, kept in zip(lists, close, strict=True)]
            count *= 2


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return np.maximum(0, (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1))


def levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors divided by the greatest length, with one component that makes all lengths 1."""
    short = vectors / longest
    return np.column_stack([short, np.sqrt(np.maximum(0, 1 - (short**2).sum(1)))]).astype(np.float32)


def directed(queries: np.ndarray) -> np.ndarray:
    """Queries of length 1, which are nearest to the levelled vectors of highest inner product."""
    length = np.sqrt((queries**2).sum(1))
    return np.column_stack([queries / length[:, None], np.zeros(len(queries))]).astype(np.float32)


def approximate_top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """About the k vectors with the highest inner product for every query.

    `vectors` has `id` (long) and `vector` (array of double), none zero.
    `is_query` is a condition on it. Returns `query_id`, `rank`, `vec_id`
    and `score`, the exact inner product. A query doesn't find itself and
    ties go to the smaller id. Rows that share an id are found, and answered,
    each by itself. Every vector is indexed; only the centres come from a
    sample. Vectors of different widths are not compared: each width, of which
    there are few, has an index of its own.
    """
    ship_package(vectors.sparkSession)
    vectors = with_row(vectors, "search-vectors")
    widths = [row[0] for row in vectors.select(F.size("vector")).distinct().collect()]
    found = [_search(vectors.where(F.size("vector") == width), is_query, k) for width in sorted(widths)]
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.union, found) if found else empty


def _search(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """Search vectors of one width."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows, longest = vectors.agg(F.count("*"), F.max(length)).first()
    lists = min(int(rows**0.5) + 1, MOST_LISTS)
    share = min(1.0, SAMPLE_PER_LIST * lists / rows)
    drawn = vectors.where(F.pmod(F.xxhash64("row", F.lit(1)), F.lit(1 << 30)) <= share * (1 << 30)).orderBy("row").toPandas()
    if drawn.empty:  # by chance, in a tiny table
        drawn = vectors.limit(1).toPandas()
    graph = vectors.sparkSession.sparkContext.broadcast(CentreGraph.fit(levelled(np.stack(drawn["vector"]), longest), lists))

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TILE_QUERIES):
                part = batch.iloc[at : at + TILE_QUERIES]
                near, far = graph.value.nearest(levelled(np.stack(part["vector"]), longest), 16)
                kept = far[:, :COPIES] <= BORDER * far[:, :1] + 1e-12
                row, copy = np.nonzero(kept)
                yield part.iloc[row].assign(list=near[row, copy])

    index = stored(vectors.mapInPandas(listed, "id long, vector array<double>, row long, list int"), "posting-lists")
    # One row per list. Lists are dealt to groups of about GROUP_ROWS rows; a larger list is split.
    sizes = np.zeros(lists, np.int64)
    for row in index.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    first = (np.cumsum(sizes) - sizes) // GROUP_ROWS
    parts = sizes // GROUP_ROWS + 1

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TILE_QUERIES):
                part = batch.iloc[at : at + TILE_QUERIES]
                reach = graph.value.within(directed(np.stack(part["vector"])), REACH, sizes, max(LEAST_READ, COPIES * (k + 1)))
                out = []
                for query_id, row, query, own in zip(part["id"], part["row"], part["vector"], reach, strict=True):
                    groups = np.concatenate([np.arange(first[x], first[x] + parts[x]) for x in own])
                    owners = np.repeat(own, parts[own])
                    out += [(int(g), query_id, row, query, owners[groups == g]) for g in np.unique(groups)]
                yield pd.DataFrame(out, columns=["group", "query_id", "query_row", "query", "lists"])

    def searched(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame()]
        if len(asked) and len(held):
            held = held.sort_values("list")
            own, owner = np.stack(held["vector"]), held["list"].to_numpy()
            for at in range(0, len(asked), TILE_QUERIES):
                part = asked.iloc[at : at + TILE_QUERIES]
                queries = np.stack(part["query"])
                reads = np.repeat(np.arange(len(part)), part["lists"].map(len))
                wanted = np.concatenate(part["lists"].to_list())
                scores = np.full((len(part), len(own)), -np.inf)
                for x in np.unique(wanted):
                    a, b = np.searchsorted(owner, [x, x + 1])
                    readers = reads[wanted == x]
                    scores[readers, a:b] = queries[readers] @ own[a:b].T
                # A vector may be in COPIES lists, and one hit may be the query itself. Products of a
                # matrix can differ in their last bits, so near ties are scored again, each alike.
                rows, columns = best_of_tile(scores, COPIES * (k + 1), 1e-9 * longest**2)
                out.append(tile_hits(part, held, rows, columns, (queries[rows] * own[columns]).sum(1), key[0], k))
        return pd.concat(out)

    table = [(x, int(first[x]), int(parts[x])) for x in range(lists)]
    table = vectors.sparkSession.createDataFrame(table, "list int, first long, parts long")
    dealt = index.join(F.broadcast(table), "list").select(  # as many rows as lists, the root of the table's
        (F.col("first") + F.pmod(F.xxhash64("row"), F.col("parts"))).alias("group"), "id", "row", "vector", "list"
    )
    queries = vectors.where(is_query).mapInPandas(asked, "group long, query_id long, query_row long, query array<double>, lists array<int>")
    found = queries.groupBy("group").cogroup(dealt.groupBy("group")).applyInPandas(
        searched, HITS.format("double")
    )
    return merge_top(found, int((first + parts).max()), k)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 nearest of every twentieth embedding among all others; zero vectors take no part."""
    rows = usable(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    rows = rows.select("id", F.col("vector").cast("array<double>").alias("vector")).where(F.exists("vector", lambda x: x != 0))
    return approximate_top_k(rows, F.col("id") % 20 == 0)
