"""Top-k cosine similarity search without comparing every pair.

Candidates are grouped into cells by k-means over their scaled vectors
u = v / max(|v|, eps), so that cosine(a, b) = u_a . u_b exactly. For a
query q and a cell with centre c, radius r (largest |u - c| in the cell)
and largest member length m, every member u satisfies

    u_q . u <= (|u_q|^2 + m^2 - max(0, |u_q - c| - r)^2) / 2,

an upper bound on the cosine of anything in that cell.

* Approximate search compares each query with the members of its
  `probes` nearest cells, and of all others that are at most `REACH` times
  as far away as the nearest. Many cells that lie in one cluster of the
  data are about equally far from a query, so it reads them all.
* Exact search does that first, takes the k-th best cosine found, and then
  also compares the query with every other cell whose bound reaches it, so
  no better (or tying) candidate is missed.

Comparisons are grouped by cell and run as NumPy matrix products in
`cogroup().applyInPandas`, emitting only each query's best k per cell. A
cell is cut into query blocks x member blocks by hashes of the keys, so a
crowded cell (or one probed by many queries) never puts all its pairs into
one task. The cell model (centres, radii) holds one row per cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenelens.functions import vectors as V
from scenelens.session import cut_lineage, run_dir, ship_package
from scenelens.sources.files import open_file

# Target members per cell when choosing the number of cells. From a million
# candidates on, cells and their members both grow with the square root.
ROWS_PER_CELL = 256
CELLS_PER_ROOT = 4
# Distance, as a multiple of that to the nearest cell, up to which approximate search reads cells.
REACH = 1.06
# Candidates compared by whole vectors after a search by codes, as a multiple of k.
SPARE = 1.5
# Cells chosen for queries that a task holds before it hands them on (4 MB).
CELLS_HELD = 1 << 20
# Queries that a task compares at a time when every pair is compared.
QUERY_ROWS = 4096
# Largest number of candidates the cell centres are fitted on. All
# candidates are assigned to cells and compared; only the k-means fit
# itself sees a seeded sample of them.
MAX_FIT_ROWS = 200_000


def _with_scaled(df: DataFrame, vec_col: str, out_col: str, eps: float = V.COSINE_EPS) -> DataFrame:
    """Add v / max(|v|, eps) as `out_col`.

    The length enters the element-wise division as a repeated array, so it
    is computed once per row rather than once per element (a lambda that
    referred to it directly would have the length inlined into its body).
    """
    length = F.greatest(V.norm(vec_col), F.lit(eps))
    lengths = F.array_repeat(length, F.size(vec_col))
    return df.withColumn(
        out_col, F.zip_with(F.col(vec_col), lengths, lambda x, n: x.cast("double") / n)
    )


class CellModel:
    """Fitted candidate cells: centres, radii and largest member lengths."""

    def __init__(self, centres: np.ndarray, radius: np.ndarray, max_len: np.ndarray):
        self.centres = centres
        self.radius = radius
        self.max_len = max_len

    def chosen_cells(self, choose, batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        """What `choose` takes of each query's cells, given their order by distance, distances and cosine bounds.

        The first column holds the query's vector, others go to `choose`. Cells
        are handed on whenever CELLS_HELD are held, so memory does not grow with
        queries x cells.
        """
        for batch in batches:
            out, held = [], 0
            for u, *more in zip(*(batch[c] for c in batch.columns)):
                dist = np.sqrt(((self.centres - u) ** 2).sum(axis=1))
                gap = np.maximum(0.0, dist - self.radius)
                bound = (u @ u + self.max_len**2 - gap**2) / 2.0
                order = np.argsort(dist, kind="stable").astype(np.int32)
                # A copy, as a slice would keep the order of all cells in memory.
                out.append(choose(order, dist, bound, *more).copy())
                held += len(out[-1])
                if held >= CELLS_HELD:
                    yield pd.Series(out, dtype=object)
                    out, held = [], 0
            if out:
                yield pd.Series(out, dtype=object)

    def _cells(self, choose, *columns: str) -> Column:
        ship_package()

        def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            return self.chosen_cells(choose, batches)

        return F.pandas_udf(chosen, T.ArrayType(T.IntegerType()))(F.struct(*columns))

    def nearest_cells(self, u_col: str, nearest: int, reach: float | None = None) -> Column:
        """array<int>: the `nearest` cells of a query and, if given, all at most `reach` times as far away as the nearest."""

        def choose(order, dist, _):
            within = 0 if reach is None else np.count_nonzero(dist <= reach * dist[order[0]])
            return order[: max(nearest, within)]

        return self._cells(choose, u_col)

    def other_cells(self, u_col: str, least_col: str, nearest: int) -> Column:
        """array<int>: cells beyond the `nearest` that may hold a cosine of at least `least_col`; all of them where that is null."""

        def choose(order, _, bound, least):
            rest = order[nearest:]
            return rest if pd.isna(least) else rest[bound[rest] + 1e-9 >= least]

        return self._cells(choose, u_col, least_col)


def fit_cells(candidates: DataFrame, n_cells: int | None = None,
              seed: int = 42) -> tuple[CellModel, DataFrame]:
    """Cluster candidates (which carry `_u`); return the model and the
    candidates with their `_cell`."""
    n = candidates.count()
    if n_cells is None:
        n_cells = math.ceil(min(n / ROWS_PER_CELL, CELLS_PER_ROOT * math.sqrt(n)))
    n_cells = max(1, min(n_cells, n))
    features = candidates.withColumn("_f", V.to_vector("_u"))
    if n_cells > 1:
        sample = features if n <= MAX_FIT_ROWS else features.sample(MAX_FIT_ROWS / n, seed)
        km = KMeans(k=n_cells, seed=seed, maxIter=10, featuresCol="_f", predictionCol="_cell").fit(sample)
        assigned = km.transform(features).drop("_f")
        centres_list = [np.asarray(c, dtype=np.float64) for c in km.clusterCenters()]
    else:
        assigned = features.drop("_f").withColumn("_cell", F.lit(0))
        centres_list = None
    assigned = assigned.withColumn("_cell", F.col("_cell").cast("int"))
    if centres_list is None:
        mean = assigned.select(F.posexplode("_u")).groupBy("pos").agg(F.avg("col").alias("m"))
        rows = sorted(mean.collect())
        centres_list = [np.array([r["m"] for r in rows], dtype=np.float64)]
    centres = np.stack(centres_list)
    centre_df = candidates.sparkSession.createDataFrame(
        [(i, c.tolist()) for i, c in enumerate(centres)], "_cell int, _centre array<double>"
    )
    stats = (
        assigned.join(F.broadcast(centre_df), "_cell")
        .groupBy("_cell")
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.max(F.sqrt(V.squared_distance("_u", "_centre"))).alias("radius"),
            F.max(V.norm("_u")).alias("max_len"),
        )
    )
    stat_rows = {r["_cell"]: r for r in stats.collect()}
    radius = np.zeros(len(centres))
    max_len = np.zeros(len(centres))
    for j, r in stat_rows.items():
        # Widened a hair so rounding never makes the bound too tight.
        radius[j] = r["radius"] * (1 + 1e-9) + 1e-12
        max_len[j] = min(1.0, r["max_len"] * (1 + 1e-12))
    # Cells without members keep radius and length 0; no query probes them
    # for members, and the block join finds none there.
    return CellModel(centres, radius, max_len), assigned


# Cosines are compared at this many decimals when ranking, so that equal
# cosines computed along different paths tie and the key decides.
RANK_DECIMALS = 12


def _top(pairs: DataFrame, query_keys: Sequence[str], order_keys: Sequence[str], k: int) -> DataFrame:
    w = Window.partitionBy(*query_keys).orderBy(
        F.round("cosine", RANK_DECIMALS).desc(), *[F.col(c).asc() for c in order_keys]
    )
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def _encoded(vectors: pd.Series) -> pd.Series:
    """Short code of each vector: one byte per element, after the size of a step as a 32-bit float."""
    codes = []
    for vector in vectors:
        step = np.float32(np.abs(vector).max(initial=0) / 127) or np.float32(1)
        codes.append(step.tobytes() + np.rint(vector / step).clip(-127, 127).astype(np.int8).tobytes())
    return pd.Series(codes)


def _codes(vec_col: str) -> Column:
    """The codes of :func:`_encoded` as a column."""
    ship_package()
    return F.pandas_udf(_encoded, "binary")(F.col(vec_col))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """One row per vector, from arrays or from the codes of `_codes`."""
    if not isinstance(vectors.iloc[0], bytes):
        return np.stack(vectors.to_numpy())
    raw = np.frombuffer(b"".join(vectors), np.uint8).reshape(len(vectors), -1)
    return raw[:, 4:].view(np.int8) * raw[:, :4].copy().view(np.float32)


def _block_fn(k: int, query_keys: list[str], candidate_keys: list[str], payload: list[str]):
    out_cols = list(query_keys) + list(payload) + ["cosine"]

    def best(q: pd.DataFrame, m: pd.DataFrame) -> pd.DataFrame:
        if len(q) == 0 or len(m) == 0:
            return pd.DataFrame({c: [] for c in out_cols})
        m = m.sort_values(candidate_keys, kind="stable").reset_index(drop=True)
        qm, mm = _matrix(q["_qu"]), _matrix(m["_u"])
        scores = qm @ mm.T
        take = min(k, len(m))
        rows, picks = [], []
        ranked = np.round(scores, RANK_DECIMALS)
        for i in range(len(q)):
            s = ranked[i]
            if take < len(m):
                threshold = np.partition(s, len(m) - take)[len(m) - take]
                idx = np.nonzero(s >= threshold)[0]
            else:
                idx = np.arange(len(m))
            # Highest cosine first; among equals the smaller candidate key.
            idx = idx[np.lexsort((idx, -s[idx]))][:take]
            rows.extend([i] * len(idx))
            picks.extend(idx.tolist())
        res = pd.concat(
            [
                q.iloc[rows][list(query_keys)].reset_index(drop=True),
                m.iloc[picks][list(payload)].reset_index(drop=True),
            ],
            axis=1,
        )
        res["cosine"] = scores[rows, picks]
        return res[out_cols]

    return best


def _compare_blocks(query_cells: DataFrame, cand: DataFrame, k: int, query_keys, candidate_keys,
                    payload, query_rows: int, member_rows: int) -> DataFrame:
    """Best k members per query and probed cell, by blocked matrix products.

    A cell with many probing queries or many members is cut into query
    blocks x member blocks; every (cell, query block, member block) group
    holds at most query_rows x member_rows pairs, so no task grows with the
    size of the crowded cells.
    """
    spark = cand.sparkSession
    q_counts = query_cells.groupBy("_cell").agg(F.count(F.lit(1)).alias("_nq"))
    m_counts = cand.groupBy("_cell").agg(F.count(F.lit(1)).alias("_nm"))
    blocks = (
        q_counts.join(m_counts, "_cell")
        .select(
            "_cell",
            F.ceil(F.col("_nq") / query_rows).cast("int").alias("_bq"),
            F.ceil(F.col("_nm") / member_rows).cast("int").alias("_bm"),
        )
    )
    blocks = F.broadcast(blocks)  # one row per cell of the model
    q = query_cells.join(blocks, "_cell").select(
        *query_keys,
        "_qu",
        "_cell",
        F.pmod(F.xxhash64(*query_keys), F.col("_bq")).cast("int").alias("_qb"),
        F.explode(F.sequence(F.lit(0), F.col("_bm") - 1)).alias("_mb"),
    )
    m = cand.join(blocks, "_cell").select(
        *payload,
        "_u",
        "_cell",
        F.explode(F.sequence(F.lit(0), F.col("_bq") - 1)).alias("_qb"),
        F.pmod(F.xxhash64(*candidate_keys), F.col("_bm")).cast("int").alias("_mb"),
    )
    schema = T.StructType(
        [q.schema[c] for c in query_keys] + [m.schema[c] for c in payload] + [T.StructField("cosine", T.DoubleType())]
    )
    ship_package(spark)
    fn = _block_fn(k, list(query_keys), list(candidate_keys), list(payload))
    return (
        q.groupBy("_cell", "_qb", "_mb")
        .cogroup(m.groupBy("_cell", "_qb", "_mb"))
        .applyInPandas(fn, schema)
    )


def top_k_cosine(queries: DataFrame, candidates: DataFrame, k: int, query_keys: Sequence[str],
                 candidate_keys: Sequence[str], vec_col: str = "embedding",
                 candidate_vec_col: str | None = None, exact: bool = True, probes: int = 2,
                 n_cells: int | None = None, block_rows: int = 2048, seed: int = 42) -> DataFrame:
    """For each query, the k candidates of highest cosine, ranked from 1.

    Ties are broken by `candidate_keys` ascending. Column names of queries
    and candidates must not overlap except for the vector columns. Returns
    query keys, rank, every candidate column but the vector, and cosine.
    """
    candidate_vec_col = candidate_vec_col or vec_col
    query_keys, candidate_keys = list(query_keys), list(candidate_keys)
    # Clustering iterates over the candidates; keep them materialised once.
    cand = cut_lineage(_with_scaled(candidates, candidate_vec_col, "_u").drop(candidate_vec_col))
    model, cand = fit_cells(cand, n_cells, seed)
    cand = cut_lineage(cand)
    payload = [c for c in cand.columns if c not in ("_u", "_cell")]
    q = _with_scaled(queries.select(*query_keys, vec_col), vec_col, "_qu").drop(vec_col)
    q = cut_lineage(q.withColumn("_cells", model.nearest_cells("_qu", probes, None if exact else REACH)))

    def compare(asked):
        query_cells = asked.select(*query_keys, "_qu", F.explode("_cells").alias("_cell"))
        return _compare_blocks(query_cells, cand, k, query_keys, candidate_keys, payload, block_rows, block_rows)

    ranked = _top(compare(q), query_keys, candidate_keys, k)
    if not exact:
        return ranked.select(*query_keys, "rank", *payload, "cosine")

    found = cut_lineage(ranked.select(*query_keys, *payload, "cosine"))
    kth = found.groupBy(*query_keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("cosine").alias("_min")
    ).select(*query_keys, F.when(F.col("_n") >= k, F.col("_min")).alias("_tau"))
    # Only cells that a query still needs are stored with it.
    rest = cut_lineage(
        q.join(kth, query_keys, "left").select(
            *query_keys, "_qu", model.other_cells("_qu", "_tau", probes).alias("_cells")
        )
    )
    return _top(found.unionByName(compare(rest)), query_keys, candidate_keys, k).select(
        *query_keys, "rank", *payload, "cosine"
    )


def _read_members(files: Sequence[str], column: str, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers and vectors of the stored candidates, `rows` at a time, in order of their numbers."""
    for path in files:
        with open_file(path) as file:
            for batch in pq.ParquetFile(file).iter_batches(rows, columns=["_c", column]):
                if batch.num_rows:
                    yield batch["_c"].to_numpy(), _matrix(batch[column].to_pandas())


def _search_all(queries: DataFrame, candidates: DataFrame, k: int, query_keys: Sequence[str],
                candidate_keys: Sequence[str], vec_col: str, candidate_vec_col: str, block_rows: int,
                coded: bool) -> DataFrame:
    """Compare every query with every candidate, by codes first if `coded`.

    Candidates are stored once, in order of their keys. Each task holds some
    queries, reads all candidates block by block and keeps each query's best,
    so what is shuffled and stored grows with the rows and not with the pairs.
    """
    spark = candidates.sparkSession
    scaled = _with_scaled(candidates, candidate_vec_col, "_u").drop(candidate_vec_col)
    scaled = scaled.orderBy(*candidate_keys).withColumn("_c", F.monotonically_increasing_id())
    path = run_dir(spark, "search-candidates")
    (scaled.withColumn("_code", _codes("_u")) if coded else scaled).write.parquet(path)
    cand = spark.read.parquet(path)
    files = sorted(unquote(file) for file in cand.inputFiles())  # part files are named in order
    pool = math.ceil(SPARE * k) if coded else k

    def best(part: pd.DataFrame) -> pd.DataFrame:
        whole = _matrix(part["_qu"])
        near = _matrix(_encoded(part["_qu"])) if coded else whole
        cosines, found = np.full((len(part), pool), -np.inf), np.full((len(part), pool), -1)
        for numbers, members in _read_members(files, "_code" if coded else "_u", block_rows):
            scores = near @ members.T
            # Later candidates have larger keys, so one that ties with the last of the best stays out.
            better = np.round(scores, RANK_DECIMALS) > np.round(cosines[:, -1:], RANK_DECIMALS)
            at = np.flatnonzero(better.any(1))
            every = np.hstack([cosines[at], scores[at]])
            names = np.hstack([found[at], np.broadcast_to(numbers, (len(at), len(numbers)))])
            order = np.argsort(-np.round(every, RANK_DECIMALS), axis=1, kind="stable")[:, :pool]
            cosines[at], found[at] = np.take_along_axis(every, order, 1), np.take_along_axis(names, order, 1)
        if coded:
            for numbers, members in _read_members(files, "_u", block_rows):
                row, place = np.nonzero((found >= numbers[0]) & (found <= numbers[-1]))
                chosen = members[np.searchsorted(numbers, found[row, place])]
                cosines[row, place] = np.einsum("ij,ij->i", whole[row], chosen)
            order = np.lexsort((found, -np.round(cosines, RANK_DECIMALS)), axis=1)[:, :k]
            cosines, found = np.take_along_axis(cosines, order, 1), np.take_along_axis(found, order, 1)
        row, place = np.nonzero(found >= 0)
        keys = part[list(query_keys)].iloc[row].reset_index(drop=True)
        return keys.assign(rank=place + 1, _c=found[row, place], cosine=cosines[row, place])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), QUERY_ROWS):
                yield best(batch.iloc[start : start + QUERY_ROWS])

    ship_package(spark)
    q = _with_scaled(queries.select(*query_keys, vec_col), vec_col, "_qu").select(*query_keys, "_qu")
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(queries.count() / QUERY_ROWS))
    found = [T.StructField("rank", T.IntegerType()), T.StructField("_c", T.LongType()), T.StructField("cosine", T.DoubleType())]
    schema = T.StructType([q.schema[c] for c in query_keys] + found)
    payload = [c for c in cand.columns if c not in ("_u", "_c", "_code")]
    pairs = q.repartition(tasks).mapInPandas(search, schema)
    return pairs.join(cand.select("_c", *payload), "_c").select(*query_keys, "rank", *payload, "cosine")


def exact_top_k_cosine(queries: DataFrame, candidates: DataFrame, k: int, query_keys: Sequence[str],
                       candidate_keys: Sequence[str], vec_col: str = "embedding",
                       candidate_vec_col: str | None = None, block_rows: int = 2048) -> DataFrame:
    """The result of :func:`top_k_cosine` by comparing every query with every candidate.

    It needs no clusters in the data, and is the yardstick for searches that
    skip candidates.
    """
    return _search_all(queries, candidates, k, query_keys, candidate_keys, vec_col,
                       candidate_vec_col or vec_col, block_rows, coded=False)


def coded_top_k_cosine(queries: DataFrame, candidates: DataFrame, k: int, query_keys: Sequence[str],
                       candidate_keys: Sequence[str], vec_col: str = "embedding",
                       candidate_vec_col: str | None = None, block_rows: int = 2048) -> DataFrame:
    """Nearly the result of :func:`exact_top_k_cosine`, found by short codes of the vectors.

    A first pass compares codes of one byte per element. The `SPARE` x k best
    of each query are then compared by their whole vectors: every cosine
    returned is exact, and a neighbour is missed only if rounding puts that
    many others before it. Rows that repeat a key are queries or candidates of
    their own.
    """
    return _search_all(queries, candidates, k, query_keys, candidate_keys, vec_col,
                       candidate_vec_col or vec_col, block_rows, coded=True)
