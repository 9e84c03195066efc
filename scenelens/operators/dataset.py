"""Data-set operators over feature tables: selection, splits, exemplars,
previews and per-class summaries.

Every operator takes and returns DataFrames and names its columns through
parameters where callers may differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenelens.functions import vectors as V

DEFAULT_SEED = 42
TRAIN_SHARE = 70


def select_classes(df: DataFrame, labels: Iterable[str], label_col: str = "label") -> DataFrame:
    """Rows whose label is one of `labels` (exact text match).

    On a feature table partitioned by label this prunes whole partitions.
    """
    return df.where(F.col(label_col).isin(list(labels)))


def hash_bucket(key_cols: Sequence[str], seed: int = DEFAULT_SEED, buckets: int = 100):
    """Bucket in [0, buckets) from MD5 of '<seed>:' + key columns joined by '|'.

    It depends only on the row's own key, so a split is the same at any
    partitioning and row order, and reruns agree.
    """
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols])
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def with_split(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int = DEFAULT_SEED,
    train_share: int = TRAIN_SHARE,
) -> DataFrame:
    """Add `bucket` and `split` ('train' below `train_share`, else 'test')."""
    return df.withColumn("bucket", hash_bucket(key_cols, seed)).withColumn(
        "split", F.when(F.col("bucket") < train_share, "train").otherwise("test")
    )


def split_counts(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per split and label, plus a per-split total with a null label."""
    return (
        df.rollup("split", label_col)
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g"))
        .where(F.col("_g") < 3)
        .select("split", F.col(label_col).alias("label"), "n")
    )


def first_per_group(
    df: DataFrame, group_col: str, order_cols: Sequence[str], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first `k` rows of each group in `order_cols` order, ranked from 1.

    The rank filter lets Spark keep only k rows per group in each task before
    the shuffle, so a very large class never lands whole in one task.
    """
    w = Window.partitionBy(group_col).orderBy(*[F.col(c).asc() for c in order_cols])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def exemplars(
    df: DataFrame, k: int = 2, label_col: str = "label", order_cols=("archive", "position")
) -> DataFrame:
    """The first k vectors of each class, ordered by archive then position."""
    return first_per_group(df, label_col, list(order_cols), k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def preview(df: DataFrame, order_cols: Sequence[str], n: int = 20) -> DataFrame:
    """The first n rows in a fixed order (a per-task top-n, then a merge)."""
    return df.orderBy(*order_cols).limit(n)


def class_union(df: DataFrame, label_col: str = "label", vec_col: str = "embedding") -> DataFrame:
    """Rows, distinct vectors and contributing archives per class, copies kept."""
    return df.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(V.fingerprint(vec_col)).alias("n_distinct"),
        F.countDistinct("archive").alias("n_archives"),
    )


def approx_distinct_vectors(
    df: DataFrame, label_col: str = "label", vec_col: str = "embedding", rsd: float = 0.01
) -> DataFrame:
    """Exact rows and a HyperLogLog estimate of distinct vectors per class."""
    return (
        df.groupBy(label_col)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct(V.fingerprint(vec_col), rsd).alias("approx_distinct"),
        )
        .withColumn("approx_distinct", F.least("approx_distinct", "n_rows"))
    )


def feature_stats(df: DataFrame, label_col: str = "label", vec_col: str = "embedding") -> DataFrame:
    """Per class: rows, archives, zero vectors, norm range and mean element."""
    return (
        df.select(
            label_col,
            "archive",
            V.norm(vec_col).alias("_norm"),
            V.is_zero(vec_col).alias("_zero"),
            V.element_sum(vec_col).alias("_sum"),
            F.size(vec_col).alias("_size"),
        )
        .groupBy(label_col)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("archive").alias("n_archives"),
            F.sum(F.col("_zero").cast("long")).alias("n_zero"),
            F.min("_norm").alias("min_norm"),
            F.avg("_norm").alias("mean_norm"),
            F.max("_norm").alias("max_norm"),
            (F.sum("_sum") / F.sum("_size")).alias("mean_value"),
        )
    )


def vector_roundtrip(df: DataFrame, vec_col: str = "embedding") -> DataFrame:
    """Convert to MLlib vectors and back; report width, norm and exactness."""
    back = V.to_array(V.to_vector(vec_col))
    return df.withColumn("_back", back).select(
        *[c for c in df.columns if c != vec_col],
        F.size("_back").alias("width"),
        V.norm("_back").alias("norm"),
        (F.col("_back") == F.col(vec_col)).alias("same"),
    )


def random_split(df: DataFrame, weights=(0.7, 0.3), seed: int = DEFAULT_SEED) -> DataFrame:
    """Spark's seeded `randomSplit`, tagged 'train' / 'test'.

    Its assignment depends on partitioning and row order as well as the
    seed; :func:`with_split` does not and is the default.
    """
    train, test = df.randomSplit(list(weights), seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))


def union_collections(*collections: DataFrame) -> DataFrame:
    """One data set from several per-class collections; duplicates are kept
    and columns are matched by name."""
    if not collections:
        raise ValueError("nothing to union")
    out = collections[0]
    for more in collections[1:]:
        out = out.unionByName(more, allowMissingColumns=True)
    return out
