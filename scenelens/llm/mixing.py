"""Mix document sources to target weights by weighted sampling without replacement.

Every document draws an exponential key whose rate is its quality weight
(Efraimidis and Spirakis), so taking documents in order of their keys is a
weighted sample. A source whose target exceeds its size first gives complete
epochs, then the documents whose running word count fits what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scenelens.llm.tables import SPACE, buckets_for, read_documents, running_total, stored

# Weights that the sources take in turn, in order of their names.
SOURCE_WEIGHTS = (5, 2, 1)
# Quality weights whose logarithms are less than this apart may count as one where only numbers are estimated.
WEIGHT_STEP = 0.05


def measured(docs: DataFrame) -> DataFrame:
    """Add `size`, the words of a text, and `weight`, its quality weight.

    The weight is the share of letters among the characters that are not
    white space, at least 0.05. A null or blank text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    shown = F.length(F.regexp_replace(text, f"[{SPACE}]+", ""))
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return docs.withColumns(
        {
            "size": F.regexp_count(text, F.lit(f"[^{SPACE}]+")).cast("long"),
            "weight": F.greatest(F.lit(0.05), F.coalesce(F.try_divide(letters, shown), F.lit(0.0))),
        }
    )


def source_targets(
    docs: DataFrame, share: float = 1.5, most: int = 2, weights: tuple[int, ...] = SOURCE_WEIGHTS
) -> DataFrame:
    """One row per source: `source_no`, `source_size`, `target` words, and `weights`, the
    quality weights that occur, about 5% apart, with their shares of the rows.

    The sources share `share` times all words by weight. No target exceeds
    `most` times its source's size; what is above goes to the other sources
    by weight. Sources are ordered by code point, null last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        docs.groupBy("source", F.floor(F.log("weight") / WEIGHT_STEP))
        .agg(F.sum("size").alias("_size"), F.avg("weight").alias("weight"), F.count("*").alias("_rows"))
        .groupBy("source")
        .agg(
            F.sum("_size").alias("source_size"),
            F.sum("_rows").alias("_all"),
            F.sort_array(F.collect_list(F.struct("weight", F.col("_rows").alias("share")))).alias("weights"),
        )
        .withColumn("weights", F.transform("weights", lambda x: x.withField("share", x["share"] / F.col("_all"))))
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("_w", F.get(F.array(*map(F.lit, weights)), F.pmod(F.col("source_no") - 1, F.lit(len(weights)))))
        .withColumn("_most", F.col("source_size") * most)
    )
    # Sources reach their limit in order of limit per weight. `_level` is what one unit of weight
    # gets once all earlier sources are full; it is highest just when no further source fills up.
    filling = Window.orderBy(F.col("_most") / F.col("_w"), "source_no")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("_most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("_w").over(filling.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    return (
        sources.withColumn("_level", (budget - full) / sharing)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least(F.col("_most").cast("double"), F.col("_level") * F.col("_w")))
        .select("source", "source_no", "source_size", "weights", "target")
    )


def mix_sources(docs: DataFrame, seed: int = 7, keep: tuple[str, ...] = (), **targets) -> DataFrame:
    """Decide how often each document enters the mix.

    `docs` has `doc_id`, `source`, `size` and `weight` and is read several
    times, so pass a stored table. Adds `source_size`, `target`, `repeats`
    (how often the document is taken) and `taken` (words taken), and hands
    the columns in `keep` through. The same rows and seed always give the same
    mix; an empty table gives an empty one, and documents without words are
    never needed to reach a target.
    """
    docs = docs.select("doc_id", "source", "size", "weight", *keep)
    sources = stored(source_targets(docs, **targets), "source-targets")
    # Rows without an id are told apart by what else is known of them.
    unnamed = F.xxhash64("size", "weight", *keep, F.lit(seed))
    name = F.when(F.col("doc_id").isNull(), unnamed).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    uniform = (F.pmod(name, F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    buckets = buckets_for(docs.count())
    # The share of a source's keys that are expected beyond this one, given the source's weights.
    beyond = F.aggregate("weights", F.lit(0.0), lambda total, x: total + x["share"] * F.exp(-F.col("_key") * x["weight"]))
    keyed = (
        docs.withColumnRenamed("source", "_source")
        .join(sources, F.col("_source").eqNullSafe(F.col("source")))
        .drop("_source")
        .withColumn("_key", -F.log(uniform) / F.col("weight"))
        # Smaller keys are in earlier buckets, and the buckets of a source hold about equal numbers.
        .withColumn("_bucket", F.floor((1 - beyond) * buckets))
    )
    order = [F.col("_key"), F.col("doc_id"), F.col("size")]
    ahead = running_total(keyed, "source_no", "_bucket", order, F.col("size"), "_ahead")
    epochs = F.floor(F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0)))
    left = F.col("target") - epochs * F.col("source_size")
    extra = (F.col("_ahead") + F.col("size") / 2 <= left).cast("int")
    return (
        ahead.withColumn("repeats", F.when(F.col("size") > 0, epochs + extra).otherwise(0).cast("int"))
        .withColumn("taken", F.col("repeats") * F.col("size"))
        .drop("_key", "_bucket", "_ahead", "source_no", "weights")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix of all sources."""
    docs = measured(read_documents(spark, data_dir)).select("doc_id", "source", "size", "weight")
    mix = mix_sources(stored(docs, "document-sizes"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
