"""Turn raw documents into packed training windows.

Low-quality documents go, repeated lines and near-duplicates too; what is
left is mixed by source and packed into windows of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelens.llm.line_dedup import drop_repeated_lines
from scenelens.llm.mixing import measured, mix_sources
from scenelens.llm.packing import packed_texts
from scenelens.llm.quality import fit_quality, held_out, quality_score
from scenelens.llm.simhash import near_duplicates
from scenelens.llm.tables import numbered, read_documents, stored

MIN_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score reaches MIN_QUALITY, by a model learned from `labels`."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return docs.where(quality_score(spark, fit_quality(docs, labels)) >= MIN_QUALITY)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that many share. Null texts stay null."""
    rest = F.struct(*[name for name in docs.columns if name != "text"]).alias("rest")
    shorter = drop_repeated_lines(docs.select("doc_id", "text", rest))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return shorter.select(*[new.get(name, F.col("rest")[name].alias(name)) for name in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every near-duplicate group: the one with the smallest doc_id, null last.

    Of repeated rows one stays, and so does one of all texts without words.
    """
    rows = numbered(docs)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("doc_id")
    firsts = near_duplicates(rows.select(key, "text")).where("doc_id = component_id").select("doc_id._row")
    # Row names take far more memory than their compressed files, so Spark must not broadcast them.
    return rows.join(firsts.hint("merge"), "_row", "left_semi").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: never, once or twice.

    Texts without words are never taken. Repeated rows count one by one.
    """
    rows = numbered(docs)
    sizes = measured(rows.select("_row", "doc_id", "source", "text")).drop("text")
    mix = mix_sources(stored(sizes, "document-sizes"), keep=("_row",)).where("repeats > 0")
    copies = mix.select("_row", F.explode(F.sequence(F.lit(1), "repeats")).alias("_copy"))
    return rows.join(copies, "_row").select(docs.columns)


def packed_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every piece of every document, and its place in windows of tokens."""
    return packed_texts(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each stage is stored before the next one reads it."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
