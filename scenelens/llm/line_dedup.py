"""Drop lines that repeat across documents, such as menus and legal notices.

What is known of every line lies in levelled sorted runs. A batch of
documents is merge-joined against the runs: lines that no run holds are kept
by this batch, all others were seen before. The batch then adds its own run,
and a level that is full is merged into one run of the next, so a new batch meets
few runs however many came before. Spark doesn't know that a run it reads back
is sorted, so joining it sorts it again.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelens.llm.tables import read_documents, stored

MIN_CHARS = 40
MIN_DOCS = 5
BLANKS = " \t\n\x0b\x0c\r"


def line_digest(line: Column, min_chars: int = MIN_CHARS) -> Column:
    """128-bit hash of a line without outer white space and with A-Z as a-z; null for short lines."""
    key = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(key) == F.length(key)
    lowered = F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, ascii_uppercase, ascii_lowercase))
    return F.when(F.length(key) >= min_chars, F.unhex(F.md5(lowered)))


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Sorted runs of line digests, in levels.

    A run has `digest`, `n_docs` (documents of the run that hold the line)
    and `keeper` (the document that keeps it, null if an earlier run names it).
    """

    def __init__(self, runs_per_level: int = 4):
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines with `doc_id` and `digest`.

        Batches must share no documents. The first batch that holds a line
        keeps it, in its largest doc_id.
        """
        own = lines.groupBy("digest").agg(
            F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper")
        )
        if runs := [run.select("digest") for level in self.levels for run in level]:
            known = reduce(DataFrame.union, runs).hint("merge")
            seen = own.join(known, "digest", "left_semi").withColumn("keeper", F.lit(None).cast("long"))
            own = own.join(known, "digest", "left_anti").union(seen)
        self._write(own, 0)

    def _write(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.repartition("digest").sortWithinPartitions("digest"), "line-runs"))
        if len(self.levels[level]) >= self.runs_per_level:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._write(merged, level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return (
            reduce(DataFrame.union, runs)
            .groupBy("digest")
            .agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))
        )

    def totals(self) -> DataFrame:
        """`digest`, `n_docs` and `keeper` over everything added so far."""
        return self._merged([run for level in self.levels for run in level])


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = 4
) -> DataFrame:
    """Remove lines of at least `min_chars` characters that `min_docs` documents share.

    The largest doc_id that holds such a line keeps all its copies. Adds
    or replaces `n_lines` (before dropping) and `n_dropped`, and replaces `text` where
    lines were dropped; other texts, null ones included, stay as they are.
    Rows that share a doc_id are one document; rows without one keep all
    their lines and don't count. `docs` is read twice.
    """
    digests = F.transform(text_lines(F.col("text")), lambda line: line_digest(line, min_chars))
    lines = docs.where("doc_id is not null").select("doc_id", F.explode(digests).alias("digest"))
    lines = stored(lines.where("digest is not null"), "lines")

    # Later documents come first, so that they keep the lines they share with earlier ones.
    cuts = lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.02)
    edges = [None, *sorted({int(cut) for cut in cuts}, reverse=True), None]
    runs = LineRuns()
    for above, at_least in zip(edges, edges[1:], strict=False):
        batch = lines if above is None else lines.where(F.col("doc_id") < above)
        runs.add(batch if at_least is None else batch.where(F.col("doc_id") >= at_least))

    # Stored, so that Spark knows its size: it broadcasts few lines, and splits a very common one over tasks.
    repeated = stored(runs.totals().where(F.col("n_docs") >= min_docs), "repeated-lines")
    dropped = (
        lines.join(repeated, "digest")
        .where("doc_id != keeper")
        .groupBy("doc_id")
        .agg(F.collect_set("digest").alias("_drop"))
    )
    marked = docs.join(dropped, "doc_id", "left").withColumn("_lines", text_lines(F.col("text")))
    kept = F.filter("_lines", lambda line: ~F.coalesce(F.array_contains("_drop", line_digest(line, min_chars)), F.lit(False)))
    marked = marked.withColumn("_kept", F.when(F.col("_drop").isNull(), F.col("_lines")).otherwise(kept))
    return marked.select(
        *[
            F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")).alias("text")
            if name == "text"
            else F.col(name)
            for name in docs.columns
            if name not in ("n_lines", "n_dropped")
        ],
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size("_kept")).cast("long").alias("n_dropped"),
    )


def line_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, dropped lines and checksum of what is left of every document."""
    docs = drop_repeated_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
