"""Score the quality of documents with supervised subword embeddings.

Words and their character n-grams are hashed to learned vectors. A document
is the average of its vectors, and a softmax layer over it gives the chance
of each label. Stochastic gradient descent trains both on a bounded sample of
labelled documents; every document is then scored over its whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelens.llm.tables import read_documents
from scenelens.session import ship_package

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
NGRAM = 3
# Stands for a word that repeats the one before it, whatever the word is.
SAME_AS_BEFORE = "\x00"
# Labelled documents that a model is trained on at most.
TRAINING_DOCS = 6000
# Words whose scores a task remembers at a time.
CACHED_WORDS = 500_000


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of every word, and the index of the word that each belongs to.

    A word gives one feature for itself and one for each of its character
    n-grams, its start and end marked.
    """
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words])
    owner = np.repeat(np.arange(len(words)), sizes)
    starts = np.cumsum(sizes) - sizes
    mixer = np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(sizes.max(), mixer))
        whole = np.add.reduceat((codes + np.uint64(1)) * powers[np.arange(len(codes)) - starts[owner]], starts)
        grams = np.zeros(max(0, len(codes) - NGRAM + 1), np.uint64)
        for i in range(NGRAM):
            grams = (grams + codes[i : i + len(grams)]) * np.uint64(0xC2B2AE3D27D4EB4F)
        inside = owner[: len(grams)] == owner[NGRAM - 1 :]
        hashes = np.concatenate([whole, grams[inside]])
        hashes ^= hashes >> np.uint64(29)
        hashes *= mixer
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate(
        [np.arange(len(words)), owner[: len(grams)][inside]]
    )


def word_counts(text: str | None) -> Counter:
    """How often each word occurs, and how often a word repeats the one before it."""
    words = (text or "").split()
    counts = Counter(words)
    if same := sum(a == b for a, b in zip(words, words[1:], strict=False)):
        counts[SAME_AS_BEFORE] += same
    return counts


@dataclass
class QualityModel:
    """What the learned vectors and the softmax layer add up to: `gain[f]` is how much
    feature f raises the log odds of label 1, `bias` the log odds of an empty text."""

    gain: np.ndarray
    bias: float

    def scores(self, texts: Iterator[str | None], cache: dict) -> np.ndarray:
        """Chance of label 1 for every text, 0 to 1."""
        out = []
        for text in texts:
            counts = word_counts(text)
            if new := [word for word in counts if word not in cache]:
                if len(cache) > CACHED_WORDS:
                    cache.clear()
                    new = list(counts)
                ids, owner = features(new)
                sums = np.bincount(owner, self.gain[ids], len(new)).tolist()
                cache.update(zip(new, zip(sums, np.bincount(owner, minlength=len(new)).tolist(), strict=True), strict=True))
            total = size = 0
            for word, n in counts.items():
                gain, grams = cache[word]
                total += n * gain
                size += n * grams
            out.append(self.bias + (total / size if size else 0.0))
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def train(texts: list[str | None], labels: list[int], dims: int = 8, epochs: int = 8, rate: float = 0.5, seed: int = 1) -> QualityModel:
    """Fit vectors and softmax layer to labelled texts, one document at a time."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dims, 1 / dims, (BUCKETS, dims)).astype(np.float32)
    layer, bias = np.zeros((dims, 2), np.float32), np.zeros(2, np.float32)
    docs = []
    for text in texts:
        counts = word_counts(text)
        if counts:
            ids, owner = features(list(counts))
            shares = np.bincount(ids, np.array(list(counts.values()))[owner])
            ids = np.flatnonzero(shares)
            docs.append((ids.astype(np.int32), (shares[ids] / shares.sum()).astype(np.float32)))
        else:
            docs.append((np.zeros(0, np.int32), np.zeros(0, np.float32)))
    steps, done = epochs * len(docs), 0
    for _ in range(epochs):
        for i in random.permutation(len(docs)):
            ids, shares = docs[i]
            own = vectors[ids]
            mean = shares @ own
            raw = np.exp(mean @ layer + bias - (mean @ layer + bias).max())
            error = raw / raw.sum()
            error[labels[i]] -= 1
            step = rate * (1 - done / steps)
            # Shares are small in long documents; the root of their number makes up for it.
            vectors[ids] = own - step * np.outer(shares, layer @ error) * len(ids) ** 0.5
            layer -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            done += 1
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCS) -> QualityModel:
    """Train on at most `sample` documents whose `quality` label is 0 or 1.

    The sample is drawn by a hash of doc_id, so it is the same in every run.
    Of rows that share a doc_id one text counts, the first by code point.
    Without usable labels every text scores 0.5.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    known = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = known.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("quality").alias("quality")).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    return train(rows["text"].tolist(), rows["quality"].tolist())


def quality_score(spark: SparkSession, model: QualityModel, text: str = "text") -> Column:
    """The chance that the text in a column is good. Null and empty texts get the model's bias."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache: dict = {}
        for texts in batches:
            yield pd.Series(shared.value.scores(texts, cache))

    return scored(text)


def held_out(doc_id="doc_id"):
    """True for the fifth of all documents whose labels no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """A model trained on the labels of documents that aren't held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return fit_quality(read_documents(spark, data_dir), labels)


def scored_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, and whether it passes."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return docs.withColumn("score", quality_score(spark, quality_model(spark, data_dir))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
