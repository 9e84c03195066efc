"""Rank documents for each of a set of query texts by the words they share.

The score of a document is an inner product: every word of a query has a weight
that falls with the number of documents holding it, and every word of a
document a value that grows with its occurrences. Documents become balls: a
ball has a centre, a radius and two halves. Centre and radius bound the score of
every document in a ball, so balls are searched best first until none left can
reach the k-th best score. What is scored is scored exactly, in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from scenelens.llm.tables import read_documents, stored
from scenelens.session import ship_package

# Queries that are searched together. Only their words are counted and held in memory.
BLOCK_ITEMS = 200
# Documents of a ball that isn't divided, and numbers in the matrix of one tree.
LEAF_ROWS = 32
TREE_CELLS = 4_000_000
# Bounds are raised by this share, far more than floating-point sums can be off.
SAFETY = 1e-9
# Lists of one query that are merged at a time.
MERGE_PARTS = 256

# Words are runs of digits, letters and characters beyond ASCII, in UTF-8; only A-Z become a-z.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text in UTF-8, in order."""
    return (text or b"").translate(_WORD_BYTES).split()


def word_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """`doc_id`, `length` in words, and the `words` of the vocabulary that each document holds with their `counts`."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, words, counts = [], [], []
            for text in batch["text"]:
                own = words_of(text.as_py())
                known = Counter(map(shared.value.get, own))
                known.pop(None, None)
                lengths.append(len(own))
                words.append(list(known))
                counts.append(list(known.values()))
            columns = [pa.array(lengths, pa.int64()), pa.array(words, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "length", "words", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(counted, f"doc_id {kind}, length long, words array<int>, counts array<long>")


@dataclass
class Ball:
    """Rows of a matrix around a centre, divided into two halves unless they are few."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    spread: np.ndarray  # the radius along each word alone
    halves: tuple[Ball, ...] = ()

    @classmethod
    def around(cls, matrix: np.ndarray, rows: np.ndarray) -> Ball:
        own = matrix[rows]
        centre = own.mean(0)
        far = np.linalg.norm(own - centre, axis=1)
        spread = np.maximum(own.max(0) - centre, centre - own.min(0))
        ball = cls(rows, centre, float(far.max()), spread)
        if len(rows) > LEAF_ROWS:
            # Cut half-way along the line between two rows that lie far apart.
            one = own[far.argmax()]
            other = own[np.linalg.norm(own - one, axis=1).argmax()]
            order = np.argsort(own @ (other - one), kind="stable")
            half = len(rows) // 2
            ball.halves = cls.around(matrix, rows[order[:half]]), cls.around(matrix, rows[order[half:]])
        return ball

    def bound(self, query: np.ndarray, length: float) -> float:
        """At least the highest inner product of the query with any row in the ball.

        A row leads the centre by no more than the query's length times the
        radius, nor by more than the radii along the query's own words allow.
        """
        lead = min(length * self.radius, float(self.spread @ query))
        return (float(self.centre @ query) + lead) * (1 + SAFETY) + 1


class BestDocuments:
    """The k best documents so far of every query, over any number of trees.

    `queries` has the sorted words of each query and how often they occur,
    `weights` the whole-number weight of every word.
    """

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, k: int):
        self.queries, self.weights, self.k = queries, weights, k
        self.best: list[list[tuple]] = [[] for _ in queries]
        self.scored = 0

    def add(self, ids: list, rows: np.ndarray, words: np.ndarray, values: np.ndarray) -> None:
        """Search the documents `ids`; `values[i]` is that of word `words[i]` in document `rows[i]`."""
        columns, column = np.unique(words, return_inverse=True)
        exact = np.zeros((len(ids), len(columns)), np.int64)
        exact[rows, column] = values
        weights = self.weights[columns]
        # Half of a word's weight goes to each side, so that frequent words hardly count in distances.
        tree = Ball.around(exact * np.sqrt(weights), np.arange(len(ids)))
        for best, (own, counts) in zip(self.best, self.queries, strict=True):
            _, at, held = np.intersect1d(columns, own, assume_unique=True, return_indices=True)
            if len(at):
                query = np.zeros(len(columns))
                query[at] = counts[held] * np.sqrt(weights[at])
                self._search(tree, query, best, lambda rows: exact[np.ix_(rows, at)] @ (counts[held] * weights[at]), ids)

    def _search(self, tree: Ball, query: np.ndarray, best: list[tuple], score: Callable, ids: list) -> None:
        length = float(np.linalg.norm(query))
        waiting, pushed = [(-tree.bound(query, length), 0, tree)], 1
        while waiting:
            below, _, ball = heapq.heappop(waiting)
            least = max(1, -best[-1][0] if len(best) == self.k else 1)
            if -below < least:
                break
            for half in ball.halves:
                heapq.heappush(waiting, (-half.bound(query, length), pushed, half))
                pushed += 1
            if not ball.halves:
                scores = score(ball.rows)
                self.scored += len(scores)
                rows = np.flatnonzero(scores >= least)
                found = [(-int(scores[row]), ids[ball.rows[row]]) for row in rows]
                best[:] = sorted(best + found, key=lambda x: (x[0], x[1] is None, x[1] or 0))[: self.k]


def term_weights(n_docs: int, holders: np.ndarray) -> np.ndarray:
    """Whole-number weights of words that `holders` of `n_docs` documents hold."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders], np.int64)


def term_values(counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_words: int) -> np.ndarray:
    """Values of words by their counts in documents of the given lengths."""
    long = np.array([25 + 75 * int(n) * n_docs // n_words for n in lengths], np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 8 * long)


def _search_block(docs: DataFrame, items: list, id_type: DataType, k: int) -> DataFrame:
    texts: list[Counter] = [Counter(words_of((item["text"] or "").encode())) for item in items]
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*texts)))}
    counted = stored(word_counts(docs, vocabulary), "word-counts")
    n_docs, n_words = counted.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    # One row per word of this block's queries.
    for row in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holders[row["word"]] = row["count"]
    queries = []
    for text in texts:
        own = sorted((vocabulary[word], count) for word, count in text.items())
        queries.append((np.array([w for w, _ in own], np.int64), np.array([c for _, c in own], np.int64)))
    shared = docs.sparkSession.sparkContext.broadcast((queries, term_weights(n_docs, holders)))
    tree_rows = max(LEAF_ROWS, TREE_CELLS // max(1, len(vocabulary)))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        top = BestDocuments(queries, weights, k)
        for batch in batches:
            for start in range(0, batch.num_rows, tree_rows):
                part = batch.slice(start, tree_rows)
                sizes = np.asarray(part["words"].value_lengths())
                rows = np.repeat(np.arange(len(sizes)), sizes)
                counts = np.asarray(part["counts"].flatten())
                values = term_values(counts, np.asarray(part["length"])[rows], n_docs, n_words)
                top.add(part["doc_id"].to_pylist(), rows, np.asarray(part["words"].flatten()), values)
        found = [(no, items[no]["item_id"], doc_id, -below) for no, best in enumerate(top.best) for below, doc_id in best]
        yield pa.RecordBatch.from_pydict(dict(zip(["item_no", "item_id", "doc_id", "score"], [*zip(*found)] or [()] * 4, strict=True)), schema)

    doc_type = docs.schema["doc_id"].dataType
    schema = pa.schema(
        [("item_no", pa.int32()), ("item_id", to_arrow_type(id_type)), ("doc_id", to_arrow_type(doc_type)), ("score", pa.int64())]
    )
    found = counted.where("size(words) > 0").mapInArrow(
        searched, f"item_no int, item_id {id_type.simpleString()}, doc_id {doc_type.simpleString()}, score long"
    )
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # Lists of many tasks are merged in two steps, so that none reads those of all tasks.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))
    some = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_no", part).orderBy(*order))).where(F.col("rank") <= k)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("item_no").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the highest scores above 0 for every item: `item_id`, `rank` from 1, `doc_id`, `score`.

    `docs` has `doc_id` and `text`, `items` has `item_id` and `text`. Equal
    scores go to the smaller doc_id, then to rows without one. Rows that share
    an id are ranked, or answered, each by itself. Null and wordless texts are
    never found and find nothing. Items are the small side: BLOCK_ITEMS of them
    at a time come to the driver, and the documents are read once per block.
    """
    ship_package(docs.sparkSession)
    id_type, rows = items.schema["item_id"].dataType, items.select("item_id", "text").toLocalIterator()
    blocks = []
    while block := list(islice(rows, BLOCK_ITEMS)):
        blocks.append(_search_block(docs, block, id_type, k))
    if not blocks:
        blocks.append(_search_block(docs.limit(0), [], id_type, k))
    return reduce(DataFrame.union, blocks)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that share most with each benchmark item."""
    return rank_documents(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
