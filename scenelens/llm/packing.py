"""Pack tokenised documents into training windows with little padding.

The histogram of piece lengths decides the packing: ways to fill a window
with at most three lengths are enumerated, non-negative least squares finds
how often to repeat each, and what rounding leaves over is packed greedily,
longest first. Only the histogram, which has a fixed number of bins, reaches
the driver; pieces find their place by their rank within their bin.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scenelens.llm.tables import buckets_for, read_documents, running_total, stored
from scenelens.session import ship_package

WINDOW = 2048
# Lengths are rounded up to multiples of this, which leaves so many bins per window.
BIN_TOKENS = 8
# How the vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 1

# Documents whose tokens are in memory at a time.
CHUNK_DOCS = 256


@cache
def encoding(folder: str | None):
    """The byte-level vocabulary `byte_bpe_50k` in `folder`, or in TOKENIZER_DIR."""
    import tiktoken

    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS
    )


def token_pieces(docs: DataFrame, window: int = WINDOW, folder: str | None = None) -> DataFrame:
    """Tokenise `text` and cut it into full windows and a rest.

    Every document ends with END_OF_DOCUMENT; a null text is empty. Returns a
    stored table with `piece`, a number of its own for every piece, `doc_id`,
    `start` (tokens of the document before it), `length`, `doc_tokens` (tokens
    of the document) and `ids`, the token ids as little-endian 16-bit numbers,
    which hold every id of this vocabulary.
    """
    ship_package(docs.sparkSession)
    columns = ["doc_id", "start", "length", "doc_tokens", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(folder).encode
        for chunk in (batch.slice(at, CHUNK_DOCS) for batch in batches for at in range(0, batch.num_rows, CHUNK_DOCS)):
            rows = []
            for doc, text in enumerate(chunk["text"]):
                ids = np.array([*encode(text.as_py() or "", allowed_special="all"), END_OF_DOCUMENT], "<u2")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((doc, start, len(piece), len(ids), piece.tobytes()))
            doc, *numbers, ids = zip(*rows, strict=True)
            own = chunk["doc_id"].take(pa.array(doc))
            yield pa.RecordBatch.from_arrays([own, *[pa.array(x, pa.int64()) for x in numbers], pa.array(ids, pa.binary())], columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary"
    )
    return stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "token-pieces")


def fillings(bins: int) -> list[tuple[int, ...]]:
    """All ways to fill a window of `bins` with one, two or three lengths."""
    return [
        tuple(x for x in (a, b, bins - a - b) if x)
        for a in range(1, bins + 1)
        for b in range(0, bins - a + 1)
        if (b <= a if b else a == bins) and 0 <= bins - a - b <= b
    ]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |ax - b|, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[free] = -np.inf
        if gain.max() <= 1e-9:
            break
        free[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            used = a[:, free]
            # Lengths that two ways share can make the columns dependent; the small term keeps them solvable.
            trial[free] = np.linalg.solve(used.T @ used + 1e-10 * np.eye(used.shape[1]), used.T @ b)
            low = free & (trial <= 0)
            if not low.any():
                break
            step = (x[low] / np.maximum(x[low] - trial[low], 1e-300)).min()
            x += step * (trial - x)
            free &= x > 1e-12
            x[~free] = 0
        x = trial
    return x


def plan_windows(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Decide which lengths share a window and how often.

    `counts[i]` is the number of pieces that take i + 1 bins, and a window
    takes `len(counts)` bins. Returns (lengths, repeats) pairs that use every
    piece exactly once.
    """
    left = counts.astype(np.int64).copy()
    bins, plan = len(left), []

    def use(lengths: tuple[int, ...], most: int | None = None) -> None:
        need = np.bincount(np.array(lengths) - 1, minlength=bins)
        repeats = int((left[need > 0] // need[need > 0]).min())
        repeats = repeats if most is None else min(repeats, most)
        if repeats:
            plan.append((lengths, repeats))
            left[:] -= repeats * need

    if left.sum():
        ways = [way for way in fillings(bins) if all(left[x - 1] for x in way)]
        if ways:
            a = np.stack([np.bincount(np.array(way) - 1, minlength=bins) for way in ways], axis=1).astype(float)
            solved = non_negative_least_squares(a, left / left.sum()) * left.sum()
            for i in np.argsort(-solved, kind="stable"):
                use(ways[i], round(solved[i]))
    while left.any():
        room, lengths, spare = bins, [], left.copy()
        while room and spare[:room].any():
            length = int(np.flatnonzero(spare[:room])[-1]) + 1
            lengths.append(length)
            spare[length - 1] -= 1
            room -= length
        use(tuple(lengths))
    return plan


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add `sequence_id` and `offset`, the place of every piece.

    `pieces` has a `length` of 1 to `window` tokens and a `piece` number that
    no other row has. It is read several times, so pass a stored table, and is
    shuffled, so leave out its `ids`. Pieces lie in a sequence without gaps.
    """
    bins = -(-window // BIN_TOKENS)
    pieces = pieces.withColumn("_bin", F.ceil(F.col("length") / BIN_TOKENS).cast("int"))
    counts = np.zeros(bins, np.int64)
    for row in pieces.groupBy("_bin").count().collect():  # one row per bin
        counts[row["_bin"] - 1] = row["count"]

    slots, first, sequence = [], dict.fromkeys(range(1, bins + 1), 0), 0
    for lengths, repeats in plan_windows(counts):
        for place, length in enumerate(lengths):
            slots.append((length, first[length], first[length] + repeats, sequence - first[length], place))
            first[length] += repeats
        sequence += repeats
    # At most three slots for each of the few ways to fill a window, however many pieces there are.
    table = pieces.sparkSession.createDataFrame(slots, "_bin int, _from long, _to long, _shift long, _place int")

    spread = F.pmod(F.xxhash64("piece"), F.lit(buckets_for(int(counts.sum()))))
    ranked = running_total(pieces.withColumn("_bucket", spread), "_bin", "_bucket", [F.col("piece")], F.lit(1), "_rank")
    inside = Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranked.alias("p")
        .join(
            F.broadcast(table).alias("t"),
            F.expr("p._bin = t._bin and p._rank >= t._from and p._rank < t._to"),
        )
        .withColumn("sequence_id", F.col("_rank") + F.col("_shift"))
        .withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
        .select("p.*", "sequence_id", "offset")
        .drop("_bin", "_bucket", "_rank")
    )


def packed_texts(docs: DataFrame) -> DataFrame:
    """The pieces of all texts with their token `ids` and their place in windows of tokens."""
    pieces = token_pieces(docs)
    places = pack(pieces.select("piece", "length")).select("piece", "sequence_id", "offset")
    return pieces.join(places, "piece").drop("piece")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in windows of 2048 tokens, with the checksum of its ids."""

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return ids.map(lambda own: zlib.crc32(np.frombuffer(own, "<u2").astype("<u4").tobytes()))

    pieces = token_pieces(read_documents(spark, data_dir))
    return pack(pieces.withColumn("ids_crc32", checksum("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
