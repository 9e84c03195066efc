"""Find near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most a few bits are found by pigeonring
filtering. The 64 bits form a ring of segments. If two fingerprints differ in
at most d bits, some run of consecutive segments starts with an equal segment
and never holds more differences than its share of d, however far it is
followed. So they agree in whole segments at a few known places of that run.
Only fingerprints that do are candidates, and only candidates with such a run
are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelens.llm.components import connected_components
from scenelens.llm.tables import read_documents, stored
from scenelens.session import ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 9
EQUAL_SEGMENTS = 4
# Consecutive segments whose differences are summed up before a candidate is compared in full.
CHAIN = 6
# Fingerprints of one bucket that are compared in one task at a time.
BLOCK = 2048


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if over half the shingle hashes have it.

    Words are separated by ASCII white space and A-Z count as a-z. A text
    with fewer words than a shingle is one shingle; one without words, or a
    null one, has fingerprint 0.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(0, len(words) - words_per_shingle)
    stops = ends[min(words_per_shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], 42) for a, b in zip(starts[: last + 1].tolist(), stops.tolist(), strict=True)], "<u8"
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):  # a bounded number of unpacked bits at a time
        part = hashes[at : at + 65536]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """`doc_id` and `bits`, the fingerprint of `text` as a signed 64-bit number."""
    ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), words_per_shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, bits long")


def chain_places(segments: int, max_bits: int, equal: int) -> list[tuple[int, ...]]:
    """Sets of segments that a chain within its budget may have equal.

    A chain of n segments may hold n * max_bits / segments differences, so at
    least n minus that many of its segments are equal. Every way to place the
    first `equal` equal segments of a chain is listed, from each start.
    """
    found = set()
    for rest in combinations(range(1, segments), equal - 1):
        places = (0, *rest)
        # The k-th equal segment comes no later than the budget of the chain up to it forces.
        latest = [next(n for n in range(1, segments + 1) if n - n * max_bits // segments > k) for k in range(equal)]
        if all(place < end for place, end in zip(places, latest, strict=True)):
            found |= {tuple(sorted((start + place) % segments for place in places)) for start in range(segments)}
    return sorted(found)


def segment_masks(segments: int) -> list[int]:
    """Bit masks of consecutive segments that cover 64 bits."""
    edges = [64 * i // segments for i in range(segments + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]


def has_chain(differences: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether CHAIN consecutive segments keep within the budget of every length, from any start.

    `differences` has the differing bits of pairs. Pairs that differ in up to
    `max_bits` bits always have such a chain.
    """
    counts = np.bitwise_count(differences[:, None] & np.array(segment_masks(SEGMENTS), np.uint64)).astype(np.int64)
    sums = np.cumsum(np.hstack([np.zeros((len(counts), 1), np.int64), counts, counts[:, : CHAIN - 1]]), axis=1)
    within = np.ones((len(counts), SEGMENTS), bool)
    for length in range(1, CHAIN + 1):
        within &= sums[:, length : length + SEGMENTS] - sums[:, :SEGMENTS] <= length * max_bits // SEGMENTS
    return within.any(1)


def are_close(differences: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether pairs differ in up to `max_bits` bits; those without a chain are not compared in full."""
    close = has_chain(differences, max_bits)
    close[close] = np.bitwise_count(differences[close]) <= max_bits
    return close


def forest(bits: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within `bits` that connect all that can be reached over close pairs.

    At most one link per fingerprint is returned, whatever the number of close pairs.
    """
    links, waiting = [], np.arange(len(bits))
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            close = are_close(bits[waiting] ^ bits[at], max_bits)
            links += [(at, other) for other in waiting[close]]
            reached += waiting[close].tolist()
            waiting = waiting[~close]
    return links


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links `a`, `b` between distinct fingerprints `bits` that differ in up to `max_bits` bits.

    The links connect exactly what all close pairs would connect, but grow
    with the number of fingerprints, not of pairs. A bucket of more than
    BLOCK fingerprints is split, and every two of its parts are compared.
    """
    if not 0 <= max_bits < SEGMENTS - EQUAL_SEGMENTS + 1:
        raise ValueError(f"max_bits must be 0 to {SEGMENTS - EQUAL_SEGMENTS}")
    ship_package(prints.sparkSession)
    masks = segment_masks(SEGMENTS)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    places = [signed(sum(masks[i] for i in chosen)) for chosen in chain_places(SEGMENTS, max_bits, EQUAL_SEGMENTS)]
    keys = prints.select(
        "bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(mask)) for mask in places])).alias("place", "key")
    )
    shared = keys.groupBy("place", "key").count().where("count > 1")
    parts = F.ceil(F.col("count") / BLOCK).cast("int")
    # Spark takes the keys for as few rows as the fingerprints and would broadcast them, so the join is named.
    # Part p meets every part q: the pair (least, greatest) names the comparison.
    members = (
        keys.join(shared.hint("merge"), ["place", "key"])
        .withColumn("_parts", parts)
        .withColumn("_part", F.pmod(F.xxhash64("bits"), F.col("_parts")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .select(
            F.xxhash64("place", "key", F.least("_part", "_other"), F.greatest("_part", "_other")).alias("bucket"), "bits"
        )
    )
    members = members.repartition("bucket").sortWithinPartitions("bucket", "bits")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(rows: np.ndarray) -> pd.DataFrame:
            starts = np.flatnonzero(np.diff(rows[:, 0], prepend=rows[0, 0] - 1))
            sizes = np.diff(starts, append=len(rows))
            bits = rows[:, 1].astype(np.uint64)
            twos = starts[sizes == 2]
            twos = twos[are_close(bits[twos] ^ bits[twos + 1], max_bits)]
            pairs = [np.stack([twos, twos + 1], axis=1)]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
                if links := forest(bits[start : start + size], max_bits):
                    pairs.append(np.array(links) + start)
            at = np.concatenate(pairs)
            return pd.DataFrame({"a": rows[at[:, 0], 1], "b": rows[at[:, 1], 1]})

        held = np.empty((0, 2), np.int64)
        for batch in batches:
            held = np.concatenate([held, batch.to_numpy(np.int64)])
            whole = np.searchsorted(held[:, 0], held[-1, 0]) if len(held) else 0  # the last bucket may go on
            if whole:
                yield found(held[:whole])
                held = held[whole:]
        if len(held):
            yield found(held)

    return members.mapInPandas(link, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """`doc_id`, `bits` and `component_id` of every document.

    Documents are linked when their fingerprints differ in at most `max_bits`
    bits; `component_id` is the smallest doc_id that can be reached over
    links, the document's own included. Texts without words all have
    fingerprint 0 and are linked like any others. `doc_id` may have any type
    that can be ordered.
    """
    prints = stored(with_fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = stored(connected_components(close_links(distinct.select("bits"), max_bits)), "fingerprint-groups")
    grouped = distinct.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(first, "root").select("bits", "component_id")
    return prints.join(classes, "bits", "left").select("doc_id", "bits", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_documents(spark, data_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
