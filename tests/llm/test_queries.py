"""The jobs on whole tables, column by column against plain Python.

All documents, addresses, numbers and labels are made up for the tests.
"""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scenelens.llm import licences, line_dedup, mixing, packing, private_data, quality, ranked_search, sharding, simhash
from tests.llm.test_ranked_search import by_python as ranked_by_python
from tests.llm.test_text_jobs import ODD_TEXTS, PRIVATE_TEXTS, fingerprint_by_python, values_by_python

SHARED_LINE = "All of these pages end with the very same closing line"


def texts():
    random = np.random.default_rng(12)
    words = ["".join(random.choice(list("abcdeé"), random.integers(2, 8))) for _ in range(400)]
    prose = [" ".join(random.choice(words, random.integers(20, 90))) for _ in range(120)]
    lines = [f"{text}\n {SHARED_LINE.upper() if i % 2 else SHARED_LINE}\t" for i, text in enumerate(prose[:12])]
    copies = [prose[20]] * 3 + [prose[21] + " end"]
    noise = [" ".join([words[i]] * 40) for i in range(60)]
    return [*ODD_TEXTS, *PRIVATE_TEXTS, licences.MIT, *lines, *prose, *copies, *noise]


@pytest.fixture(scope="module")
def documents():
    sources = ["web", "books", None, "Zines", "mail"]
    return {3 * i: (text, sources[i % 5]) for i, text in enumerate(texts())}


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    rows = [(doc_id, text, source, "en", 1) for doc_id, (text, source) in documents.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    items = [(doc_id, text) for doc_id, (text, _) in documents.items() if doc_id % 30 == 0]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def by_id(df):
    rows = df.collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_private_data_columns(spark, documents, folder):
    found = by_id(private_data.private_spans(spark, folder))
    assert found.keys() == documents.keys()
    for doc_id, (text, _) in documents.items():
        row, spans = found[doc_id], values_by_python(text)
        counts = Counter(kind for *_, kind in spans)
        assert [row[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [counts[k] for k in ("email", "ip", "card", "phone")]
        listed = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) <= set(row["spans"].split(","))


def test_licence_columns(spark, documents, folder):
    found = by_id(licences.document_licences(spark, folder))
    assert {i for i, row in found.items() if row["licence"]} == {i for i, (text, _) in documents.items() if text == licences.MIT}


def test_line_columns(spark, documents, folder):
    found = by_id(line_dedup.line_deduplicated(spark, folder))
    holders = defaultdict(set)
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    for doc_id, (text, _) in documents.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    assert len(holders[key(SHARED_LINE)]) == 12
    for doc_id, (text, _) in documents.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc_id]
        want = (doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
        assert tuple(found[doc_id]) == want


def test_near_duplicate_columns(spark, documents, folder):
    found = by_id(simhash.document_groups(spark, folder))
    prints = {doc_id: fingerprint_by_python(text) for doc_id, (text, _) in documents.items()}
    group = {}
    for doc_id in sorted(prints):  # the smallest id of a group reaches all others
        todo = [doc_id] if doc_id not in group else []
        while todo:
            one = todo.pop()
            group[one] = doc_id
            todo += [other for other in prints if other not in group and (prints[one] ^ prints[other]).bit_count() <= 4]
    assert {i: (row["fingerprint"], row["component_id"]) for i, row in found.items()} == {
        i: (f"{prints[i]:016x}", group[i]) for i in prints
    }


def test_mix_columns(spark, documents, folder):
    found = by_id(mixing.mixed_documents(spark, folder))
    assert found == by_id(mixing.mixed_documents(spark, folder))
    sizes = {doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, (text, _) in documents.items()}
    of_source, taken, target = Counter(), Counter(), {}
    for doc_id, (_, source) in documents.items():
        of_source[source] += sizes[doc_id]
        taken[source] += found[doc_id]["taken"]
        target[source] = found[doc_id]["target"]
        assert found[doc_id]["size"] == sizes[doc_id] and found[doc_id]["taken"] <= 2 * sizes[doc_id]
    assert all(found[i]["source_size"] == of_source[source] for i, (_, source) in documents.items())
    assert math.isclose(sum(target.values()), 1.5 * sum(sizes.values()))
    assert all(target[s] <= 2 * of_source[s] + 1e-6 and abs(taken[s] - target[s]) <= max(sizes.values()) for s in target)


def test_packing_columns(spark, documents, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.packed_documents(spark, folder).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert pieces.keys() == documents.keys()
    for doc_id, (text, _) in documents.items():
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for row in sorted(pieces[doc_id], key=lambda row: row["start"]):
            own = np.array(ids[at : at + row["length"]], "<u4")
            assert (row["start"], row["doc_tokens"], row["ids_crc32"]) == (at, len(ids), zlib.crc32(own.tobytes()))
            at += row["length"]
        assert at == len(ids)
    for own in sequences.values():
        starts = np.cumsum([0] + [length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == starts[:-1].tolist() and starts[-1] <= 2048


def jump(key, shards):
    """Jump consistent hashing, one key at a time."""
    shard, landing = -1, 0
    while landing < shards:
        shard = landing
        key = (key * 2862933555777941757 + 1) % 2**64
        landing = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_shard_columns(spark, documents, folder):
    found = by_id(sharding.sharded_documents(spark, folder))
    hashes = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.xxhash64("doc_id").alias("key"))
    slots = defaultdict(list)
    for doc_id, key in hashes.collect():
        row, text = found[doc_id], (documents[doc_id][0] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (len(text) + 1, zlib.crc32(text), "key")
        assert (row["shard"], row["grown_shard"]) == (jump(key % 2**64, 8), jump(key % 2**64, 9))
        slots[row["shard"]].append(row["slot"])
    assert len(found) == len(documents)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_quality_columns(spark, documents, folder, tmp_path):
    held_out = lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    repeats = lambda text: len(set((text or "").split())) == 1 and len(text) > 20
    labels = {doc_id: int(not repeats(text)) for doc_id, (text, _) in documents.items()}
    results = []
    for name, flipped in (("true", 0), ("flipped", 1)):  # labels of held-out documents must not matter
        rows = [(i, label ^ (flipped and held_out(i))) for i, label in labels.items()]
        (tmp_path / name).mkdir()
        os.symlink(f"{folder}/documents.parquet", tmp_path / name / "documents.parquet")
        spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        results.append(by_id(quality.scored_documents(spark, f"{tmp_path}/{name}")))
    assert results[0] == results[1] and results[0].keys() == documents.keys()
    for doc_id, row in results[0].items():
        assert row["held_out"] == held_out(doc_id) and 0 <= row["score"] <= 1
        assert row["predicted"] == int(row["score"] >= 0.3)
    unseen = [i for i in documents if held_out(i)]
    assert np.mean([results[0][i]["predicted"] == labels[i] for i in unseen]) > 0.9


def test_ranking_columns(spark, documents, folder):
    docs = [(doc_id, text) for doc_id, (text, _) in documents.items()]
    found = ranked_search.ranked_documents(spark, folder).select("item_id", "rank", "doc_id", "score").collect()
    assert sorted(map(tuple, found), key=str) == ranked_by_python(docs, [row for row in docs if row[0] % 30 == 0])
