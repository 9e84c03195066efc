"""Jobs that arrange rows: mixing, packing, sharding and vector search."""

import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from scenelens.llm import approximate_search, exact_search, mixing, packing, sharding
from scenelens.llm.vectors import usable


def test_sources_come_near_their_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 9 else None, 1 + i % 7, 0.5 + i % 2, "clash") for i in range(3000)]
    rows += [(3000, "empty", 0, 0.05, "clash"), (3000, "empty", 0, 0.05, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, weight double, target string")
    found = mixing.mix_sources(docs).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in found) == sorted(
        (r["doc_id"], r["taken"]) for r in mixing.mix_sources(docs.repartition(5)).collect()
    )
    taken, target, size = Counter(), {}, Counter()
    for r in found:
        taken[r["source"]] += r["taken"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
        assert 0 <= r["repeats"] <= 2
    for source in target:
        assert abs(taken[source] - target[source]) <= 7
    # Weights 5, 2, 1 in order of name ("empty" first, null last), with limits filled by hand.
    weights = dict(zip(["empty", "s0", "s1", "s2", "s3", None], [5, 2, 1, 5, 2, 1], strict=True))
    left, open_ = 1.5 * sum(size.values()), set(weights)
    want = {}
    while True:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * unit >= 2 * size[s]}
        if not full:
            break
        want |= {s: 2 * size[s] for s in full}
        left -= sum(2 * size[s] for s in full)
        open_ -= full
    want |= {s: weights[s] * unit for s in open_}
    assert all(abs(want[s] - target[s]) < 1e-6 for s in want)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_buckets_hold_even_numbers_whatever_the_weights(spark, monkeypatch):
    docs = spark.range(400_000).selectExpr(
        "if(id % 3 = 0, null, id) doc_id", "'s' source", "1 + id % 977 size", "if(id % 20 = 0, 0.05D, 0.7D + id % 30 / 100) weight"
    )
    held = []
    monkeypatch.setattr(mixing, "running_total", lambda df, *_: held.append(df) or df.withColumn("_ahead", F.lit(0)))
    mixing.mix_sources(docs)
    sizes = sorted(r["count"] for r in held[0].groupBy("_bucket").count().collect())
    assert len(sizes) == 41 and sizes[-1] < 2 * sizes[len(sizes) // 2]


def test_heavy_documents_are_taken_first(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "if(id < 2000, 'a', 'b') source", "1L size", "if(id % 2 = 0, 1.0D, 0.1D) weight")
    found = mixing.mix_sources(docs, share=0.3).where("repeats > 0").groupBy((F.col("doc_id") % 2).alias("odd")).count()
    counts = {r["odd"]: r["count"] for r in found.collect()}
    assert counts[0] > 4 * counts[1]


def test_packing_loses_no_token(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "hello world", "a <|endoftext|> b", "é　  \n\n x " * 900, "word " * 5000] + ["some words " * i for i in range(1, 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    placed = packing.packed_texts(docs).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in placed:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids"] == ids[at : at + r["length"]].astype("<u2").tobytes()
            at += r["length"]
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= packing.WINDOW
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert packing.packed_texts(docs.limit(0)).count() == 0


def test_plan_uses_every_length_once_and_wastes_little():
    random = np.random.default_rng(2)
    counts = np.bincount(random.lognormal(3, 0.8, 20000).astype(int).clip(1, 64) - 1, minlength=64)
    plan = packing.plan_windows(counts)
    used = np.zeros(64, int)
    for lengths, repeats in plan:
        assert sum(lengths) <= 64
        np.add.at(used, np.array(lengths) - 1, repeats)
    assert (used == counts).all()
    assert (counts * np.arange(1, 65)).sum() / sum(n for _, n in plan) > 0.98 * 64


def test_least_squares_stays_non_negative():
    a = np.array([[1.0, 0, 1], [0, 1, 1]])
    assert np.allclose(packing.non_negative_least_squares(a, np.array([2.0, -1.0])), [2, 0, 0], atol=1e-6)


def test_new_shard_only_takes_rows():
    keys = np.random.default_rng(1).integers(0, 2**63, 20000, dtype=np.uint64)
    for shards in (1, 2, 8, 100):
        now, grown = sharding.jump_hash(keys, shards), sharding.jump_hash(keys, shards + 1)
        moved = now != grown
        assert (grown[moved] == shards).all()
        assert abs(moved.mean() - 1 / (shards + 1)) < 0.02
        assert np.bincount(now, minlength=shards).min() > 0.7 * len(keys) / shards


def test_shards_hold_whole_rows_without_gaps(spark, tmp_path):
    table = [(None, "no id", 1, 5), (7, None, 1, 5), (7, None, 1, 5), *[(i, f"text {i} " * (i % 50), 2, 6) for i in range(500)]]
    docs = spark.createDataFrame(table, "doc_id long, text string, shard int, slot int")
    written = sharding.write_shards(docs, 4, f"{tmp_path}/shards")
    shards = defaultdict(list)
    for r in written.collect():
        shards[r["shard"]].append(r)
    assert sorted(shards) == [0, 1, 2, 3]
    assert all(spark.read.parquet(f"{tmp_path}/shards/shard={i}").count() == len(own) for i, own in shards.items())
    assert Counter((r["doc_id"], r["text"]) for own in shards.values() for r in own) == Counter(row[:2] for row in table)
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in shards.values())
    assert all(r["grown_shard"] in (r["shard"], 4) for own in shards.values() for r in own)
    assert sharding.write_shards(docs.limit(0), 4, f"{tmp_path}/none").count() == 0


def brute_force(vectors, query, k):
    scores = {i: sum(a * b for a, b in zip(v, vectors[query], strict=True)) for i, v in vectors.items() if i != query}
    return sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]


def test_exact_search_equals_brute_force(spark, monkeypatch):
    random = np.random.default_rng(4)
    vectors = {i: random.integers(-3, 4, 5).tolist() for i in range(300)} | {i: [1, 1, 1, 1, 1] for i in range(300, 360)}
    vectors |= {900: [2**40] * 5, 901: [2**40, -1, 0, 0, 2**21]}  # products that floating point can't hold
    monkeypatch.setattr(exact_search, "SHARD_ROWS", 20)  # more shards than are merged at a time
    df = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>")
    found = defaultdict(list)
    for r in exact_search.exact_top_k(df, F.col("id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    limit = exact_search.LARGEST
    for query in [i for i in vectors if i % 20 == 0]:
        want = brute_force(vectors, query, 7)
        assert found[query] == [(i, min(score, limit)) for i, score in want]
    assert exact_search.exact_top_k(df.where("id < 3"), F.lit(True), k=7).count() == 6
    assert exact_search.exact_top_k(df.limit(0), F.lit(True)).count() == 0


def test_approximate_search_finds_most(spark):
    random = np.random.default_rng(6)
    matrix = random.normal(size=(1500, 12))
    matrix[1400:] = matrix[7]  # a vector that occurs often
    vectors = {i: v.tolist() for i, v in enumerate(matrix)}
    df = spark.createDataFrame(list(vectors.items()), "id long, vector array<double>")
    found = defaultdict(dict)
    for r in approximate_search.approximate_top_k(df, F.col("id") % 50 == 0, k=10).collect():
        found[r["query_id"]][r["vec_id"]] = r["score"]
    hits = 0
    for query in range(0, 1500, 50):
        assert len(found[query]) == 10 and query not in found[query]
        assert all(abs(score - matrix[query] @ matrix[i]) < 1e-9 for i, score in found[query].items())
        hits += len(found[query].keys() & dict(brute_force(vectors, query, 10)).keys())
    assert hits >= 0.9 * 300
    assert approximate_search.approximate_top_k(df.where("id < 3"), F.lit(True)).count() == 6
    assert approximate_search.approximate_top_k(df.limit(0), F.lit(True)).count() == 0


def test_both_searches_find_every_width_and_repeated_id(spark, tmp_path):
    random = np.random.default_rng(9)
    table = [(i, random.normal(size=8 if i % 3 else 4).astype("float32").tolist()) for i in range(400)]
    table += [(i, random.normal(size=4).astype("float32").tolist()) for i in (40, 40, 41, 41)] + [(41, table[40][1])] * 2
    spark.createDataFrame(table, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")

    def brute(scale):
        vectors = [scale(np.array(v, float)) for _, v in table]
        found = []
        for q, (query_id, _) in enumerate(table):
            if query_id % 20 == 0:
                others = [r for r in range(len(table)) if r != q and len(vectors[r]) == len(vectors[q])]
                found.append((query_id, sorted((-(vectors[q] @ vectors[r]).round(9), table[r][0]) for r in others)[:20]))
        return found

    def answers(rows):
        out = defaultdict(list)
        for r in rows.collect():
            out[r["query_id"]].append((r["rank"], -round(r["score"], 9), r["vec_id"]))
        return out

    exact = answers(exact_search.exact_neighbours(spark, str(tmp_path)))
    near = answers(approximate_search.approximate_neighbours(spark, str(tmp_path)))
    want = brute(lambda v: np.floor(64 * v))
    assert exact == {i: o for i, o in exact.items() if i in dict(want)} and sum(map(len, exact.values())) == 20 * len(want)
    for query_id in exact:
        expected = [(rank, *hit) for own_id, hits in want if own_id == query_id for rank, hit in enumerate(hits, 1)]
        assert sorted(exact[query_id]) == sorted(expected)
    hits = total = 0
    for query_id, expected in brute(lambda v: v):
        found = Counter((score, vec_id) for _, score, vec_id in near[query_id])
        hits += sum((found & Counter((float(s), i) for s, i in expected)).values())
        total += 20
    assert sum(map(len, near.values())) == total and hits >= 0.9 * total


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [1.0]), (1, [0.5]), (2, None), (3, [None]), (4, [float("nan")]), (5, [float("inf")]), (None, [1.0]), (6, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted((r["id"], r["vector"]) for r in usable(df, "vec_id", "embedding").collect()) == [(1, [0.5]), (1, [1.0]), (6, [])]
