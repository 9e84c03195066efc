"""Ranked search against plain Python over rows made up for the test."""

import math
import re
from collections import Counter

import numpy as np

from scenelens.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in WORD.findall(text or "")]


def by_python(docs, items, k=10):
    counted = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    total = sum(sum(own.values()) for _, own in counted)
    n_docs = sum(bool(own) for _, own in counted)
    holders = Counter(word for _, own in counted for word in own)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, own in counted:
            score = 0
            for word in words(text):
                if tf := own[word]:
                    m = 100 - 75 + (75 * sum(own.values()) * n_docs) // total
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[word] + 1)))
                    score += weight * ((1_000_000_000 * tf) // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, x[3], -x[0]) for rank, x in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def found(spark, docs, items, **options):
    docs = spark.createDataFrame([(*row, 1, "clash") for row in docs], "doc_id long, text string, score int, item_id string")
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted((tuple(r) for r in ranked_search.rank_documents(docs.repartition(3), items, **options).collect()), key=str)


def corpus(rng, rows):
    vocabulary = ["".join(rng.choice(list("abcdeé"), rng.integers(1, 5))) for _ in range(300)]
    frequent = 1 / np.arange(1, 301)
    text = lambda n: " ".join(rng.choice(vocabulary, n, p=frequent / frequent.sum()))
    return [(i, text(rng.integers(1, 120))) for i in range(rows)], text


def test_ranking_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(8)
    docs, text = corpus(rng, 900)
    docs += [(1000, None), (1001, ""), (1002, "?!\x00"), (None, "abc É É"), (1003, text(20_000)), (7, "again"), (7, "again")]
    docs += [(2000 + i, "Same_text: again, AGAIN") for i in range(40)]
    items = [(i, text(30)) for i in range(12)] + [(50, "same again again"), (51, None), (52, "unheardof"), (50, "É"), (None, "abc")]
    items += [(60, docs[5][1]), (61, text(3000))]
    monkeypatch.setattr(ranked_search, "TREE_CELLS", 30_000)  # several trees per task
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", 8)
    assert found(spark, docs, items) == by_python(docs, items)
    assert found(spark, docs, items[:3], k=1) == by_python(docs, items[:3], k=1)


def test_empty_tables_find_nothing(spark):
    assert found(spark, [], [(1, "word")]) == []
    assert found(spark, [(1, "word")], []) == []


def test_far_balls_are_not_scored():
    rng = np.random.default_rng(1)
    groups = rng.integers(0, 8, 800)  # documents of 8 subjects that share no words
    rows = np.repeat(np.arange(800), 5)
    words = np.concatenate([group * 10 + rng.choice(10, 5, replace=False) for group in groups])
    top = ranked_search.BestDocuments([(np.arange(10), np.ones(10, np.int64))], np.full(80, 1000), 5)
    top.add(list(range(800)), rows, words, rng.integers(1, 50, len(rows)) * 1000)
    assert len(top.best[0]) == 5 and all(groups[doc] == 0 for _, doc in top.best[0])
    assert top.scored < 400


def test_bounds_are_never_too_low():
    rng = np.random.default_rng(2)
    matrix = rng.random((300, 20)) * 1e6
    waiting, query = [ranked_search.Ball.around(matrix, np.arange(300))], rng.random(20)
    while waiting:
        ball = waiting.pop()
        assert ball.bound(query, float(np.linalg.norm(query))) >= (matrix[ball.rows] @ query).max()
        waiting += ball.halves
