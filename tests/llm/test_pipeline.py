"""The stages that turn documents into training windows, on small rows made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline

# The last columns have names that the stages use for their own results.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_lines string, repeats string"
NOTICE = "This notice stands at the foot of every page of this site."


def documents(spark, rows):
    rows = [(i, text, None, source, None if text is None else len(text), "own", "own", "own") for i, text, source in rows]
    return spark.createDataFrame(rows, SCHEMA)


def prose(random, words=30):
    return " ".join("".join(random.choice(list("abcdefghij"), random.integers(3, 9))) for _ in range(words))


@pytest.fixture
def random():
    return np.random.default_rng(8)


@pytest.fixture
def labelled(spark, random, tmp_path):
    """A folder with labels: even documents are bad, odd ones good."""
    labels = [(i, i % 2, 0) for i in range(200)] + [(None, 1, None), (3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_bad_documents_go(spark, random, labelled):
    texts = [prose(random) if i % 2 else " ".join(f"{w}***" for w in prose(random).split()) for i in range(300)]
    rows = [(i, text, "a") for i, text in enumerate(texts)]
    docs = documents(spark, [*rows, (None, texts[1], None), (1, texts[1], "a")])
    kept = corpus_pipeline.good_documents(spark, docs, labelled)
    assert kept.columns == docs.columns
    kept = kept.collect()
    assert Counter(r["doc_id"] for r in kept) == Counter([*range(1, 300, 2), 1, None])
    assert {r["score"] for r in kept} == {"own"}


def test_repeated_lines_go(spark, random):
    texts = [f"{prose(random)}\n{NOTICE}" for _ in range(6)]
    docs = documents(spark, [*[(i, text, "a") for i, text in enumerate(texts)], (None, texts[0], "a"), (7, None, None), (8, "", "a")])
    kept = corpus_pipeline.without_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    found = {r["doc_id"]: r for r in kept.collect()}
    assert [found[i]["text"] for i in range(5)] == [text.split("\n")[0] for text in texts[:5]]
    assert (found[5]["text"], found[None]["text"], found[7]["text"], found[8]["text"]) == (texts[5], texts[0], None, "")
    assert all(r["n_lines"] == "own" and r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in found.values())


def test_one_document_of_each_group_stays(spark, random):
    one, two, three, four = (prose(random) for _ in range(4))
    rows = [(5, one), (3, one), (3, one), (None, one), (4, two), (4, three), (None, four), (None, four), (9, None), (8, " "), (7, "")]
    docs = documents(spark, [(i, text, "a") for i, text in rows])
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([(3, one), (4, two), (4, three), (None, four), (7, "")])


def test_names_of_kept_documents_are_never_broadcast(spark):
    docs = documents(spark, [(i, f"text number {i}", "a") for i in range(20)])
    plan = corpus_pipeline.one_of_each_group(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert re.search("SortMergeJoin.*LeftSemi", plan)


def test_documents_are_mixed_row_by_row(spark):
    rows = [(i, "five words make one text", "abc"[i % 3]) for i in range(300)]
    rows += [(7, "five words make one text", "b")] * 30 + [(None, "five words make one text", None)] * 30 + [(400, None, "a"), (401, "", "a")]
    docs = documents(spark, rows)
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    mixed = mixed.collect()
    # 360 texts are to become 540. Weights 5, 2, 1, 5: the first and the nameless source reach twice their size.
    taken = Counter(r["source"] for r in mixed)
    assert taken == {"a": 200, None: 60, "b": pytest.approx(187, abs=1), "c": pytest.approx(93, abs=1)}
    assert all(r["text"] and r["repeats"] == "own" for r in mixed)
    assert max(Counter(r["doc_id"] for r in mixed if r["doc_id"] not in (7, None)).values()) == 2


def test_windows_hold_all_tokens(spark):
    texts = [(1, "some words " * 3000, "a"), (2, None, None), (None, "", "a"), (2**60 + 1, "two words", "a"), (1, "two words", "a")]
    found = corpus_pipeline.packed_windows(spark, documents(spark, texts), "").collect()
    length = defaultdict(int)
    for r in found:
        assert len(r["ids"]) == 2 * r["length"]
        length[r["doc_id"]] += r["length"]
    assert length.keys() == {1, 2, None, 2**60 + 1}
    assert length[2] == length[None] == 1 and length[1] == sum({r["doc_tokens"] for r in found if r["doc_id"] == 1})


def test_empty_tables_stay_empty(spark, labelled):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, labelled).count() == 0


def test_all_stages_run_in_turn(spark, random, labelled):
    good = [prose(random, 60) for _ in range(150)]
    rows = [(2 * i + 1, f"{text}\n{NOTICE}", "ab"[i % 2]) for i, text in enumerate(good)]
    rows += [(2 * i, " ".join(f"{w}***" for w in prose(random).split()), "a") for i in range(150)]
    rows += [(1000 + i, good[0], "b") for i in range(20)]
    docs = documents(spark, rows)
    docs.write.parquet(f"{labelled}/documents.parquet")
    found = {r["doc_id"] for r in corpus_pipeline.run(spark, labelled).collect()}
    # The copies share their only line, which the last of them keeps.
    assert found <= {2 * i + 1 for i in range(1, 150)} | {1019}
    assert len(found) > 100
