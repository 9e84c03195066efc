"""The hash tree against one built in plain Python, on rows made up for the test."""

import hashlib
import zlib
from collections import defaultdict

from scenelens.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, root string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(leaves):
    """The root, and per leaf the siblings on its way up."""
    level, paths, at = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for i, place in enumerate(at):
            pair = level[place // 2 * 2 : place // 2 * 2 + 2]
            paths[i] += [x for k, x in enumerate(pair) if k != place % 2]
        level = [h(*level[i : i + 2]) for i in range(0, len(level), 2)]
        at = [place // 2 for place in at]
    return level[0], paths


def expected(rows):
    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row[2]].append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted(by_lang[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r[:5])))
        trees[lang] = (own, *tree([leaf_of(*r[:5]) for r in own]))
    root, above = tree([trees[lang][1] for lang in langs])
    out = []
    for lang, top in zip(langs, above, strict=True):
        own, subroot, paths = trees[lang]
        for row, path in zip(own, paths, strict=True):
            changed = row[4] is not None and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            out.append((row[0], leaf_of(*row[:5]), subroot, root, h(*path, *top), not changed))
    return sorted(out, key=str)


def check(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    found = manifest.document_proofs(spark, str(folder)).collect()
    assert sorted(((r[0], r[1], r[2], r[3], r[4], r["verified"]) for r in found), key=str) == expected(rows)
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found)


def test_every_row_has_its_place_in_the_tree(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 3)  # so that small trees take several passes
    ids = [*range(0, 90), *range(40_000, 40_050), -5, 1 << 40, (1 << 40) + 70_000]
    rows = [(i, f"text {i} é", ["en", "de", "é", None][i % 4], None if i % 5 == 0 else "s", i % 90 or None, "clash") for i in ids]
    rows += [(None, "no id", "en", "s", 1, "x"), (None, None, None, None, None, None), (None, "", "", "", 2147483647, "")]
    rows += [(3, "again", None, "s", 5, "x")] * 3 + [(3, f"other {i}", None, "s", 5, "x") for i in range(4)]
    check(spark, rows, tmp_path)


def test_a_lone_row_is_its_own_root(spark, tmp_path):
    check(spark, [(7, "only", "en", "s", 4, "x")], tmp_path)


def test_an_empty_table_has_no_proofs(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert manifest.merkle_proofs(rows).count() == 0


def test_ids_far_apart_are_placed_in_order(spark, monkeypatch):
    monkeypatch.setattr(manifest, "DIRECTORY_ROWS", 10)
    rows = [("", (i * 7919 % 100) << 20, f"{i:064x}", 1) for i in range(100)]
    placed = manifest.placed(spark.createDataFrame(rows, "group string, doc_id long, leaf string, n long")).collect()
    assert all(r["slot"] == r["doc_id"] >> 20 and r["group_size"] == 100 for r in placed)
