"""Jobs on whole texts, against plain Python on small rows made up for the tests."""

import hashlib
import re
import textwrap
from collections import defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from scenelens.llm import line_dedup, licences, private_data, quality, simhash

SCHEMA = "doc_id long, text string, size int, spans string"
ODD_TEXTS = [None, "", "   \n\t", "word", "É" * 5000, "long line of text " * 3000, "same text", "same text"]


def table(spark, texts):
    return spark.createDataFrame([(i, text, 1, "clash") for i, text in enumerate(texts)], SCHEMA)


def rows(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_licences_ignore_case_marks_and_spelling(spark):
    texts = [
        licences.MIT,
        "Copyright (c) 2020 Someone\n\n" + licences.MIT.upper().replace("\n", " "),
        licences.ISC + " And more.",
        "Some prose.\n  * licenced UNDER the apache licence, version 2.0\nMore prose.",
        *ODD_TEXTS,
    ]
    found = rows(licences.scan_licences(table(spark, texts)))
    assert len(found) == len(texts)
    assert [found[i]["licence"] for i in range(4)] == ["MIT", "MIT", None, None]
    assert found[3]["notices"] == ["Apache-2.0"]
    assert all(found[i]["licence"] is None and found[i]["notices"] == [] for i in range(4, len(texts)))
    assert licences.scan_licences(table(spark, [])).count() == 0


def test_whole_licences_are_known_however_they_are_laid_out(spark):
    long = dict(sorted((x for x in licences.known_licences() if len(x[1]) > 5000), key=lambda x: len(x[1])))
    assert len(long) == 14
    holder = "Copyright (c) 2020, Someone\nAll rights reserved.\n\n"
    texts = [(name, text) for name, text in long.items()]
    reflow = lambda x: x if "Copyright (C)" in x else " ".join(x.split())
    texts += [(name, "\n\n".join(map(reflow, re.split(r"\n\s*\n", long[name])))) for name in ("Apache-2.0", "CC0-1.0", "MPL-2.0")]
    texts += [(name, f"{title}\n\n{holder}{text}") for name, text in (("BSD-2-Clause", licences.BSD_2), ("BSD-3-Clause", licences.BSD_3)) for title in licences.BSD_TITLES[name]]
    texts += [
        ("BSD-3-Clause", holder + licences.BSD_3.replace("the copyright holder nor", "Example Inc. nor")),
        ("Apache-2.0", long["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Someone")),
        ("GPL-2.0-only", long["GPL-2.0-only"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")),
        ("GPL-3.0-only", long["GPL-3.0-only"].partition("END OF TERMS AND CONDITIONS")[0] + "END OF TERMS AND CONDITIONS\n"),
        (None, long["GPL-3.0-only"][:9000]),
    ]
    found = rows(licences.scan_licences(table(spark, [text for _, text in texts])))
    wrong = [(i, name, found[i]["licence"]) for i, (name, _) in enumerate(texts) if found[i]["licence"] != name]
    assert not wrong


def plain_words(text):
    """Canonical words of a text by the same patterns, applied one after another without Spark."""
    text = text.lower()
    for pattern in (licences.COPYRIGHT_NOTICE, licences.COPYRIGHT_LINE, licences.RIGHTS_RESERVED, licences.LIST_MARK):
        text = regex.sub(pattern, "\n\n" if pattern == licences.COPYRIGHT_NOTICE else "", text)
    text = regex.sub(r"[^\p{L}\p{N}\n]+", " ", text)
    for spelling in sorted(licences.EQUIVALENT_SPELLINGS, key=len, reverse=True):
        text = regex.sub(rf"\b{spelling}\b".replace(" ", r"\s+"), licences.EQUIVALENT_SPELLINGS[spelling], text)
    for pattern, part in (licences.PROGRAM_NAMES | licences.VARYING_PARTS).items():
        text = regex.sub(pattern.replace(" ", r"\s+"), part, text)
    return " ".join(text.split())


def test_whole_licences_are_known_at_any_line_width(spark):
    long = dict(sorted((x for x in licences.known_licences() if len(x[1]) > 5000), key=lambda x: len(x[1])))
    copies = []
    for name, text in long.items():
        paragraphs = [" ".join(part.split()) for part in re.split(r"\n\s*\n", text)]
        copies += [(name, "\n\n".join(textwrap.fill(part, width) for part in paragraphs)) for width in (60, 72, 100)]
        copies.append((name, textwrap.fill(" ".join(paragraphs), 80)))
    assert len(copies) == 56
    docs = table(spark, [text for _, text in copies])
    found = rows(licences.scan_licences(docs))
    assert [found[i]["licence"] for i in range(len(copies))] == [name for name, _ in copies]
    digests = rows(docs.select("doc_id", licences.digest(licences.canonical(docs.text)).alias("digest")))
    for i, (_, text) in enumerate(copies):
        assert digests[i]["digest"] == hashlib.md5(plain_words(text).encode()).hexdigest()


def test_versions_are_no_list_marks(spark):
    texts = [f"Licensed under the GNU General Public License,\nversion {version}. " for version in (2, 3)]
    found = rows(licences.scan_licences(table(spark, texts)))
    assert [found[i]["licence"] for i in range(2)] == ["GPL-2.0-only", "GPL-3.0-only"]


def test_file_headers_are_notices(spark):
    gnu = """the terms of the GNU {} as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
#
# It comes without any warranty.
import this"""
    texts = {
        "Apache-2.0": "# Copyright 2020 Someone\n#\n# " + licences.APACHE_HEADER.replace("\n", "\n# ") + "\n#\n#     http://www.apache.org/licenses/LICENSE-2.0\n#\nimport this",
        "GPL-3.0-or-later": "# Copyright (C) 2020 Someone\n#\n# This program is free software: you can redistribute it and/or modify\n# it under " + gnu.format("General Public License", 3),
        "LGPL-2.1-or-later": "# Thing is free software; you can redistribute it and/or\n# modify it under " + gnu.format("Lesser General Public License", 2.1),
        "MPL-2.0": "/* " + licences.MPL_2_HEADER.replace("\n", "\n * ") + " */\n\nint x;",
    }
    found = rows(licences.scan_licences(table(spark, list(texts.values()))))
    assert [found[i]["notices"] for i in range(len(texts))] == [[name] for name in texts]


# Made-up addresses and numbers; the card number is a public test number.
PRIVATE_TEXTS = [
    "a@b.c_d@e.f and x.y+z@mail.example.org.",
    "+1 (234) 567-8901, 4111 1111 1111 1111 but not 4111 1111 1111 1112",
    "1.2.3.4.5.6.7.8 001.2.3.4 256.1.1.1 @@@ a@b",
    "\U0001f600 é é@b.cd \U0001f600 10.0.0.1",
    "9" * 5000 + "a" * 5000 + "1.2.3." * 200,
    *ODD_TEXTS,
]


def values_by_python(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = [int(x) for x in re.sub("[^0-9]", "", value)]
        odd = sum(digits[::-1][::2]) + sum(sum(divmod(2 * x, 10)) for x in digits[::-1][1::2])
        return {
            "email": True,
            "ip": kind == "ip" and all(int(part) < 256 for part in value.split(".")),
            "card": 14 <= len(digits) <= 19 and odd % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }[kind]

    found = [
        (match.start(), order, match.end(), kind)
        for order, (kind, pattern) in enumerate(patterns.items())
        for match in re.finditer(pattern, text or "")
        if valid(kind, match.group())
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_private_values_equal_plain_patterns(spark):
    found = rows(private_data.find_private(table(spark, PRIVATE_TEXTS)))
    for i, text in enumerate(PRIVATE_TEXTS):
        assert [(s["start"], s["end"], s["kind"]) for s in found[i]["spans"]] == values_by_python(text)


def test_words_that_reveal_a_value_are_taken_out(spark):
    texts = [f"note {i} by Zebulon zeb@example.org about item{i} today" for i in range(8)]
    texts += [f"plain note {i} about something today" for i in range(200)]
    clean = rows(private_data.sanitise(table(spark, texts)))
    assert clean[3]["text"] == "note 3   [email] about item3 today"
    assert clean[100]["text"] == texts[100]
    assert clean[3]["spans"] == "clash"


def test_documents_without_an_id_are_redacted(spark):
    # Made-up notes; half of them have no id, and two have equal texts.
    texts = [f"note {i} by Zebulon zeb@example.org about item{i} today" for i in range(8)]
    rows = [(i if i % 2 else None, text) for i, text in enumerate(texts)] + [(None, texts[1]), (None, None), (None, "plain")]
    rows += [(i, f"plain note {i} about something today") for i in range(100, 300)]
    clean = private_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 100 or doc_id is null")
    want = [f"note {i}   [email] about item{i} today" for i in [*range(8), 1]] + [None, "plain"]
    assert sorted((r["text"] for r in clean.collect()), key=str) == sorted(want, key=str)


def test_many_frequent_values_in_one_text_make_few_pairs(spark):
    # Made-up directories: six editions with 1,000 addresses and as many names.
    page = " ".join(f"name{i} n{i}@example.org" for i in range(1000))
    texts = [f"edition {i} {page}" for i in range(6)] + [f"plain note {i} about something" for i in range(200)]
    clean = rows(private_data.sanitise(table(spark, texts)))
    assert "name7 " not in clean[3]["text"] and "@" not in clean[3]["text"]
    assert clean[100]["text"] == texts[100]


def test_short_names_far_from_a_value_are_taken_out(spark):
    # Made-up letters: the name opens them, the number closes them.
    filler = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    texts = [f"dear Kim {filler(i)} call +1 234 567 8901" for i in range(8)]
    texts += [f"dear all {filler(i)} call later" for i in range(8, 200)]
    clean = rows(private_data.sanitise(table(spark, texts)))
    assert clean[3]["text"] == f"dear  {filler(3)} call [phone]"
    assert clean[100]["text"] == texts[100]


def test_repeated_lines_stay_in_the_last_document(spark):
    line = "This line is long enough to count as one that repeats"
    texts = [f"  {line.upper()}\t\nown line {i} " + "x" * (i % 3) for i in range(9)]
    texts += ["short\nshort", line + "\n" + line, *ODD_TEXTS]
    found = rows(line_dedup.drop_repeated_lines(table(spark, texts)))
    holders = defaultdict(set)
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").lower()
    for i, text in enumerate(texts):
        for x in (text or "").split("\n"):
            holders[key(x)].add(i)
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert (found[i]["n_lines"], found[i]["n_dropped"]) == (len(lines), len(lines) - len(kept))
        assert found[i]["text"] == (text if len(kept) == len(lines) else "\n".join(kept))
    assert line_dedup.drop_repeated_lines(table(spark, [])).count() == 0


def test_runs_are_merged_by_level(spark):
    runs = line_dedup.LineRuns(runs_per_level=2)
    for batch in range(4):
        lines = [(10 * batch + i, bytes([x])) for i in range(3) for x in {batch, 9}]
        runs.add(spark.createDataFrame(lines, "doc_id long, digest binary"))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    totals = rows(runs.totals(), "digest")
    assert (totals[b"\x09"]["n_docs"], totals[b"\x09"]["keeper"]) == (12, 2)
    assert (totals[b"\x03"]["n_docs"], totals[b"\x03"]["keeper"]) == (3, 32)


def fingerprint_by_python(text):
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_plain_python():
    for text in [*ODD_TEXTS, "One two THREE four five", "a b c", "É à b c d e"]:
        assert simhash.fingerprint(text) == fingerprint_by_python(text)


def test_close_fingerprints_are_all_connected(spark, monkeypatch):
    random = np.random.default_rng(5)
    seeds = random.integers(0, 2**63, 20, dtype=np.uint64)
    bits = set(seeds.tolist())
    for _ in range(600):  # groups of neighbours, some just too far apart
        flips = random.choice(64, random.integers(1, 7), replace=False)
        bits.add(int(random.choice(seeds)) ^ sum(1 << int(f) for f in flips))
    bits = sorted(bits)
    root = {b: b for b in bits}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(bits):
        for b in bits[i + 1 :]:
            if (a ^ b).bit_count() <= 4 and find(a) != find(b):
                root[find(b)] = find(a)
    monkeypatch.setattr(simhash, "BLOCK", 16)  # so that buckets are split
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    prints = spark.createDataFrame([(signed(b),) for b in bits], "bits long")
    from scenelens.llm.components import connected_components

    groups = {row["node"]: row["root"] for row in connected_components(simhash.close_links(prints)).collect()}
    ours, theirs = defaultdict(set), defaultdict(set)
    for b in bits:
        ours[groups.get(signed(b), signed(b))].add(b)
        theirs[find(b)].add(b)
    assert sorted(map(sorted, ours.values())) == sorted(map(sorted, theirs.values()))


def test_segment_keys_are_never_broadcast(spark):
    # 45 keys per fingerprint: Spark would take them for a table as small as the fingerprints.
    links = simhash.close_links(spark.range(100).select(F.xxhash64("id").alias("bits")))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_chains_reject_candidates_but_no_close_pair():
    random = np.random.default_rng(3)
    flips = lambda n: sum(1 << int(f) for f in random.choice(64, n, replace=False))
    close = np.array([flips(i % 5) for i in range(5000)], np.uint64)
    assert simhash.has_chain(close, 4).all() and simhash.are_close(close, 4).all()
    # Candidates agree in four whole segments that a chain may have equal, but differ anywhere else.
    masks = simhash.segment_masks(simhash.SEGMENTS)
    places = simhash.chain_places(simhash.SEGMENTS, 4, simhash.EQUAL_SEGMENTS)
    assert len(places) == 45  # of 126 choices of four segments
    far = np.array([flips(20) & ~sum(masks[i] for i in places[k % 45]) for k in range(5000)], np.uint64)
    assert (~simhash.has_chain(far, 4)).mean() > 0.5
    assert (simhash.are_close(far, 4) == (np.bitwise_count(far) <= 4)).all()


def test_near_duplicates_report_every_row(spark):
    found = rows(simhash.near_duplicates(table(spark, ODD_TEXTS)))
    assert [found[i]["component_id"] for i in (0, 1, 2)] == [0, 0, 0]
    assert found[7]["component_id"] == 6
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_quality_is_learned_and_held_out(spark):
    random = np.random.default_rng(0)
    prose = lambda: " ".join("".join(random.choice(list("abcdefgh"), random.integers(2, 7))) for _ in range(40))
    texts = [prose() if i % 2 else " ".join(w + "***" for w in prose().split()) for i in range(300)]
    docs = table(spark, [*texts, *ODD_TEXTS])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(5, None)], "doc_id long, quality int")
    scored = rows(docs.withColumn("score", quality.quality_score(spark, quality.fit_quality(docs, labels))))
    assert all((scored[i]["score"] > 0.5) == bool(i % 2) for i in range(200, 300))
    assert all(0 <= row["score"] <= 1 for row in scored.values())
    unlabelled = quality.fit_quality(docs, labels.limit(0))
    assert rows(docs.withColumn("score", quality.quality_score(spark, unlabelled)))[0]["score"] == pytest.approx(0.5)
