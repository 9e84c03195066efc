"""Find personal data, and the words that give it away.

Email addresses, IP addresses, card and phone numbers are found by their
form. Other words can reveal them too: a name that only ever stands next to
one address tells as much as the address. How often words and protected
values occur together across all documents measures this. The information
that a word gives about a value, as a share of what there is to know, decides
whether the word stays, is generalised or is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scenelens.llm.tables import read_documents, stored

# Forms of protected values. They match what plain greedy patterns would, but never go back over
# what they have read, so long runs of digits or letters take linear time.
_NAME = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_NAME})|\G){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
WORD = r"\p{L}\p{N}"

# Different texts in which a word must accompany a value, so that copies of one text prove nothing.
MIN_CONTEXTS = 5
# Shares of a value's information above which a word is generalised, and removed.
GENERALISE, REMOVE = 0.9, 0.97

HIT = "array<struct<kind: string, at: int, value: string, gap: int>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _hits(text: Column, kind: str, pattern: Column, possible: Column) -> Column:
    """Every match with the length of the text before it; the last entry has that of the rest of the text."""
    pairs = F.zip_with(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        F.split(text, pattern, -1),
        lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")),
    )
    hits = F.transform(
        pairs,
        lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("at"), x["value"].alias("value"), x["gap"].alias("gap")),
    )
    hits = F.filter(hits, lambda x: x["value"].isNotNull() | (x["at"] > 0))
    return F.coalesce(F.when(possible, hits), F.array().cast(HIT))


def _placed(hits: DataFrame) -> DataFrame:
    """Turn gaps into `start` and `end`, in code points, and drop the entries without a match."""
    own = Window.partitionBy("_row", "kind").orderBy("at")
    before = own.rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("gap") + F.length("value")).over(before), F.lit(0)) + F.col("gap")
    return (
        hits.withColumn("start", start.cast("int"))
        .withColumn("end", F.col("start") + F.length("value"))
        .where("kind is null or value is not null")
        .drop("at", "gap")
    )


def _named(docs: DataFrame) -> DataFrame:
    """Add `_text`, a hash of the text, and `_doc`, the id; rows without one are told apart by their texts."""
    text = F.xxhash64("text")
    return docs.withColumns({"_text": text, "_doc": F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), text))})


# What a document's spans are found by. None of it is ever null.
TEXT_KEY = ["_doc", "_text"]


def protected_values(docs: DataFrame) -> DataFrame:
    """One row per valid protected value, and one without `kind` for rows of `docs` without any match.

    `valid` is false for matches that only look like a value: IP parts above
    255, cards that fail their check digit, phones of odd length.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    marks = {"email": text.contains("@"), "ip": text.rlike(PATTERNS["ip"]), "card": text.rlike("[0-9][ -]?[0-9]"), "phone": text.contains("+")}
    hits = F.concat(*[_hits(text, kind, F.lit(pattern), marks[kind]) for kind, pattern in PATTERNS.items()])
    rows = _named(docs).select("doc_id", *TEXT_KEY, F.monotonically_increasing_id().alias("_row"), hits.alias("_hits"))
    rows = _placed(rows.select("doc_id", *TEXT_KEY, "_row", F.inline_outer("_hits")))
    digits = _digits(F.col("value"))
    valid = (
        F.when(F.col("kind") == "ip", F.col("value").rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"))
        .when(F.col("kind") == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
        .when(F.col("kind") == "phone", F.length(digits).between(10, 15))
        .otherwise(F.col("kind").isNotNull())
    )
    return rows.withColumn("valid", valid)


def revealing_words(values: DataFrame, docs: DataFrame) -> DataFrame:
    """Words that reveal a protected value: `word` and `disclosure`, the largest share of a value's information.

    The information that word w gives about value v is log(p(v, w) / (p(v) p(w))),
    and what there is to know is -log p(v), with p the share of documents.
    """
    entity = F.when(F.col("kind") == "email", F.lower("value")).when(F.col("kind") == "ip", F.col("value")).otherwise(_digits(F.col("value")))
    held = values.where("valid").select(*TEXT_KEY, "start", "end", entity.alias("entity"))
    n_docs = docs.count()
    # No word can accompany a value in more texts than hold the value.
    holders = held.select(*TEXT_KEY, "entity").distinct()
    n_entity = (
        holders.groupBy("entity")
        .agg(
            F.count_distinct("_text").alias("n_texts"),
            F.count_distinct("_doc").alias("n_entity"),
            F.bit_xor(F.xxhash64(*TEXT_KEY)).alias("_one"),
            F.bit_xor(F.xxhash64(F.lit(1), *TEXT_KEY)).alias("_two"),
        )
        .where((F.col("n_texts") >= MIN_CONTEXTS) & (F.col("n_entity") < n_docs))
    )
    # Values that stand in the very same documents tell the same about every word, so one speaks for all.
    n_entity = n_entity.groupBy("n_texts", "n_entity", "_one", "_two").agg(F.min("entity").alias("entity")).select("entity", "n_entity")
    entities = holders.join(n_entity, "entity").groupBy(TEXT_KEY).agg(F.collect_set(F.struct("entity", "n_entity")).alias("entities"))
    places = held.groupBy(TEXT_KEY).agg(F.sort_array(F.collect_set(F.struct("start", "end", F.lit("removed").alias("kind")))).alias("places"))
    frequent = stored(entities.join(places, TEXT_KEY), "frequent-values")
    if frequent.isEmpty():
        return docs.sparkSession.createDataFrame([], "word string, disclosure double")
    # The words of the values themselves accompany nothing.
    words = F.array_distinct(F.split(F.lower(redact(F.col("text"), F.col("places"))), f"[^{WORD}]+"))
    texts = _named(docs).join(frequent, TEXT_KEY).select(*TEXT_KEY, "entities", words.alias("words"))
    near = stored(texts, "value-holders").select(*TEXT_KEY, "entities", F.explode("words").alias("word")).where("word != ''")
    # Documents with the word and any frequent value are a part of all that hold it. Where even
    # their number makes the word too common, there is no need to count the rest.
    n_near = (
        near.groupBy("word")
        .agg(F.count_distinct("_text").alias("n_texts"), F.count_distinct("_doc").alias("n_near"))
        .where(F.col("n_texts") >= MIN_CONTEXTS)
        .drop("n_texts")
    )

    def share(n_word: Column, together: Column, n_entity: Column) -> Column:
        return 1 + F.log(together / F.greatest(n_word, together)) / F.log(F.lit(float(n_docs)) / n_entity)

    possible = F.filter(
        "entities", lambda e: share(F.col("n_near"), F.least(F.col("n_near"), e["n_entity"]), e["n_entity"]) >= GENERALISE
    )
    pairs = (
        near.join(n_near, "word")
        .select(*TEXT_KEY, "word", "n_near", F.inline(possible))
        .groupBy("entity", "n_entity", "word", "n_near")
        .agg(F.count_distinct("_text").alias("contexts"), F.count_distinct("_doc").alias("together"))
        .where((F.col("contexts") >= MIN_CONTEXTS) & (share(F.col("n_near"), F.col("together"), F.col("n_entity")) >= GENERALISE))
        .drop("n_near")
    )
    pairs = stored(pairs, "word-pairs")
    # Counted before they are joined with the candidates, since common words are among these.
    n_word = (
        docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), f"[^{WORD}]+"))).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n_word"))
    )
    return (
        pairs.join(n_word, "word")
        .groupBy("word")
        .agg(F.max(share(F.col("n_word"), F.col("together"), F.col("n_entity"))).alias("disclosure"))
        .where(F.col("disclosure") >= GENERALISE)
    )


def word_spans(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Where the revealing words stand: `_doc`, `_text`, `start`, `end` and `kind`."""
    words = stored(words, "revealing-words")
    if words.isEmpty():
        return docs.sparkSession.createDataFrame([], "_doc string, _text long, start int, end int, kind string")
    texts = _named(docs).dropDuplicates(TEXT_KEY)
    held = (
        texts.select(*TEXT_KEY, F.explode(F.array_distinct(F.split(F.lower("text"), f"[^{WORD}]+"))).alias("word"))
        .join(words, "word", "left_semi")
        .groupBy(TEXT_KEY)
        .agg(F.array_join(F.collect_set("word"), "|").alias("_words"))
    )
    # One pattern finds all revealing words of a text in one pass, however many there are.
    pattern = F.concat(F.lit(f"(?<![{WORD}])(?:"), F.col("_words"), F.lit(f")(?![{WORD}])"))
    hits = _hits(F.lower("text"), "word", pattern, F.lit(True))
    rows = texts.join(held, TEXT_KEY).select(*TEXT_KEY, F.xxhash64(*TEXT_KEY).alias("_row"), F.inline(hits))
    placed = _placed(rows).join(words, F.col("value") == F.col("word"))
    kind = F.when(F.col("disclosure") >= REMOVE, "removed").otherwise("generalised")
    return placed.select(*TEXT_KEY, "start", "end", kind.alias("kind"))


def find_private(docs: DataFrame) -> DataFrame:
    """`doc_id` and `spans` of every row of `docs`.

    A span has `start`, `end` (code points, end exclusive) and `kind`: email,
    ip, card, phone, or generalised and removed for words that reveal one.
    Spans are sorted by start, then kind in that order. Words inside a
    protected value have no span of their own. Null and empty texts have no
    spans. Repeated rows are each reported. `docs` is read several times.
    """
    docs = docs.select("doc_id", "text")
    values = stored(protected_values(docs), "protected-values")
    order = F.array_position(F.array(*map(F.lit, [*PATTERNS, "generalised", "removed"])), F.col("kind")).cast("int")
    span = F.struct("start", order.alias("order"), "end", "kind")
    base = values.groupBy("_row").agg(
        *[F.first(c).alias(c) for c in ("doc_id", *TEXT_KEY)], F.sort_array(F.collect_list(F.when(F.col("valid"), span))).alias("_base")
    )
    words = word_spans(docs, revealing_words(values, docs)).groupBy(TEXT_KEY).agg(F.collect_list(span).alias("_words"))
    both = base.join(words, TEXT_KEY, "left")
    apart = F.filter("_words", lambda w: ~F.exists("_base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    return both.select("doc_id", *TEXT_KEY, F.sort_array(F.concat("_base", F.coalesce(apart, F.array()))).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """A text with its spans replaced by their kind in brackets; removed words leave nothing.

    Of overlapping spans the first counts.
    """
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def replace(so_far: Column, span: Column) -> Column:
        mark = F.when(span["kind"] == "removed", "").when(span["kind"] == "generalised", "[word]").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        before = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        after = F.struct(F.concat(so_far["done"], before, mark).alias("done"), span["end"].alias("at"))
        return F.when(span["start"] >= so_far["at"], after).otherwise(so_far)

    return F.aggregate(spans, start, replace, lambda x: F.concat(x["done"], F.substring(text, x["at"] + 1, F.length(text))))


def sanitise(docs: DataFrame) -> DataFrame:
    """`docs` with personal data and revealing words taken out of `text`; null texts stay null."""
    spans = find_private(docs).dropDuplicates(TEXT_KEY).select(*TEXT_KEY, F.col("spans").alias("_spans"))
    joined = _named(docs).join(spans, TEXT_KEY, "left")
    clean = F.when(F.size("_spans") > 0, redact(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    return joined.select(*[clean.alias("text") if name == "text" else F.col(name) for name in docs.columns])


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of protected values and the place of all private data in every document."""
    found = find_private(read_documents(spark, data_dir))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
