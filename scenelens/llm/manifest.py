"""Merkle tree over a dataset: a digest of all rows, and a proof for each.

Rows of one language are the leaves of a subtree, in order of their ids, and
the subtrees' roots are the leaves of the tree above. Bitmaps of the ids tell
the place of a row: those of all tasks are merged, a directory holds how many
rows come before each bitmap, and the set bits before a row's own are counted.
The leaves are so never sorted. Slot arrays, keyed by the place, then reduce
several levels of the tree at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scenelens.llm.tables import buckets_for, read_documents, running_total, stored
from scenelens.session import ship_package

# Bits of an id that its place in a bitmap takes; Spark's bitmaps have 4 KB.
BITMAP_BITS = 15
# Levels of the tree that one task reduces at a time, over slot arrays of 2 ** LEVELS nodes.
LEVELS = 12
# Bitmaps that are sorted in one task to find how many rows come before each.
DIRECTORY_ROWS = 1_000_000

# A path has one entry per level: the side that the sibling stands on (`=` without one) and its digest.
ENTRY = 65
ALONE = "=" + "0" * 64


def digest(*parts: str) -> str:
    """Lower-case hexadecimal SHA-256 of the parts, joined."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values: each with its length in bytes, or `-` if it is null."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def reduced(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes of every level above `nodes`, up to `levels` of them."""
    out = [nodes]
    for _ in range(levels):
        below = out[-1]
        out.append([digest(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return out


def folded(leaf: str, path: str) -> str:
    """The root that a leaf and its path give."""
    for at in range(0, len(path), ENTRY):
        side, sibling = path[at], path[at + 1 : at + ENTRY]
        leaf = digest(sibling, leaf) if side == "<" else digest(leaf, sibling) if side == ">" else digest(leaf)
    return leaf


def siblings(path: str) -> list[str]:
    """The digests of a path, levels without a sibling left out."""
    return [path[at + 1 : at + ENTRY] for at in range(0, len(path), ENTRY) if path[at] != "="]


def placed(leaves: DataFrame) -> DataFrame:
    """Add `slot`, the place of a leaf in its group from 0, and `group_size`.

    `leaves` has `group` (never null), `doc_id`, `leaf` and `n`, the number of
    equal rows that it stands for; it is read several times, so pass a stored
    table. Leaves ascend by doc_id, without one first, then by digest.
    """
    key = ["group", "bucket"]
    # Ids that are null have a bitmap of their own before all others.
    bucket = F.coalesce(F.shiftright("doc_id", BITMAP_BITS), F.lit(-(1 << 62)))
    bit = F.coalesce(F.col("doc_id").bitwiseAND((1 << BITMAP_BITS) - 1), F.lit(0))
    leaves = leaves.withColumns({"bucket": bucket, "bit": bit})
    ids = leaves.groupBy(*key, "bit").agg(F.sum("n").alias("rows"))
    # Ids of several rows are listed beside the bitmap with the rows that it can't show.
    again = F.collect_list(F.when(F.col("rows") > 1, F.struct("bit", (F.col("rows") - 1).alias("more"))))
    bitmaps = ids.groupBy(*key).agg(
        F.bitmap_construct_agg("bit").alias("bitmap"), F.sum("rows").alias("rows"), again.alias("again")
    )
    bitmaps = stored(bitmaps, "id-bitmaps")
    parts = bitmaps.count() // DIRECTORY_ROWS + 1
    edges = sorted(set(bitmaps.approxQuantile("bucket", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    part = sum((F.when(F.col("bucket") >= int(edge), 1).otherwise(0) for edge in edges), F.lit(0))
    directory = running_total(bitmaps.withColumn("_part", part), "group", "_part", [F.col("bucket")], F.col("rows"), "before")
    sizes = bitmaps.groupBy("group").agg(F.sum("rows").alias("group_size"))

    whole, rest = F.floor(F.col("bit") / 8).cast("int"), (F.col("bit") % 8).cast("int")
    own_byte = F.conv(F.hex(F.substring("bitmap", whole + 1, F.lit(1))), 16, 10).cast("int")
    lower = own_byte.bitwiseAND(F.call_function("shiftleft", F.lit(1), rest) - 1)
    rank = F.bitmap_count(F.substring("bitmap", F.lit(1), whole)) + F.bit_count(lower)
    more = lambda condition: F.aggregate(
        F.filter("again", condition), F.lit(0).cast("long"), lambda total, x: total + x["more"]
    )
    ranked = leaves.join(directory.drop("rows", "_part"), key).select(
        *leaves.columns,
        (F.col("before") + rank + more(lambda x: x["bit"] < F.col("bit"))).alias("slot"),
        more(lambda x: x["bit"] == F.col("bit")).alias("_more"),
    )
    # Rows that share an id stand in order of their digests, which spread evenly over buckets.
    alone = F.col("n") > F.col("_more")
    same = stored(ranked.where(~alone), "repeated-ids")
    share = F.conv(F.substring("leaf", 1, 8), 16, 10).cast("long") * buckets_for(same.count())
    same = same.withColumn("_part", F.shiftright(share, 32)).withColumn("_id", F.struct("group", "bucket", "bit"))
    same = running_total(same, "_id", "_part", [F.col("leaf")], F.col("n"), "_ahead")
    same = same.withColumn("slot", F.col("slot") + F.col("_ahead")).select(*ranked.columns)
    return ranked.where(alone).union(same).drop("bucket", "bit", "_more").join(sizes, "group")


def own_roots(tops: DataFrame) -> DataFrame:
    """Paths of trees with nothing above them."""
    return tops.select("group", F.col("node").alias("subroot"), F.lit("").alias("path"), F.col("node").alias("root"))


def with_paths(nodes: DataFrame, above_groups: Callable[[DataFrame], DataFrame] = own_roots) -> DataFrame:
    """Add `path`, the siblings from a node up to the root, the group's `subroot`, and the `root`.

    `nodes` has `group`, `slot` (from 0 without gaps), `group_size` and `node`,
    and is read several times. Each pass reduces LEVELS levels; what is left
    goes to the next one, until every group is a single node. `above_groups`
    says how these go on.
    """
    height = F.when(F.col("group_size") > 1, F.length(F.bin(F.col("group_size") - 1))).otherwise(0)
    nodes = nodes.withColumn("_block", F.shiftright("slot", LEVELS)).withColumn("_levels", F.least(height, F.lit(LEVELS)))

    def slot_array(own: pd.DataFrame) -> list[list[str]]:
        slots = [""] * len(own)
        for slot, node in zip(own["slot"], own["node"], strict=True):
            slots[slot % (1 << LEVELS)] = node
        return reduced(slots, own["_levels"].iloc[0])

    def up(own: pd.DataFrame) -> pd.DataFrame:
        first = own.iloc[0]
        size = -(-int(first["group_size"]) >> LEVELS)
        return pd.DataFrame({"group": [first["group"]], "slot": first["_block"], "group_size": size, "node": slot_array(own)[-1]})

    tops = nodes.select("group", "slot", "group_size", "node", "_block", "_levels").groupBy("group", "_block")
    tops = stored(tops.applyInPandas(up, "group string, slot long, group_size long, node string"), "tree-nodes")
    if tops.where("group_size > 1").isEmpty():
        above = above_groups(tops).withColumn("_block", F.lit(0).cast("long"))
    else:
        above = with_paths(tops, above_groups).withColumnRenamed("slot", "_block")
    above = above.select("group", "_block", "path", "subroot", "root")

    def down(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        levels, top = slot_array(own)[:-1], above.iloc[0]
        paths = []
        for slot in (own["slot"] % (1 << LEVELS)).tolist():
            path = []
            for level in levels:
                path.append(("<" if slot & 1 else ">") + level[slot ^ 1] if slot ^ 1 < len(level) else ALONE)
                slot >>= 1
            paths.append("".join(path) + top["path"])
        return own.drop(columns=["_block", "_levels"]).assign(path=paths, subroot=top["subroot"], root=top["root"])

    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema if f.name not in ("_block", "_levels"))
    return nodes.groupBy("group", "_block").cogroup(above.groupBy("group", "_block")).applyInPandas(
        down, f"{own}, path string, subroot string, root string"
    )


def joined_languages(tops: DataFrame) -> DataFrame:
    """Paths in the tree above the languages. They are few, so one task numbers them."""
    nodes = tops.select(
        F.lit("").alias("group"),
        F.col("group").alias("language"),
        (F.row_number().over(Window.orderBy("group")) - 1).cast("long").alias("slot"),
        F.count("*").over(Window.partitionBy()).alias("group_size"),
        "node",
    )
    return with_paths(stored(nodes, "subroots")).select(F.col("language").alias("group"), F.col("node").alias("subroot"), "path", "root")


def merkle_proofs(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of `rows`: `doc_id`, `lang`, the columns in `keep`, `leaf`, `slot`, `path`, `subroot`, `root`.

    `rows` has `doc_id`, `lang` and `leaf`, the digest of a row. `path` leads
    from the leaf to the root (see :func:`folded`). Leaves of a language
    ascend by doc_id; rows without an id come first, and rows that share one
    stand in order of their digests. Languages ascend by UTF-8 bytes, null
    first. An empty table gives no rows.
    """
    ship_package(rows.sparkSession)
    # Group names can't be null: that of a null language is empty, all others start with a sign.
    group = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = rows.groupBy(group.alias("group"), "doc_id", "leaf", *keep).agg(F.count("*").alias("n"))
    copies = F.explode(F.sequence(F.col("slot"), F.col("slot") + F.col("n") - 1))
    slots = placed(stored(leaves, "leaves")).select(
        "group", "doc_id", *keep, "group_size", F.col("leaf").alias("node"), copies.alias("slot")
    )
    proofs = with_paths(stored(slots, "leaf-slots"), joined_languages)
    lang = F.when(F.col("group") != "", F.substring("group", 2, 1 << 30))
    return proofs.select("doc_id", lang.alias("lang"), *keep, F.col("node").alias("leaf"), "slot", "path", "subroot", "root")


@F.pandas_udf(StringType())
def folded_root(leaves: pd.Series, paths: pd.Series) -> pd.Series:
    """The root that each leaf gives with its path; a changed leaf gives another one."""
    return pd.Series([folded(leaf, path) for leaf, path in zip(leaves, paths, strict=True)], dtype=object)


@F.pandas_udf(StringType())
def path_digest(paths: pd.Series) -> pd.Series:
    """One digest of all siblings on each path."""
    return pd.Series([digest(*siblings(path)) for path in paths], dtype=object)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document under one root, and check that changed documents no longer fit it.

    Documents whose id has a checksum that 7 divides are checked as if
    `n_chars` were one higher.
    """
    docs = read_documents(spark, data_dir)
    fields = lambda n_chars: leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    more = F.col("n_chars").cast("decimal(20,0)") + 1
    tested = F.when(changed, fields(more)).otherwise(fields(F.col("n_chars")))
    rows = docs.select("doc_id", "lang", fields(F.col("n_chars")).alias("leaf"), tested.alias("tested"))
    proofs = merkle_proofs(rows, keep=("tested",)).select(
        "doc_id", "leaf", "subroot", "root", path_digest("path").alias("proof_sha256"), folded_root("tested", "path").alias("folded_root")
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
