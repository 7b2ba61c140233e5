"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

Documents are leaves, in one tree for each group (such as a language), in order of
their ids. Runs of eight nodes become their digest until one is left, the group's
subroot; the subroots, in order of their groups, become the dataset's root alike.
Whoever holds the root can then check a single document by its siblings' digests.

Leaves are never sorted. Ids set bits in 64-bit words, the words of all tasks are
merged by OR, and running popcounts over the words tell a leaf's place. Tasks then put
the digests of up to 4096 neighbours into slots by place and reduce four levels at
once, so a group of any size is spread over many tasks.

Rows that share group and id have one leaf, the least of their digests; a row that
differs from it doesn't verify. Missing ids count as one id, before all others.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableload.llm.storage import saved

FANOUT = 8
BLOCK = FANOUT**4
# Ids are 64 bits: 6 tell the bit in a word, and the words' numbers are counted in
# steps of 20 bits, so no task holds more than 2**20 words.
WORD_BITS = 6
STEP_BITS = 20
NO_ID = -(2**63)
PATH = "subroot string, root string, places array<int>, siblings array<string>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the values in order, each preceded by its length in bytes and a colon;
    a null is a hyphen."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, places: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    def parent(digest: Column, run: Column) -> Column:
        start = run["places"] * 64
        return F.sha2(F.concat(F.substring(run["siblings"], F.lit(1), start), digest, F.substring(run["siblings"], start + 1, F.lit(2**30))), 256)

    runs = F.arrays_zip(places.alias("places"), siblings.alias("siblings"))
    return F.aggregate(runs, leaf, parent)


def _running_counts(counts: DataFrame, steps: int) -> DataFrame:
    """Add the tree's count ``before`` each key and its ``total``."""
    if not steps:
        whole = Window.partitionBy("tree")
        before = F.sum("n").over(whole.orderBy("key").rowsBetween(Window.unboundedPreceding, -1))
        return counts.withColumns({"before": F.coalesce(before, F.lit(0)), "total": F.sum("n").over(whole)})
    keyed = counts.withColumn("section", F.shiftright("key", STEP_BITS))
    sections = _running_counts(keyed.groupBy("tree", F.col("section").alias("key")).agg(F.sum("n").alias("n")), steps - 1)
    sections = sections.select("tree", F.col("key").alias("section"), F.col("before").alias("first"), "total")
    within = F.sum("n").over(Window.partitionBy("tree", "section").orderBy("key").rowsBetween(Window.unboundedPreceding, -1))
    joined = keyed.withColumn("within", F.coalesce(within, F.lit(0))).join(sections, ["tree", "section"])
    return joined.withColumn("before", F.col("first") + F.col("within")).drop("section", "within", "first")


def _with_places(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` among the ids of its tree, and the tree's ``total``."""
    keyed = leaves.withColumns({"key": F.shiftright("id", WORD_BITS), "bit": (F.col("id").bitwiseAND(2**WORD_BITS - 1)).cast("int")})
    words = keyed.groupBy("tree", "key").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    ranked = _running_counts(saved(words.withColumn("n", F.bit_count("bits").cast("long"))), steps=2)
    lower = F.bit_count(F.expr("bits & ~shiftleft(-1L, bit)"))
    placed = keyed.join(ranked, ["tree", "key"]).withColumn("place", F.col("before") + lower)
    return placed.drop("key", "bit", "bits", "n", "before", "id")


def _reduced(places, digests, total: int, block: int) -> tuple[list[list[str]], str]:
    """The runs of a block, level by level, and the digest that remains."""
    nodes = [""] * (int(places.max()) % block + 1)
    for place, digest in zip(places % block, digests):
        nodes[place] = min(digest, nodes[place]) if nodes[place] else digest
    levels = []
    while FANOUT ** len(levels) < min(total, block):
        levels.append(["".join(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)])
        nodes = [hashlib.sha256(run.encode()).hexdigest() for run in levels[-1]]
    return levels, nodes[0]


def _block(size: int) -> Column:
    return F.expr(f"place div {size}").alias("block")


def _climb(nodes: DataFrame, block: int) -> list[DataFrame]:
    """``nodes``, their blocks' digests, those blocks' digests and so on, up to one node a tree."""

    def reduce(key, group):
        total = int(group["total"].iloc[0])
        digest = _reduced(group["place"], group["digest"], total, block)[1]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "total": [-(-total // block)], "digest": [digest]})

    levels = [nodes]
    biggest = nodes.agg(F.max("total")).first()[0] or 0
    while len(levels) == 1 or biggest > 1:
        groups = levels[-1].select("tree", "place", "total", "digest").groupBy("tree", _block(block))
        levels.append(saved(groups.applyInPandas(reduce, "tree string, place long, total long, digest string")))
        biggest = -(-biggest // block)
    return levels


def _descend(levels: list[DataFrame], paths: DataFrame, block: int) -> DataFrame:
    """Extend the ``paths`` of the highest level's nodes down to those of the lowest."""

    def extend(group, above):
        if group.empty:
            return group.assign(subroot=[], root=[], places=[], siblings=[])
        runs, _ = _reduced(group["place"], group["digest"], int(group["total"].iloc[0]), block)
        above = above.iloc[0]
        upper_places, upper_siblings = list(above["places"]), list(above["siblings"])
        places, siblings = [], []
        for place in group["place"] % block:
            own_places, others = [], []
            for level in runs:
                place, own = divmod(place, FANOUT)
                own_places.append(own)
                others.append(level[place][: 64 * own] + level[place][64 * (own + 1) :])
            places.append(own_places + upper_places)
            siblings.append(others + upper_siblings)
        return group.assign(subroot=above["subroot"], root=above["root"], places=places, siblings=siblings)

    for nodes in levels[-2::-1]:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        blocks = nodes.groupBy("tree", _block(block)).cogroup(paths.groupBy("tree", F.col("place").alias("block")))
        paths = blocks.applyInPandas(extend, f"{columns}, {PATH}")
    return paths


def with_proofs(leaves: DataFrame, key: str, group: str, digest: str, block: int = BLOCK) -> DataFrame:
    """Add ``subroot``, ``root`` and the proof of each row: for every level from the leaf
    to the root the siblings' digests as one text (``siblings``) and the node's own place
    among them (``places``).

    ``digest`` holds the rows' leaf digests in hex, ``key`` their integer ids and ``group``
    the trees' names, null coming first. Other columns stay, but for those with one of the
    added names, which are replaced. ``block``, a power of eight, is the number of
    neighbours that one task reduces at once.
    """
    added = ("subroot", "root", "places", "siblings")
    kept = [c for c in leaves.columns if c.lower() not in added]
    renamed = leaves.select(
        *[F.col(f"`{c}`").alias(f"column{i}") for i, c in enumerate(kept)],
        F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree"),
        F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"),
        F.col(digest).alias("digest"),
    )
    levels = _climb(saved(_with_places(saved(renamed))), block)
    # One row a group from here on.
    order = Window.partitionBy(F.lit(0)).orderBy("tree")
    trees = levels[-1].select(
        F.lit("").alias("tree"),
        (F.row_number().over(order) - 1).cast("long").alias("place"),
        F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))).alias("total"),
        "digest",
        F.col("tree").alias("name"),
    )
    tops = _climb(saved(trees), block)
    nothing = [F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root")]
    nothing += [F.array().cast("array<int>").alias("places"), F.array().cast("array<string>").alias("siblings")]
    groups = _descend(tops, tops[-1].select("tree", "place", *nothing), block)
    groups = groups.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "places", "siblings")
    proofs = _descend(levels, saved(groups), block)
    return proofs.select(*[F.col(f"column{i}").alias(c) for i, c in enumerate(kept)], *added)
