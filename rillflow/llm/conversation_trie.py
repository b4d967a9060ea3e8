"""A trie of conversations: which openings they share and how much text that would save.

Conversations are rebuilt first: those of a block of twenty ids branch off the
block's first conversation after 0 to 3 of its turns.  Every distinct run of opening
turns is a node.  It is known by the exclusive or of hashes of its turns and their
places, 128 bits, which running aggregates give without walking a conversation.

Equal conversations collapse into one weighted sequence with a list of the
conversations that end there, and only one of them is expanded into nodes.  Sequences
that another one continues are told from leaves by an anti-join.  What a subtree adds
up is carried from the end of each sequence to its start, so no level of the trie
waits for the one below it.

Turns are ordered by ``turn``, nulls first, ties by their content.  Null roles and
texts count as empty.  Repeated rows are turns of their own.  Rows without conv_id are
left out.  Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.llm.joins import dealt_join
from rillflow.operators.analytics import global_positions
from rillflow.operators.common import materialize

BLOCK = 20
SHARED_TURNS = 3
NODE = ["depth", "a", "b"]
# Long conversations are added up in stretches of this many turns, each in a task of its own.
STRETCH = 1000


def rebuilt_turns(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All conv_ids, and the turns (conv_id, depth, a, b, words) of the rebuilt conversations."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *(F.xxhash64(F.lit(salt), role, text).alias(name) for salt, name in ((1, "a"), (2, "b"))),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    placed = global_positions(turns, [F.col(c) for c in ("conv_id", "turn", "a", "b")])
    sizes = placed.groupBy("conv_id").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    own = sizes.select("*", (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (SHARED_TURNS + 1)).alias("h"),
                       (F.col("conv_id") - F.col("conv_id") % BLOCK).alias("head"))
    heads = sizes.select(F.col("conv_id").alias("head"), F.col("n").alias("head_n"))
    convs = materialize(own.join(heads, "head", "left")
                        .withColumn("shared", F.least("h", F.coalesce("head_n", F.lit(0)))))
    turn = F.col("position") - F.col("first") + 1
    numbered = dealt_join(placed, convs.select("conv_id", "first", "h", "shared"), ["conv_id"]).withColumn("nth", turn)
    kept = numbered.where("nth > h").select("conv_id", (F.col("nth") - F.col("h") + F.col("shared")).alias("depth"),
                                            "a", "b", "words")
    opening = (numbered.where((F.col("nth") <= SHARED_TURNS) & (F.col("conv_id") % BLOCK == 0))
               .select(F.col("conv_id").alias("head"), F.col("nth").alias("depth"), "a", "b", "words")
               .join(convs.select("conv_id", "head", "h"), "head").where("depth <= h")
               .select("conv_id", "depth", "a", "b", "words"))
    return convs.select("conv_id"), materialize(kept.unionByName(opening))


def _running(turns: DataFrame, columns: list[str], total: Callable[[str], Column],
             joined: Callable[[Column, Column], Column], backwards: bool = False) -> DataFrame:
    """``columns`` replaced by their running totals along each conversation."""
    turns = turns.withColumn("stretch", F.floor(F.col("depth") / STRETCH))
    order = lambda c: F.col(c).desc() if backwards else F.col(c)
    before = Window.partitionBy("conv_id").orderBy(order("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    upto = (Window.partitionBy("conv_id", "stretch").orderBy(order("depth"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (turns.groupBy("conv_id", "stretch").agg(*(total(c).alias(c) for c in columns))
               .select("conv_id", "stretch", *(F.coalesce(total(c).over(before), F.lit(0)).alias(f"{c}_before") for c in columns)))
    within = turns.select(*(total(c).over(upto).alias(c) if c in columns else c for c in turns.columns))
    return within.join(carried, ["conv_id", "stretch"]).select(
        *(joined(F.col(f"{c}_before"), F.col(c)).alias(c) if c in columns else c for c in turns.columns if c != "stretch"))


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ids of sorted rows joined to texts of up to 1,000 ids of one node."""
    for rows in batches:
        run = (rows[NODE] != rows[NODE].shift()).any(axis=1).cumsum()
        piece = [run, rows.groupby(run).cumcount() // 1000]
        out = rows.groupby(piece, sort=False).agg({**dict.fromkeys(NODE, "first"), "conv_id": ["first", lambda x: ",".join(map(str, x))]})
        out.columns = [*NODE, "first", "ids"]
        yield out


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's pieces, which follow each other, joined by commas."""
    node, digest = None, None
    for rows in batches:
        done = []
        for *this, ids in rows[[*NODE, "ids"]].itertuples(index=False):
            if this == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = this, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def ends_digests(ends: DataFrame) -> DataFrame:
    """A digest of the ascending conv_ids that end at each node.

    A digest reads its list in order, so one task does each node's; it gets the list
    in joined pieces that other tasks have sorted, and holds one piece at a time.
    """
    kinds = "depth long, a long, b long"
    return (ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").select(*NODE, "conv_id")
            .mapInPandas(_pieces, f"{kinds}, first long, ids string")
            .repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInPandas(_digests, f"{kinds}, ends_sha256 string"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row per node, named by its smallest conv_id and depth.

    parent_conv_id names the parent (null for the root), n_convs the conversations
    that start with the node, n_children and n_leaves the next nodes and the childless
    nodes of its subtree, saved_tokens the words that sharing each node of the subtree
    would save, ends_sha256 the conversations that end here.
    """
    convs, turns = rebuilt_turns(conversations)
    xor = lambda x, y: x.bitwiseXOR(y)
    tagged = turns.select("conv_id", "depth", "words", *(F.xxhash64("depth", c).alias(c) for c in "ab"))
    tagged = tagged.select("*", *(F.col(c).alias(f"own_{c}") for c in "ab"))
    paths = materialize(_running(tagged, ["a", "b"], F.bit_xor, xor).select(
        "conv_id", *NODE, "words", *(xor(F.col(c), F.col(f"own_{c}")).alias(f"up_{c}") for c in "ab")))

    # Whole conversations collapse into weighted sequences.
    last = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last"))
    zero = F.lit(0).cast("long")
    ends = materialize(convs.join(last, "conv_id", "left").select(
        "conv_id", *(F.coalesce(f"last.{c}", zero).alias(c) for c in NODE)))
    sequences = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    up = [(F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    continued = paths.select(*up).distinct()
    leaves = sequences.join(continued, NODE, "left_anti").select("conv_id", F.lit(1).cast("long").alias("n_leaves"))
    sequences = materialize(sequences.join(leaves, "conv_id", "left").select("conv_id", "n_convs", F.coalesce("n_leaves", zero).alias("n_leaves")))

    # One conversation of each sequence stands for all its prefixes.
    roots = sequences.select("conv_id", *(zero.alias(c) for c in (*NODE, "words", "up_a", "up_b")), "n_convs", "n_leaves")
    steps = materialize(dealt_join(paths, sequences, ["conv_id"]).unionByName(roots))
    nodes = materialize(steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"),
        *(F.max(c).alias(c) for c in ("words", "up_a", "up_b"))))
    # Each node's saving is added once, on the sequence that names it, for the node and all above it.
    saving = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    below = _running(steps.select("conv_id", *NODE).join(saving, ["conv_id", "depth"], "left").fillna(0, ["saved_tokens"]),
                     ["saved_tokens"], F.sum, lambda x, y: x + y, backwards=True)
    saved = below.groupBy(*NODE).agg(F.sum("saved_tokens").alias("saved_tokens"))

    inner = nodes.where("depth > 0")
    children = inner.groupBy(*up).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("depth").alias("up_depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    named = dealt_join(inner.withColumn("up_depth", F.col("depth") - 1), parents, ["up_depth", "up_a", "up_b"])
    columns = ["conv_id", *NODE, "parent_conv_id", "n_convs", "n_leaves"]
    rows = named.select(columns).unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    return (rows.join(saved, NODE).join(children, NODE, "left").join(ends_digests(ends), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
