"""Exact similarity join of documents on their sets of word shingles.

Two sets that are similar enough differ in at most H shingles, a bound that follows
from their sizes.  Sets are put into bands by size, and in each band all hashes are cut
into segments.  With H + 1 segments, similar sets hold the same shingles in at least one
of them; with half as many, they differ by at most one shingle in one of them, which the
subsets without one shingle find.  Each band takes the way that costs less: single
shingles left out make more keys, but small whole subsets meet by chance.  So a few more
segments than H + 1 are cut, and each set leaves out as many, those with the fewest shingles.

Sets that share a key are candidates.  Where they are few, as for most keys, their pairs
are listed, and sizes and small sketches of the sets rule out most of them.  Pairs of a
large group would be too many: all its sets are compared with a hub, a set with much
company, which groups of mostly the same sets have in common.  What similar sets may the
hub leave apart?  If x and y both differ from the hub, but in no shingle together, then
both are closer to the hub than the bound allows for two sets apart, so the hub connects
them.  All others share a shingle in which they differ from the hub.  With the rarest
differences first, they meet in as many of them as the overlap that they must reach leaves
over.  Where many sets differ from the hub in the same rare way, they have a hub of their own.

Every link is verified on the full sets.  Equal sets are merged first.  Null and empty
texts have an empty set and stay alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType

from rillflow.llm.joins import dealt_join
from rillflow.llm.near_duplicates import connected
from rillflow.llm.text import blocks, mixed, shingles
from rillflow.operators.common import held, materialize
from rillflow.session import new_work_dir

SHINGLE_WORDS = 3
IN_WORD = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
BAND_GROWTH = 1.4
# One more segment than needed is cut, and another for every so many.
SPARE = 8
# Comparing a set costs as much as this many keys for each of its shingles.
COMPARISON = 0.5
# Sets that share a difference from a hub are paired if at most this many of them are far from it:
# one more hub would list some tens of differences for each.
FEW = 64
# Candidates of a key are paired if there are at most this many of them.
PAIRED = 32
SKETCH_BITS = 2048


def band_tops() -> list[int]:
    """The largest size of each band."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, int(tops[-1] * BAND_GROWTH)))
    return tops


TOPS = np.array(band_tops())


def allocation(top: int, percent: int) -> tuple[int, bool]:
    """Number of segments of a band, and whether one shingle of a segment may differ."""
    least = 2 * top * (100 - percent) // (100 + percent) + 1

    def cost(segments: int, off_by_one: bool) -> float:
        held = top / segments
        keys = 1 + held if off_by_one else 1
        # Sets meet by chance mostly where a segment is empty for both.
        return segments * keys * (1 + COMPARISON * top * np.exp(-2 * held) * keys)

    half = (least + 1) // 2
    return (half, True) if cost(half, True) < cost(least, False) else (least, False)


def segment_keys(found: np.ndarray, band: int, percent: int) -> np.ndarray:
    """Keys of a sorted set in a band; similar sets of the band that aren't equal share one."""
    segments, off_by_one = allocation(int(TOPS[band]), percent)
    if segments == 1 and not off_by_one:
        return found[:0]  # only equal sets are similar here
    kept = segments
    if not off_by_one:
        segments += 1 + segments // SPARE
    edges = np.arange(1, segments, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // segments)
    cuts = np.r_[0, np.searchsorted(found, edges), len(found)]
    sums = np.r_[np.uint64(0), np.cumsum(found)]
    subset, salt = sums[cuts[1:]] - sums[cuts[:-1]], mixed(np.arange(segments, dtype=np.uint64) + np.uint64(band << 40))
    if off_by_one:
        of = np.repeat(np.arange(segments), np.diff(cuts))
        return np.unique(mixed(np.r_[subset, subset[of] - found] + np.r_[salt, salt[of]]))
    # Similar sets share one segment more than each leaves out, so the first that they share in this order is kept.
    keys = mixed(subset + salt)
    return np.unique(keys[np.lexsort((keys, -np.diff(cuts)))[:kept]])


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted hashes."""
    for data, ends, part in blocks(texts):
        data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
        elements, owner = shingles(data, ends, SHINGLE_WORDS, IN_WORD)
        cuts = np.searchsorted(owner, np.arange(len(part) + 1))
        yield from (np.unique(elements[a:b]) for a, b in zip(cuts, cuts[1:]))


def signed(text: str, percent: int) -> Column:
    """Size of a text's set, a digest of it, and its keys in its own band and those of possible larger partners."""
    @F.arrow_udf("size long, digest binary, keys array<long>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, digests, keys = [], [], []
            for found in _sets(texts):
                first, last = np.searchsorted(TOPS, [len(found), len(found) * 100 // percent])
                bands = range(first, last + 1) if len(found) else []
                sizes.append(len(found))
                digests.append(hashlib.md5(found.tobytes()).digest())
                keys.append(np.concatenate([np.zeros(0, np.uint64), *(segment_keys(found, b, percent) for b in bands)]).view(np.int64))
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                              pa.array(keys, pa.list_(pa.int64()))], ["size", "digest", "keys"])
    return sign(text)


@F.arrow_udf(BinaryType())
def packed_sets(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The set of each text, or null where its digest isn't the one given."""
    for texts, digests in batches:
        packed = (found.tobytes() for found in _sets(texts))
        yield pa.array([p if hashlib.md5(p).digest() == d.as_py() else None for p, d in zip(packed, digests)], pa.binary())


def sketch(found: np.ndarray) -> bytes:
    """For each remainder of hashes, whether an odd number of a set's shingles has it."""
    counts = np.bincount((found % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


@F.arrow_udf(BinaryType())
def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for sets in batches:
        yield pa.array([sketch(np.frombuffer(s.as_py(), np.uint64)) for s in sets], pa.binary())


@F.arrow_udf(LongType())
def least_difference(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """A number of shingles in which two sets differ at least: only those can make their sketches differ."""
    for pair in batches:
        a, b = (np.frombuffer(b"".join(side.to_pylist()), np.uint64).reshape(len(side), -1) for side in pair)
        yield pa.array(np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64))


def against_hub(x: np.ndarray, hub: np.ndarray, percent: int) -> tuple[bool, np.ndarray, int, int]:
    """Whether a set is similar to its hub, the shingles in which they differ, and how many of these, in any
    common order, are enough to meet every similar set that is far from the hub, and every one near it.

    Sets near the hub need not meet each other.
    """
    differences = np.setxor1d(x, hub, assume_unique=True)
    differ = len(differences)
    both = (len(x) + len(hub) - differ) // 2
    near = 100 * both >= percent * (both + differ)
    # Twice the overlap of differences is more than this for a partner that is far from the hub.
    overlap = (differ + (len(hub) - len(x)) * (100 - percent) / (100 + percent)) / 2
    to_far = max(1, int(np.floor(overlap - 1e-9)) + 1)
    to_near = max(1, int(np.ceil(differ - len(x) * (100 - percent) / percent - 1e-9)))
    return near, differences, max(differ - to_far + 1, 0), 0 if near else max(differ - to_near + 1, 0)


def compared(x: str, hub: str, hub_id: str, percent: int) -> Column:
    """near, size, a key for each difference, and how many of them meet far and near sets."""
    @F.arrow_udf("near boolean, size long, keys array<long>, to_far long, to_near long")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            rows = []
            for a, b, c in zip(*columns):
                a, b = (np.frombuffer(v.as_py(), np.uint64) for v in (a, b))
                near, differences, to_far, to_near = against_hub(a, b, percent)
                salt = mixed(np.array([c.as_py()], np.int64).view(np.uint64))
                keys = mixed(differences + salt).view(np.int64)
                rows.append((near, len(a), keys if to_far or to_near else keys[:0], to_far, to_near))
            kinds = (pa.bool_(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int64())
            yield pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                             ["near", "size", "keys", "to_far", "to_near"])
    return compare(x, hub, hub_id)


@F.arrow_udf(BooleanType())
def is_similar(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Whether two packed sets share at least a number of percent of what either holds."""
    for columns in batches:
        out = []
        for a, b, percent in zip(*columns):
            a, b = (np.frombuffer(v.as_py(), np.uint64) for v in (a, b))
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= percent.as_py() * (len(a) + len(b) - both))
        yield pa.array(out, pa.bool_())


def _meeting(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b), not both near the hub, that meet in a difference and may overlap enough from there on."""
    columns = ("near", "differ", "size", "at", "to_far", "to_near")
    side = lambda x, of: of.select("key", F.col("member").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in columns))
    early = lambda x, y: F.col(f"at_{x}") < F.when(F.col(f"near_{y}"), F.col(f"to_near_{x}")).otherwise(F.col(f"to_far_{x}"))
    bound = (F.col("size_a") + F.col("size_b")) * (100 - percent) / (100 + percent) + 1e-6
    rest = F.least(F.col("differ_a") - F.col("at_a"), F.col("differ_b") - F.col("at_b"))
    return (side("a", rows.where("NOT near")).join(side("b", rows), "key").where("near_b OR a < b")
            .where(early("a", "b") & early("b", "a") & (F.col("differ_a") + F.col("differ_b") - 2 * rest <= bound))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def _likely(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of all members of each group that their sizes and sketches don't rule out."""
    of = lambda x: F.col("member").alias(x)
    pairs = groups.select("key", of("a")).join(groups.select("key", of("b")), "key").where("a < b").select("a", "b").distinct()
    drawn = materialize(sets.select("member", (F.length("shingles") / 8).alias("size"), sketches("shingles").alias("sketch")))
    for x in "ab":
        pairs = pairs.join(drawn.select(of(x), F.col("size").alias(f"size_{x}"), F.col("sketch").alias(f"sketch_{x}")), x)
        if x == "b":
            pairs = pairs.where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
    most = (F.col("size_a") + F.col("size_b")) * (100 - percent) / (100 + percent) + 1e-6
    return pairs.where(least_difference("sketch_a", "sketch_b") <= most).select("a", "b")


def _largest(groups: DataFrame) -> DataFrame:
    """key, hub and n, the size, of each group: its hub is the largest set by (company, member)."""
    return materialize(groups.groupBy("key").agg(F.max(F.struct("company", "member")).alias("hub"), F.count("*").alias("n")))


def _common(groups: DataFrame, largest: DataFrame) -> DataFrame:
    """The same with hubs in common: groups of one family have different largest sets, but most of
    their sets meet one of these in some group.  A hub need not be in its group."""
    best = dealt_join(groups, largest, ["key"], "n").groupBy("member").agg(F.max("hub").alias("hub"))
    return materialize(groups.join(best, "member").groupBy("key").agg(F.mode("hub", True).alias("hub"), F.count("*").alias("n")))


def _links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Verified links (a, b) that connect all similar sets which share a group.

    ``groups`` holds key, member, company and n, the group's size.  No set of a group is larger
    than its hub, so the hubs of a group's successors are smaller and the search ends.
    """
    links, pairs = [], [materialize(_likely(groups.where(F.col("n") <= PAIRED), sets, percent))]
    groups = materialize(groups.where(F.col("n") > PAIRED).drop("n"))
    hubs = _common(groups, _largest(groups))
    while not hubs.isEmpty():
        spokes = materialize(dealt_join(groups, hubs.select("key", F.col("hub.member").alias("hub"), "n"), ["key"], "n")
                             .where("member != hub").select("member", "company", "hub").distinct())
        of_hub = sets.select(F.col("member").alias("hub"), F.col("shingles").alias("of_hub"))
        found = materialize(dealt_join(spokes, of_hub, ["hub"]).join(sets, "member")
                            .select("member", "company", "hub", compared("shingles", "of_hub", "hub", percent).alias("found"))
                            .select("member", "company", "hub", "found.*").withColumn("spoke", F.monotonically_increasing_id()))
        links.append(found.where("near").select(F.col("member").alias("a"), F.col("hub").alias("b")))
        # Most differences are one set's alone: only their keys are shuffled.
        differences = found.select("spoke", F.explode("keys").alias("key"))
        shared = materialize(differences.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
        met = dealt_join(differences, shared, ["key"], "n").join(
            found.select("spoke", "member", "company", "near", "size", F.size("keys").alias("differ"), "to_far", "to_near"), "spoke")
        # Differences of one set alone come first and meet nobody.
        spoke = Window.partitionBy("spoke")
        at = F.col("differ") - F.count("*").over(spoke) + F.row_number().over(spoke.orderBy("n", "key")) - 1
        early = materialize(met.withColumn("at", at).where(F.col("at") < F.greatest("to_far", "to_near")).drop("n"))
        far = materialize(early.groupBy("key").agg(F.count("*").alias("n"), F.count_if(~F.col("near")).alias("n_far"))
                          .where("n > 1 AND n_far > 0"))
        placed = materialize(dealt_join(early, far, ["key"], "n"))
        pairs.append(_meeting(placed.where(F.col("n_far") <= FEW), percent))
        # A reread table, unlike a checkpoint, carries no constraints of all earlier rounds into the next plan.
        path = new_work_dir(groups.sparkSession, "groups")
        placed.where(F.col("n_far") > FEW).select("key", "member", "company").write.parquet(path)
        groups = groups.sparkSession.read.parquet(path)
        hubs = _largest(groups)
    pairs = materialize(reduce(DataFrame.unionByName, pairs).distinct())
    a, b = (sets.select(F.col("member").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    verified = (dealt_join(materialize(dealt_join(pairs, a, ["a"])), b, ["b"])
                .where(is_similar("set_a", "set_b", F.lit(percent))).select("a", "b"))
    return reduce(DataFrame.unionByName, [*links, verified])


def similar_documents(docs: DataFrame, percent: int = 90) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, for every row.

    Documents link if what their sets share is at least ``percent`` of what either holds.
    ``docs`` has doc_id, which isn't null, and text.  Rows with one id and different
    texts are documents of their own, each with the component of its text.
    """
    rows = materialize(docs.select("doc_id", signed("text", percent).alias("set")).select("doc_id", "set.*"))
    sets = rows.where("size > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.min_by("keys", "doc_id").alias("keys"))
    members = materialize(sets.withColumn("member", F.monotonically_increasing_id()))
    keys = members.select("member", F.explode("keys").alias("key"))
    crowded = materialize(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    shared = materialize(dealt_join(keys, crowded, ["key"], "n"))
    company = materialize(shared.groupBy("member").agg(F.sum("n").alias("company")))
    groups = materialize(shared.join(company, "member"))
    # Most of the disk space goes to keys, which no later step reads.
    rows, members = materialize(rows.drop("keys")), materialize(members.drop("keys"))
    del sets, keys, shared
    needed = held(members.join(company, "member", "left_semi").select("member", "digest", F.col("first").alias("doc_id")))
    # As the digest is an argument, Spark builds sets after the join, for these documents alone.
    packed = materialize(docs.select("doc_id", "text").join(needed, "doc_id")
                         .select("member", packed_sets("text", "digest").alias("shingles")))
    packed = packed.where("shingles IS NOT NULL")  # another text may have the same id
    if not packed.groupBy("member").count().where("count > 1").isEmpty():
        packed = materialize(packed.dropDuplicates(["member"]))
    roots = connected(_links(groups, packed, percent)).withColumnRenamed("node", "member")
    placed = materialize(members.select("digest", "first", "copies", "member").join(roots, "member", "left")
                         .withColumn("root", F.coalesce("root", "member")))
    components = materialize(placed.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("n")))
    named = materialize(dealt_join(placed.select("digest", "copies", "root"), components, ["root"], "n"))
    full = dealt_join(rows.where("size > 0").select("doc_id", "size", "digest"),
                      named.select("digest", "copies", "component_id"), ["digest"], "copies")
    alone = rows.where("size = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", F.col("size").alias("n_shingles"), "component_id"]
    return full.select(columns).unionByName(alone.select(columns))
