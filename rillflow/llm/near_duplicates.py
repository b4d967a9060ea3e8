"""Near-duplicate documents by DartMinHash signatures over shingles of words.

Every shingle owns a region as wide as its weight on one axis and endless in
time on the other.  Hashed darts hit each region at random times, the same for
every text that holds the shingle, and each dart belongs to one coordinate of
the signature.  The earliest dart of each coordinate is kept.  Two texts agree
in a coordinate with a chance equal to their weighted Jaccard similarity, and a
text needs few darts, however long it is, as only the earliest matter.

Texts that agree in a whole band of coordinates share a bucket.  Instead of all
pairs of a bucket, which grow with its square, each text is compared with the
bucket's hub, the text with the most company over all its buckets, and then, if
that doesn't connect them, with its neighbour in the bucket ordered by the rest
of the signature, where the most similar texts stand side by side.  The texts of
buckets that are still not connected, such as letters that share boilerplate, are
compared by their rarest shingles: similar texts have one of these in common, so
each pair that can be similar is checked or already connected.  Every link is
checked on the full sets of shingles; connected links form the classes.

Equal texts are merged first and share a class, texts without words too.  Null
texts count as empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from rillflow.llm.text import blocks, mixed, shingles
from rillflow.operators.common import materialize
from rillflow.session import new_work_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At a similarity of 0.8 two texts share at least one of 24 bands with a chance of 0.9999.
BANDS = 24
BAND_SIZE = 5


def dart_signatures(elements: np.ndarray, owner: np.ndarray, n: int, size: int,
                    weights: np.ndarray | None = None) -> np.ndarray:
    """Signatures of ``n`` weighted sets, one row each; sets without elements get zeros.

    ``elements`` are 64-bit hashes, ``owner`` their sets, in any order.  An element
    that repeats with one weight counts once.
    """
    if weights is None:
        weights = np.ones(len(elements))
    # A region of width w is cut into cells of width 1; darts beyond w in the last cell miss.
    cells = np.ceil(weights).astype(int)
    nth = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
    region = mixed(np.repeat(elements, cells) + nth.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    width, owner = np.repeat(weights, cells) - nth, np.repeat(owner, cells)
    signature = np.zeros((n, size), np.uint64)
    mass = np.bincount(owner, np.minimum(width, 1), minlength=n)
    enough = size * (math.log(size) + 5)  # darts that leave some coordinate empty once in 150 sets
    todo = mass > 0
    while todo.any():
        until = np.where(todo, enough / np.maximum(mass, 1e-9), 0)[owner]
        live = np.flatnonzero(until > 0)
        time, dart, hits = np.zeros(len(live)), region[live], []
        while len(live):
            dart = mixed(dart + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((dart >> np.uint64(11)) + np.uint64(1)) / 2.0 ** 53)
            keep = time < until[live]
            live, time, dart = live[keep], time[keep], dart[keep]
            value = mixed(dart ^ np.uint64(0x2545F4914F6CDD1D))
            inside = (value >> np.uint64(40)) / 2.0 ** 24 < width[live]
            hits.append((owner[live][inside], time[inside], value[inside]))
        who, time, value = map(np.concatenate, zip(*hits))
        slot = who * size + (value % np.uint64(size)).astype(int)
        latest_first = np.argsort(-time)
        found = np.zeros(n * size, np.uint64)
        found[slot[latest_first]] = value[latest_first] | np.uint64(1)  # the earliest is written last
        found = found.reshape(n, size)
        signature[todo] = found[todo]
        todo &= (found == 0).any(axis=1)
        enough *= 2
    return signature


def _shingled(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    for data, ends, part in blocks(pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))):
        yield *shingles(data, ends, SHINGLE_WORDS), len(part)


@F.arrow_udf(ArrayType(LongType()))
def band_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """One number per band of a text's signature; none for a text without words."""
    for texts in batches:
        out = []
        for elements, owner, n in _shingled(texts):
            signature = dart_signatures(elements, owner, n, BANDS * BAND_SIZE).reshape(n, BANDS, BAND_SIZE)
            keys = np.full((n, BANDS), np.arange(BANDS, dtype=np.uint64))
            for i in range(BAND_SIZE):
                keys = mixed(keys + signature[:, :, i])
            out += [k if any_of else [] for k, any_of in zip(keys.view(np.int64), signature.any(axis=(1, 2)))]
        yield pa.array(out, pa.list_(pa.int64()))


@F.arrow_udf(BinaryType())
def shingle_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The distinct shingles of a text as packed sorted 64-bit hashes."""
    for texts in batches:
        out = []
        for elements, owner, n in _shingled(texts):
            cuts = np.searchsorted(owner, np.arange(n + 1))
            out += [np.unique(elements[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]
        yield pa.array(out, pa.binary())


@F.arrow_udf(ArrayType(LongType()))
def unpacked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The hashes of packed sets."""
    for sets in batches:
        yield pa.array([np.frombuffer(x.as_py(), np.int64) for x in sets], pa.list_(pa.int64()))


@F.arrow_udf(DoubleType())
def jaccard(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Similarity of two packed sets."""
    for left, right in batches:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(both / max(len(a) + len(b) - both, 1))
        yield pa.array(out, pa.float64())


def connected(links: DataFrame) -> DataFrame:
    """node, root: the smallest node that (a, b) links lead to."""
    both = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                       .distinct())
    roots = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
                        .select("node", F.least("node", "root").alias("root")))
    while True:
        near = (both.join(roots.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        step = roots.join(near, "node").select("node", F.least("root", "near").alias("next"), "root")
        # Jump: take the root of the root.
        jump = step.select(F.col("node").alias("next"), F.col("next").alias("far"))
        # A reread table, unlike a checkpoint, doesn't carry the constraints of earlier steps, which would multiply.
        path = new_work_dir(links.sparkSession, "roots")
        step.join(jump, "next").select(
            "node", F.col("far").alias("root"), (F.col("far") != F.col("root")).alias("moved")).write.parquet(path)
        moved = links.sparkSession.read.parquet(path)
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of rows that follow each other in one bucket and aren't connected yet."""
    last = None
    for rows in batches:
        if last is not None:
            rows = pd.concat([last, rows])
        before, after = rows.iloc[:-1].reset_index(drop=True), rows.iloc[1:].reset_index(drop=True)
        pair = (before.bucket == after.bucket) & (before.root != after.root)
        yield pd.DataFrame({"a": before.member[pair], "b": after.member[pair]})
        last = rows.iloc[-1:]


def pairs_in_reach(texts: DataFrame) -> DataFrame:
    """a, b: all pairs of different ``root`` that can reach ``SIMILARITY``, and some that don't.

    ``texts`` holds member, root and shingles.  With each set in one common order,
    sets of m and n shingles that first meet at places i and j share at most
    min(m - i, n - j).  Rare shingles come first, so that few texts meet.
    """
    rows = materialize(texts.select("member", "root", (F.octet_length("shingles") / 8).cast("int").alias("size"),
                                    F.explode(unpacked("shingles")).alias("shingle")))
    # Shingles of one root only come before all others, as no pair meets there.
    common = (rows.groupBy("shingle").agg(F.count("*").alias("df"), F.min("root").alias("low"), F.max("root").alias("high"))
              .where("low < high").select("shingle", "df"))
    of_member = Window.partitionBy("member")
    left = F.count("*").over(of_member) - F.row_number().over(of_member.orderBy("df", "shingle")) + 1
    # What the set has from this place on must be enough for a set of the least or of the same size.
    placed = materialize(rows.join(common, "shingle").withColumn("left", left)
                         .where(F.col("left") >= SIMILARITY * F.col("size") - 1e-6).drop("df"))
    short = placed.where(F.col("left") >= 2 * SIMILARITY / (1 + SIMILARITY) * F.col("size") - 1e-6)
    side = lambda df, x: df.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in ("member", "root", "size", "left")))
    # Roots meet before their texts do, so that a large class isn't paired with itself.
    best = lambda df, x: df.groupBy("shingle", F.col("root").alias(f"root_{x}")).agg(
        F.max("left").alias(f"left_{x}"), F.min("size").alias(f"size_{x}"))
    enough = (F.least("left_a", "left_b")
              >= SIMILARITY / (1 + SIMILARITY) * (F.col("size_a") + F.col("size_b")) - 1e-6)
    roots = (best(short, "a").join(best(placed, "b"), "shingle").where("root_a != root_b").where(enough)
             .select("shingle", "root_a", "root_b"))
    return (roots.join(side(short, "a"), ["shingle", "root_a"]).join(side(placed, "b"), ["shingle", "root_b"])
            .where("(size_a, member_a) < (size_b, member_b)").where(enough)
            .select(F.col("member_a").alias("a"), F.col("member_b").alias("b")))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest doc_id of its class, for every document."""
    signed = materialize(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.md5("text").alias("text_key"), band_keys("text").alias("bands")))
    texts = signed.groupBy("text_key").agg(F.min("doc_id").alias("member"), F.min_by("bands", "doc_id").alias("bands"))
    # The next band orders a bucket's texts by more of their signature.
    rows = texts.select("member", F.posexplode("bands").alias("band", "bucket"),
                        "bands").select("member", "bucket", F.xxhash64(F.slice(F.concat("bands", "bands"), F.col("band") + 2, 1)).alias("place"))
    crowded = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(rows.join(crowded, "bucket"))
    company = shared.groupBy("member").agg(F.sum("size").alias("company"))
    hubs = (shared.join(company, "member").groupBy("bucket")
            .agg(F.max(F.struct("company", -F.col("member"))).alias("hub"))
            .select("bucket", (-F.col("hub.col2")).alias("hub")))
    shared_hubs = materialize(shared.join(hubs, "bucket"))
    sets = materialize(docs.select(F.col("doc_id").alias("member"), "text").join(company, "member", "left_semi")
                       .select("member", shingle_sets("text").alias("shingles")))

    def linked(pairs: DataFrame) -> DataFrame:
        a, b = (sets.select(F.col("member").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
        return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
                .join(a, "a").join(b, "b").where(jaccard("set_a", "set_b") >= SIMILARITY).select("a", "b"))

    to_hub = materialize(linked(shared_hubs.where("member != hub").select(F.col("member").alias("a"), F.col("hub").alias("b"))))
    roots = connected(to_hub)
    root_of = lambda x: roots.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root"))
    apart = (shared_hubs.join(root_of("member"), "member", "left").join(root_of("hub"), "hub", "left")
             .select("bucket", "place", "member", F.coalesce("member_root", "member").alias("root"),
                     F.coalesce("hub_root", "hub").alias("hub_root")))
    split = apart.where("root != hub_root").select("bucket").distinct()
    beside = (apart.join(split, "bucket", "left_semi").select("bucket", "place", "member", "root")
              .repartitionByRange("bucket", "place", "member").sortWithinPartitions("bucket", "place", "member")
              .mapInPandas(_neighbours, "a long, b long"))
    links = materialize(to_hub.unionByName(linked(beside)))
    roots = connected(links)
    placed = materialize(shared.select("bucket", "member").join(roots.withColumnRenamed("node", "member"), "member", "left")
                         .select("bucket", "member", F.coalesce("root", "member").alias("root")))
    # Both texts of a bucket of two have been compared.
    open_buckets = (placed.groupBy("bucket").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high"))
                    .where("size > 2 AND low < high").select("bucket"))
    unsettled = placed.join(open_buckets, "bucket", "left_semi").select("member", "root").distinct()
    classes = connected(links.unionByName(linked(pairs_in_reach(unsettled.join(sets, "member")))))
    copies = texts.select("text_key", "member").join(classes.withColumnRenamed("node", "member"), "member", "left")
    return (signed.select("doc_id", "text_key").join(
        copies.select("text_key", F.coalesce("root", "member").alias("class_id")), "text_key")
        .select("doc_id", "class_id"))
