"""Draw the documents whose words look most like those of a target collection.

Words are hashed into buckets.  A bucket's gain is the logarithm of its share of
the target's words over its share of all documents' words, and a document's weight
is the sum of its words' gains.  Gumbel noise, fixed by the document's id, turns the
highest scores into a sample drawn by weight without replacement.

The cutoff of the draw is found without sorting all scores.  In each step every
partition tells the median of the keys it has left, and the median of these medians,
weighted by how many keys stand behind each, splits the keys that are left: at least
a quarter of them lie on either side, so a step discards that many or more.  Only the
drawn documents are sorted.

Null texts have no words.  Null ids hash as empty text and come first among ties.
Equal rows are documents of their own; ties between them are broken by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.analytics import global_positions
from rillflow.operators.common import materialize

BUCKETS = 10_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["place", "id", "row"]


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and all other characters beyond ASCII, letters A-Z lowered."""
    found = F.filter(F.split(F.translate(text, UPPER, LOWER), SEPARATORS), lambda w: w != "")
    return F.coalesce(found, F.array().cast("array<string>"))


def features(of: Column, longest: int) -> Column:
    """All runs of 1 to ``longest`` words, joined by a space."""
    def runs(n: int) -> Column:
        starts = F.when(F.size(of) >= n, F.sequence(F.lit(1), F.size(of) - (n - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice(of, i, n), " "))

    return F.concat(of, *(runs(n) for n in range(2, longest + 1)))


def bucket(feature: Column) -> Column:
    return (F.crc32(feature.cast("binary")) % BUCKETS).cast("int")


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int) -> list[int]:
    """The gain of each bucket in thousandths, from counts over all texts of both tables."""
    def counts(df: DataFrame, name: str) -> DataFrame:
        # The words are a column of their own, so that they are found once and not for every run.
        return (df.select(words(F.col("text")).alias("words"))
                .select(F.explode(features(F.col("words"), longest)).alias("feature"))
                .groupBy(bucket(F.col("feature")).alias("bucket")).agg(F.count("*").alias(name)))

    both = (docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
            .join(counts(docs, "s"), "bucket", "left").join(counts(target, "t"), "bucket", "left").fillna(0))
    s, t = (np.array(x, np.float64) for x in zip(*both.orderBy("bucket").select("s", "t").collect()))
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(int).tolist()


def gumbel(doc_id: Column, seed: int) -> Column:
    """Noise in thousandths that depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def _median(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The middle key of a partition and how many keys it has."""
    batches = [b for b in batches if b.num_rows]
    if batches:
        keys = [np.concatenate([b.column(c).to_numpy() for b in batches]) for c in KEY]
        middle = np.lexsort(keys[::-1])[len(keys[0]) // 2]
        yield pa.RecordBatch.from_arrays([pa.array([int(k[middle])]) for k in keys] + [pa.array([len(keys[0])])],
                                         names=[*KEY, "size"])


def _key() -> Column:
    return F.struct(*KEY)


def _at(key: tuple) -> Column:
    return F.struct(*(F.lit(int(v)).cast("long").alias(c) for c, v in zip(KEY, key)))


def cutoff_key(keys: DataFrame, nth: int, few: int = 100_000) -> tuple:
    """The ``nth`` smallest of all distinct keys; the last ``few`` candidates are sorted."""
    keys, left = keys.select(*KEY), keys.count()
    while left > few:
        medians = sorted(tuple(r) for r in keys.mapInArrow(_median, "place long, id long, row long, size long").collect())
        behind = np.cumsum([m[-1] for m in medians])
        pivot = medians[int(np.searchsorted(behind, behind[-1] / 2))][:-1]
        upto = keys.where(_key() <= _at(pivot)).count()
        if upto == nth:
            return pivot
        if upto > nth:
            keys, left = keys.where(_key() < _at(pivot)), upto - 1
        else:
            keys, left, nth = keys.where(_key() > _at(pivot)), left - upto, nth - upto
        keys = materialize(keys)
    return tuple(keys.orderBy(*KEY).offset(nth - 1).limit(1).first())


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024,
              least_words: int = 20, longest: int = 1, few: int = 100_000) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; ``rank`` is null where it isn't drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn.
    ``docs`` has doc_id and text, ``target`` text.
    """
    # One constant array: a literal for each bucket would make a plan of thousands of expressions.
    gains = F.split(F.lit(",".join(map(str, bucket_gains(docs, target, longest)))), ",").cast("array<bigint>")
    found = docs.select("doc_id", words(F.col("text")).alias("words")).select(
        "doc_id", F.size("words").alias("n_words"), F.transform(features(F.col("words"), longest), bucket).alias("buckets"))
    weight = F.aggregate("buckets", F.lit(0).cast("long"), lambda total, b: total + F.get(gains, b))
    scored = materialize(
        found.select("doc_id", "n_words", F.size("buckets").cast("long").alias("n_features"), weight.alias("weight"))
        .withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed))
        .select("*", (-F.col("score")).alias("place"), F.coalesce("doc_id", F.lit(-2 ** 63)).alias("id"),
                F.monotonically_increasing_id().alias("row")))
    able = F.col("n_words") >= least_words
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = percent * scored.where(able).count() // 100
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    wins = able & (_key() <= _at(cutoff_key(scored.where(able), drawn, few)))
    winners = global_positions(scored.where(wins).select(*columns, *KEY), [F.col(c) for c in KEY], "rank")
    return (winners.select(*columns, "rank")
            .unionByName(scored.where(~wins).select(*columns, F.lit(None).cast("long").alias("rank"))))
