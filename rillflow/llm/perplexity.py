"""Text quality as the perplexity of an n-gram model trained on trusted texts.

The model is an interpolated modified Kneser-Ney model over bytes, so it needs
no vocabulary and spots markup, shouting, filler and broken encodings in any
language.  Tasks count the n-grams of all trusted texts and combine them before
the shuffle; joins of counts with their contexts and shorter n-grams give the
probabilities.  The model is dealt into shards by the two bytes before the last,
so that one shard holds all that is needed for a byte.  One shard at a time
is sent to the tasks, and each adds its share of every document's
log-likelihood.

A document is kept if its perplexity is at most that of nearly all trusted texts
in its language (``QUANTILE``, times ``MARGIN``).  Languages without trusted
texts use the quantile over all.  Texts shorter than an n-gram, empty and null
ones included, have no perplexity and are kept.  Rows that repeat an id count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.text import blocks
from rillflow.operators.common import materialize

ORDER = 5
SHARD_ENTRIES = 4_000_000
SLOT_BITS = 21
QUANTILE = 0.99
MARGIN = 1.1


def ngrams(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams within each text as numbers, the last byte lowest, and their texts."""
    if len(data) < ORDER:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = np.zeros(len(data) - ORDER + 1, np.int64)
    for i in range(ORDER):
        code = code << 8 | data[i:len(data) - ORDER + 1 + i]
    size = np.diff(ends, prepend=0)
    whole = np.ones(len(code), bool)
    for i in range(1, ORDER):  # n-grams that reach into the next text
        at = ends[size > 0] - i
        whole[at[(at >= 0) & (at < len(code))]] = False
    text = np.repeat(np.arange(len(ends)), size)[:len(code)]
    return code[whole], text[whole]


def count_ngrams(texts: DataFrame) -> DataFrame:
    """gram, n over the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for data, ends, _ in blocks(batch.column(0)):
                new, times = np.unique(ngrams(data, ends)[0], return_counts=True)
                grams, where = np.unique(np.r_[grams, new], return_inverse=True)
                n = np.bincount(where, np.r_[n, times], len(grams)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    return texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def fit_model(trusted: DataFrame) -> DataFrame:
    """kind, gram, value: log-probabilities (kind: length) and back-off weights (kind: 8 + length)."""
    counts = {ORDER: materialize(count_ngrams(trusted))}
    for k in range(ORDER - 1, 0, -1):  # shorter n-grams count by how many bytes they follow
        counts[k] = counts[k + 1].groupBy(F.col("gram").bitwiseAND((1 << 8 * k) - 1).alias("gram")).agg(
            F.count("*").alias("n"))
    entries, shorter = [], None
    for k in range(1, ORDER + 1):
        seen = {r.n: r["count"] for r in counts[k].where("n <= 4").groupBy("n").count().collect()}
        n1, n2, n3, n4 = (max(seen.get(i, 0), 1) for i in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        less = [min(max(i - (i + 1) * y * b / a, 0.1), i - 0.1) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        discount = F.when(F.col("n") == 1, less[0]).when(F.col("n") == 2, less[1]).otherwise(less[2])
        table = counts[k].withColumn("context", F.shiftright("gram", 8)).withColumn("less", discount)
        context = table.groupBy("context").agg(F.sum("n").alias("total"), F.sum("less").alias("freed")).select(
            "context", "total", (F.col("freed") / F.col("total")).alias("weight"))
        table = table.join(context, "context")
        if shorter is None:
            table = table.withColumn("below", F.lit(1 / 256))
        else:
            table = table.withColumn("rest", F.col("gram").bitwiseAND((1 << 8 * (k - 1)) - 1)).join(
                shorter.select(F.col("gram").alias("rest"), F.col("p").alias("below")), "rest")
        shorter = materialize(table.select(
            "gram", ((F.col("n") - F.col("less")) / F.col("total") + F.col("weight") * F.col("below")).alias("p")))
        entries += [shorter.select(F.lit(k).alias("kind"), "gram", F.log("p").alias("value")),
                    context.select(F.lit(7 + k).alias("kind"), F.col("context").alias("gram"), F.log("weight"))]
    return materialize(reduce(DataFrame.union, entries))


class Shard:
    """Part of a model as sorted arrays; tasks add a table of slots for the longest n-grams."""

    def __init__(self, entries: pa.Table, number: int, n_shards: int):
        self.number, self.n_shards = number, n_shards
        kind, gram, value = (entries[c].to_numpy() for c in ("kind", "gram", "value"))
        self.tables = {}
        for k in np.unique(kind).tolist():
            at = np.flatnonzero(kind == k)
            at = at[np.argsort(gram[at])]
            self.tables[k] = gram[at], value[at].astype(np.float32)

    def with_slots(self) -> Shard:
        grams, value = self.tables.get(ORDER, (np.zeros(0, np.int64), np.zeros(0, np.float32)))
        rare_first = np.argsort(value)
        self.slot_gram = np.full(1 << SLOT_BITS, -1)
        self.slot_value = np.zeros(1 << SLOT_BITS, np.float32)
        slot = self.slots(grams[rare_first])
        self.slot_gram[slot], self.slot_value[slot] = grams[rare_first], value[rare_first]
        return self

    @staticmethod
    def slots(grams: np.ndarray) -> np.ndarray:
        return (grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)

    def find(self, kind: int, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values, and whether there is one."""
        if kind not in self.tables:
            return np.zeros(len(grams), np.float32), np.zeros(len(grams), bool)
        known, value = self.tables[kind]
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        return value[at], known[at] == grams

    def score(self, grams: np.ndarray) -> np.ndarray:
        """The log-probability of each n-gram's last byte."""
        slot = self.slots(grams)
        out, found = self.slot_value[slot].astype(float), self.slot_gram[slot] == grams
        left = np.flatnonzero(~found)
        out[left] = 0
        for k in range(ORDER, 0, -1):
            part = grams[left] & ((1 << 8 * k) - 1)
            value, found = self.find(k, part)
            out[left[found]] += value[found]
            left, part = left[~found], part[~found]
            weight, seen = self.find(7 + k, part >> 8)
            out[left[seen]] += weight[seen]
        out[left] += np.log(1 / 256)
        return out


def log_likelihoods(docs: DataFrame, model: DataFrame) -> DataFrame:
    """doc_id, lang, the log-likelihood of the text and the number of bytes scored."""
    n_shards = -(-max(model.count(), 1) // SHARD_ENTRIES)
    # The two bytes before the last decide: the lowest two of a context.
    context = F.when(F.col("kind") <= ORDER, F.shiftright("gram", 8)).otherwise(F.col("gram")).bitwiseAND(0xFFFF)
    everywhere = F.col("kind").isin(1, 2, 8, 9)

    def scored(number: int) -> DataFrame:
        part = model.where(everywhere | (context % n_shards == number)).toArrow()
        sent = docs.sparkSession.sparkContext.broadcast(Shard(part, number, n_shards))

        @F.arrow_udf("struct<log: double, n: long>")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            shard = sent.value.with_slots()
            for batch in batches:
                log, n = [], []
                for data, ends, _ in blocks(batch):
                    grams, text = ngrams(data, ends)
                    own = (grams >> 8 & 0xFFFF) % shard.n_shards == shard.number
                    grams, text = grams[own], text[own]
                    log.append(np.bincount(text, shard.score(grams), len(ends)))
                    n.append(np.bincount(text, minlength=len(ends)))
                yield pa.StructArray.from_arrays([pa.array(np.concatenate([[], *log]), pa.float64()),
                                                  pa.array(np.concatenate([[], *n]).astype(np.int64))], ["log", "n"])

        return docs.select("doc_id", "lang", score("text").alias("s")).distinct().select("doc_id", "lang", "s.*")

    return (reduce(DataFrame.unionByName, map(scored, range(n_shards))).groupBy("doc_id")
            .agg(F.min("lang").alias("lang"), F.sum("log").alias("log"), F.sum("n").alias("n")))


def judged(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """doc_id, lang, perplexity, threshold, keep; ``trusted_ids`` names the documents to learn from."""
    trusted = trusted_ids.select("doc_id").distinct()
    # The ids grow with the corpus, so they are shuffled at every size and never broadcast.
    model = fit_model(docs.select("doc_id", "text").join(trusted.hint("merge"), "doc_id", "left_semi"))
    scores = materialize(log_likelihoods(docs, model).select(
        "doc_id", "lang", F.when(F.col("n") > 0, F.exp(-F.col("log") / F.col("n"))).alias("perplexity")))
    known = scores.join(trusted, "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", QUANTILE, 10_000) * MARGIN
    overall = known.agg(limit.alias("t")).first().t
    by_language = known.groupBy("lang").agg(limit.alias("threshold"))
    own = F.coalesce("threshold", F.lit(overall).cast("double"))
    return (scores.join(by_language, "lang", "left")
            .select("doc_id", "lang", "perplexity", own.alias("threshold"),
                    F.coalesce(F.col("perplexity") <= own, F.lit(True)).alias("keep")))
