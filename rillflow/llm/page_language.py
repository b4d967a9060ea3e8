"""The language of web pages from their text, markup, address and host.

Four kinds of evidence are combined as in Bayes' rule, as sums of logarithms:

* the text: a naive Bayes model over hashed three-letter sequences;
* the language that the markup declares, if any, trusted by ``DECLARED``;
* the address suffix, if it belongs to a country of one of the languages;
* the host: how often each language occurs on the host, smoothed by its
  registered domain, which is smoothed by all pages.  These priors come from
  grouped counts of what text and markup say about every page.

The text model is fitted on a bounded sample of labelled texts.  Pages without
text or address use what evidence is left; a page without any gets the most
frequent language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from rillflow.llm.text import IN_WORD, blocks

# Labelled texts to learn from, for each language (about as many; chosen by hash).
SAMPLE_ROWS = 2_000
BUCKETS = 1 << 15
# The chance that a declared language, or that of a country's suffix, is right.
DECLARED, SUFFIXED = 0.9, 0.7
# Pages that a prior from the level above counts as.
PRIOR_PAGES = 5.0
# A long text's letters depend on each other, so its evidence is limited to so many of them.
MOST_LETTERS = 200
SUFFIX_LANGUAGES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en",
                    "au": "en", "ie": "en", "it": "it", "pt": "pt", "br": "pt", "nl": "nl", "pl": "pl"}
MARKUP = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;", re.DOTALL | re.IGNORECASE)


def letter_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Buckets of all three-byte sequences of lowered texts, the text of each, and the number of texts."""
    for data, ends, _ in blocks(pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))):
        x = np.where(IN_WORD[data], data, 32).astype(np.uint64)
        code = x[:-2] << np.uint64(16) | x[1:-1] << np.uint64(8) | x[2:] if len(x) > 2 else x[:0]
        text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:len(code)]
        yield ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(int), text, len(ends)


def fit_text_model(texts: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages, and for each the log-probability of every bucket, from ``text`` and ``lang``."""
    texts = texts.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    size = {r.lang: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not size:
        return [], np.zeros((0, BUCKETS))
    share = F.create_map(*(F.lit(x) for k, n in size.items() for x in (k, sample_rows / n)))
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6 < share[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for bucket, _, _ in letter_buckets(pa.array(rows.text, pa.string())):
                    total[lang] = total.get(lang, 0) + np.bincount(bucket, minlength=BUCKETS)
        for lang, n in total.items():
            at = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": n[at]})

    rows = sample.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(size)
    table = np.full((len(languages), BUCKETS), 0.5)
    table[rows.lang.map(languages.index).to_numpy(int), rows.bucket] += rows.n
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def page_languages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """page_id, host, declared, lang, confidence for every page of (page_id, url, html).

    ``labelled`` holds text and lang.  Without any labelled text there is no language to choose.
    """
    languages, model = fit_text_model(labelled)
    if not languages:
        none = F.lit(None).cast("string")
        return pages.select("page_id", none.alias("host"), none.alias("declared"), none.alias("lang"), F.lit(None).cast("double").alias("confidence"))
    sent = pages.sparkSession.sparkContext.broadcast(np.ascontiguousarray(model.T))

    @F.arrow_udf(ArrayType(DoubleType()))
    def text_evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = sent.value
        for batch in batches:
            plain = pa.array([MARKUP.sub(" ", x or "") for x in batch.to_pylist()], pa.string())
            out = []
            for bucket, text, n in letter_buckets(plain):
                log = np.stack([np.bincount(text, table[bucket, i], n) for i in range(table.shape[1])], axis=1)
                letters = np.bincount(text, minlength=n)[:, None]
                out += list(log * np.minimum(1, MOST_LETTERS / np.maximum(letters, 1)))
            yield pa.array(out, pa.list_(pa.float64()))

    choices = F.array(*map(F.lit, languages))

    def vote(named, chance):
        """Log-likelihoods of a hint that names one of the languages; no hint, no evidence."""
        other = (1 - chance) / max(len(languages) - 1, 1)
        return F.transform(choices, lambda x: F.when(F.coalesce(F.array_contains(choices, named), F.lit(False)), F.log(
            F.when(x == named, chance).otherwise(max(other, 1e-6)))).otherwise(0.0))

    def softmax(log):
        top = F.array_max(log)
        weight = F.transform(log, lambda x: F.exp(x - top))
        total = F.aggregate(weight, F.lit(0.0), lambda s, x: s + x)
        return F.transform(weight, lambda x: x / total)

    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1))
    suffix = F.create_map(*(F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair))
    own = pages.select(
        "page_id", host.alias("host"), F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*\blang=[\"']?([a-z]{2})", 1)).alias("declared"),
        text_evidence("html").alias("text"))
    own = own.withColumn("own", add(add("text", vote(F.col("declared"), DECLARED)),
                                    vote(suffix[F.regexp_extract("host", r"([^.]+)$", 1)], SUFFIXED)))
    # What pages say for themselves, summed by host, domain and over all.
    belief = own.select("host", "domain", F.posexplode(softmax("own")).alias("i", "p"))
    hosts = belief.groupBy("domain", "host", "i").agg(F.sum("p").alias("n"))
    domains = hosts.groupBy("domain", "i").agg(F.sum("n").alias("domain_n"))
    overall = domains.groupBy("i").agg(F.sum("domain_n").alias("all_n"))
    total = lambda c, *by: F.sum(c).over(Window.partitionBy(*by))
    domains = (domains.join(overall, "i").withColumn("top", F.col("all_n") / total("all_n", "domain"))
               .withColumn("domain_p", (F.col("domain_n") + PRIOR_PAGES * F.col("top")) / (total("domain_n", "domain") + PRIOR_PAGES)))
    hosts = (hosts.join(domains, ["domain", "i"]).withColumn(
        "p", (F.col("n") + PRIOR_PAGES * F.col("domain_p")) / (total("n", "domain", "host") + PRIOR_PAGES))
        .groupBy("domain", "host").agg(F.sort_array(F.collect_list(F.struct("i", "p"))).alias("prior"))
        .select("domain", "host", F.transform("prior", lambda x: F.log(x["p"])).alias("prior")))
    fused = own.join(hosts, ["domain", "host"]).withColumn("chance", softmax(add("own", "prior")))
    best = F.array_max("chance")
    return fused.select("page_id", "host", F.nullif("declared", F.lit("")).alias("declared"),
                        F.element_at(choices, F.array_position("chance", best).cast("int")).alias("lang"),
                        best.alias("confidence"))
