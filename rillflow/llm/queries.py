"""The operators applied to a folder of Parquet tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm import bpe, secret_scan, toxicity, vector_search
from rillflow.llm.contamination import leaked_passages
from rillflow.llm.conversation_trie import conversation_trie
from rillflow.llm.near_duplicates import near_duplicate_classes
from rillflow.llm.page_language import page_languages
from rillflow.llm.perplexity import judged
from rillflow.llm.pseudonyms import with_pseudonyms
from rillflow.llm.resampling import resampled
from rillflow.llm.similarity_join import similar_documents
from rillflow.tables import read_table


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; report token counts and digests of both results."""
    encoded = bpe.encode_texts(read_table(spark, folder, "documents"), tokenizer_file())
    return encoded.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decoded("token_ids", tokenizer_file()), 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base rules' spans, and all spans."""
    base = [r.kind for r in secret_scan.BASE_RULES]

    def joined(spans):
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    return vector_search.top_products(read_table(spark, folder, "embeddings"),
                                      is_query=F.col("vec_id") % 50 == 0)


def is_held_out() -> Column:
    """One document in five is kept from learning, to test what was learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a lexicon learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    lexicon = toxicity.fit_lexicon(docs, read_table(spark, folder, "labels").where(~is_held_out()))
    return (docs.select("doc_id", is_held_out().alias("held_out"), toxicity.assessed("text", lexicon).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                    "found.hits"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of its exact and near copies."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the closest occurrence of each."""
    return leaked_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms.

    The session names the key in ``spark.rillflow.pseudonym.key``; without one
    the pseudonyms still link equal values but anyone can turn them back.
    """
    return with_pseudonyms(read_table(spark, folder, "documents"),
                           spark.conf.get("spark.rillflow.pseudonym.key", "no key"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled as good, and whether to keep it."""
    trusted = read_table(spark, folder, "labels").where((F.col("quality") == 1) & ~is_held_out())
    return judged(read_table(spark, folder, "documents"), trusted)


def languages_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, from a text model learned from the documents' languages."""
    return page_languages(read_table(spark, folder, "pages"), read_table(spark, folder, "documents"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark's words and draw a tenth of them."""
    return resampled(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations' openings, with what sharing them would save."""
    return conversation_trie(read_table(spark, folder, "conversations"))


def similar_document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of those that share nine tenths of their shingles."""
    return similar_documents(read_table(spark, folder, "documents"))
