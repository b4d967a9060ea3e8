"""From raw documents to token ids for training a language model.

Toxic documents go, one document of each group of near copies stays, documents
that hold a benchmark passage go, secrets are replaced by their kind, and what
is left is encoded.  Each stage's result is written before the next one reads
it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm import bpe, toxicity
from rillflow.llm.contamination import leaked_passages
from rillflow.llm.near_duplicates import near_duplicate_classes
from rillflow.llm.queries import tokenizer_file
from rillflow.llm.secret_scan import redacted
from rillflow.operators.common import materialize
from rillflow.session import new_work_dir
from rillflow.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon learned from the labelled ones doesn't find toxic."""
    lexicon = toxicity.fit_lexicon(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.assessed("text", lexicon)["score"] < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class.

    Rows stay as they are if they have no id or one that names different texts.
    """
    digest = F.md5(F.coalesce("text", F.lit("")))
    unclear = materialize(docs.groupBy("doc_id").agg(F.min(digest).alias("low"), F.max(digest).alias("high"))
                          .where("low != high AND doc_id IS NOT NULL").select("doc_id"))
    clear = docs.where("doc_id IS NOT NULL").join(unclear, "doc_id", "left_anti")
    copies = near_duplicate_classes(clear).where("doc_id != class_id").select("doc_id")
    return (clear.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(docs.columns)
            .unionByName(docs.where("doc_id IS NULL"))
            .unionByName(docs.join(unclear, "doc_id", "left_semi").select(docs.columns)))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    leaks = leaked_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced and the length brought up to date."""
    return (docs.withColumn("text", redacted("text"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens and packed token ids of every document."""
    return bpe.encode_texts(docs, tokenizer_file()).select(
        "doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("secrets", hide_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder, docs = new_work_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
