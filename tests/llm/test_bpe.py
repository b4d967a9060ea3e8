"""Token ids against the tokenizers library, and round trips."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from rillflow.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Texts made up for the test: odd spacing, contractions, special tokens, long runs.
TEXTS = [None, "", " ", "it's  they'll\n\n done ''s", "a <|endoftext|> b<|endoftext|>", "été 😀 ñ\t\t x",
         "x" * 3000, "the" * 900 + " 12345" * 300, " " * 500 + "end" + "=" * 700,
         "".join(random.Random(5).choices("abcdefgh", k=5000)),
         "".join(random.Random(6).choices("ab 1'\n<|é", k=4000)) + "<|endoftext|>" * 50]


@pytest.mark.parametrize("leaf_chars", [7, 100, 1_000_000])
def test_ids_equal_the_library(spark, leaf_chars):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(10, TEXTS[10], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    out = bpe.encode_texts(docs, PATH, leaf_chars).withColumn("back", bpe.decoded("token_ids", PATH))
    found = out.collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    library = Tokenizer.from_file(PATH)
    for r in found:
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode(
            text, add_special_tokens=False).ids, r.doc_id
        assert r.back == text


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_texts(docs, PATH).count() == 0
