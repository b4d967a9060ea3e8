"""The corpus queries over whole tables, held against plain computations."""

import hashlib
import os
import re

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from rillflow.llm import queries


def documents(folder: str) -> dict[int, str]:
    table = pd.read_parquet(f"{folder}/documents.parquet")
    return {i: t or "" for i, t in zip(table.doc_id, table.text)}


def test_token_digests(spark, sf001):
    texts = documents(sf001)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = queries.token_digests(spark, sf001).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.asarray(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_secret_spans(spark, sf001):
    texts = documents(sf001)
    found = queries.secret_spans(spark, sf001).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    assert sum(r.n_assign for r in found) > 0
    for r in found:
        runs = [m for m in re.finditer("[0-9a-f]+", texts[r.doc_id]) if len(m[0]) >= 32]
        assert r.n_hex == len(runs)
        if not r.n_assign + r.n_access + r.n_hex:
            assert r.base_sha256 == hashlib.sha256(b"").hexdigest()


def test_largest_products(spark, sf001):
    table = pd.read_parquet(f"{sf001}/embeddings.parquet")
    table = table[table.embedding.map(lambda v: v is not None and np.isfinite(v).all())]
    ids, vectors = table.vec_id.to_numpy(), np.floor(256 * np.stack(table.embedding).astype(float))
    expected = []
    for q in np.flatnonzero(ids % 50 == 0):
        best = sorted((-s, i) for s, i in zip(vectors @ vectors[q], ids) if i != ids[q])[:5]
        expected += [(ids[q], rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(map(tuple, queries.largest_products(spark, sf001).collect())) == sorted(expected)
