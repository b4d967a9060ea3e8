"""The n-gram model sums to one, and tells trained text from noise."""

import random

import numpy as np

from rillflow.llm import perplexity as p


def texts(n, letters, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=4)) for _ in range(40)]
    return [" ".join(rng.choices(words, k=60)) for _ in range(n)]


def test_probabilities_sum_to_one(spark):
    trusted = spark.createDataFrame([(t,) for t in texts(20, "abc", 1)] + [(None,), ("",), ("abc",)], "text string")
    shard = p.Shard(p.fit_model(trusted).toArrow(), 0, 1).with_slots()
    for context in (b"abca", b"zzzz", b"b ab", b"zzza"):
        grams = np.array([int.from_bytes(context + bytes([c]), "big") for c in range(256)])
        assert abs(np.exp(shard.score(grams)).sum() - 1) < 1e-4


def test_keeps_clean_texts_and_shards_agree(spark, monkeypatch):
    good, noise = texts(300, "abcdef", 2), texts(20, "uvwxyz!#", 3)
    rows = [(i, t, "xx" if i % 2 else None, 1.0) for i, t in enumerate(good + noise)]
    rows += [(900, None, "xx", 1.0), (901, "", "yy", 1.0), (902, good[0], "yy", 1.0), (0, good[0], None, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, perplexity double")
    trusted = spark.createDataFrame([(i,) for i in range(200)], "doc_id long")
    found = {r.doc_id: r for r in p.judged(docs, trusted).collect()}
    assert len(found) == 323
    assert all(found[i].keep for i in [*range(200), 900, 901, 902]) and sum(found[i].keep for i in range(200, 300)) > 95
    assert not any(found[300 + i].keep for i in range(20))
    monkeypatch.setattr(p, "SHARD_ENTRIES", 300)
    again = {r.doc_id: r.perplexity for r in p.judged(docs, trusted).collect()}
    assert all(again[i] is None and r.perplexity is None or abs(again[i] - r.perplexity) < 1e-6 * again[i]
               for i, r in found.items())
    assert p.judged(docs.limit(0), trusted).count() == 0
    assert all(r.keep is not None for r in p.judged(docs, trusted.limit(0)).collect())
