"""Dart signatures against weighted similarities; classes against all pairs."""

import random

import numpy as np

from rillflow.llm import near_duplicates as nd
from rillflow.llm.text import mixed


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    for n, spread in ((3, 0), (400, 0), (60, 1), (5000, 1)):
        elements = mixed(np.arange(1, n + 1, dtype=np.uint64))
        a = rng.lognormal(sigma=spread, size=n) if spread else np.ones(n)
        b = np.where(rng.random(n) < 0.2, 0, a * np.where(rng.random(n) < 0.2, 2, 1))
        expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        size = 4000
        signed = nd.dart_signatures(np.r_[elements, elements[b > 0]],
                                    np.repeat([0, 1], [n, (b > 0).sum()]), 3, size, np.r_[a, b[b > 0]])
        assert abs((signed[0] == signed[1]).mean() - expected) < 4 * (0.25 / size) ** 0.5
        assert (signed[:2] != 0).all() and not signed[2].any()


def brute(texts: dict[int, str | None]) -> dict[int, int]:
    """Classes of texts linked by a Jaccard similarity of 0.8, from all pairs."""
    def shingles(text):
        w = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else {text or ""}

    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and root[a] != root[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_classes_equal_all_pairs(spark):
    rng, texts = random.Random(8), {}
    vocabulary = ["".join(rng.choices("abcdefg", k=4)) for _ in range(800)]
    fresh = lambda n: rng.choices(vocabulary, k=n)

    def edited(words, n):
        words = list(words)
        for i in rng.sample(range(len(words)), n):
            words[i] = rng.choice(vocabulary)
        return words

    base = fresh(300)
    bodies = [base] + [edited(base, rng.choice([1, 2, 4, 6, 20])) for _ in range(60)]  # a hub and its copies
    chain = fresh(200)
    for _ in range(12):  # each a copy of the one before
        chain = edited(chain, 2)
        bodies.append(chain)
    passage = fresh(100)
    bodies += [passage + fresh(60) for _ in range(40)]  # a shared passage, but different texts
    bodies += [fresh(rng.randint(1, 30)) for _ in range(60)]
    rng.shuffle(bodies)
    texts = {i: " ".join(b) for i, b in enumerate(bodies)}
    texts |= {1000 + i: texts[5] for i in range(100)}
    texts |= {2000: None, 2001: "", 2002: "?!", 2003: "?!", 2004: "One two", 2005: "one, two!", 2006: "x " * 100_000}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(5, texts[5], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string").repartition(5)
    found = nd.near_duplicate_classes(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.class_id for r in found} == brute(texts)


def test_pairs_inside_a_family_with_shared_boilerplate(spark):
    rng = random.Random(4)
    fresh = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    letter, texts = fresh(177), {}
    for i in range(250):  # 0.82 to the other text of the pair, 0.76 to all others
        common = letter + fresh(7)
        texts |= {i: " ".join(common + fresh(20)), 1000 + i: " ".join(common + fresh(20))}
    found = nd.near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    expected = brute(texts)
    assert len(set(expected.values())) == 250
    assert {r.doc_id: r.class_id for r in found} == expected


def test_empty_table(spark):
    assert nd.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
