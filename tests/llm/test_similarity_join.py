"""The similarity join, against a comparison of all pairs."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from rillflow.llm import similarity_join as join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWERED = {i: i + 32 for i in range(65, 91)}


def shingle_set(text):
    w = WORD.findall((text or "").translate(LOWERED))
    return {tuple(w[i:i + 3]) for i in range(max(len(w) - 2, 1))} if w else set()


def plain(docs, percent):
    sets = [shingle_set(t) for _, t in docs]
    root = list(range(len(docs)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[top(i)] = top(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(docs):
        smallest[top(i)] = min(smallest.get(top(i), doc_id), doc_id)
    return sorted((d, len(s), smallest[top(i)]) for i, ((d, _), s) in enumerate(zip(docs, sets)))


def families(rng):
    """Made-up texts: families around a common one, with edits from none to far over the limit."""
    words = [f"w{i}" for i in range(400)]
    docs = []
    for length in (1, 2, 3, 9, 14, 25, 40, 70, 150, 300):
        base = rng.choices(words, k=length)
        for edits in [0, 0] + [rng.randint(0, max(length // 12, 1)) for _ in range(28)]:
            text = list(base)
            for _ in range(edits):
                at = rng.randrange(len(text))
                text[at:at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 2))
            docs.append(" ".join(text).replace("w1", "W1"))
    docs += [" ".join(rng.choices(words[:6], k=rng.randint(3, 12))) for _ in range(60)]
    return docs + [None, "", " \n", "word " * 30_000, "Ünï", "ünï", "x\x0by"]


@pytest.mark.parametrize("percent, of", [(90, 1), (70, 4)])
def test_components_equal_those_of_all_pairs(spark, percent, of):
    docs = list(enumerate(families(random.Random(percent))[::of], 100))
    docs += docs[5:8] + [(3, docs[40][1]), (3, "another text of one id")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, size int").repartition(6)
    assert sorted(map(tuple, join.similar_documents(table, percent).collect())) == plain(docs, percent)


@pytest.mark.parametrize("percent", [90, 70, 40])
def test_similar_sets_share_a_key(percent):
    rng = np.random.default_rng(percent)
    ways = set()
    for _ in range(3000):
        a = np.unique(rng.integers(0, 1 << 64, rng.integers(1, 120), np.uint64))
        more = rng.integers(0, 1 << 64, rng.integers(0, len(a) // 2 + 1), np.uint64)
        b = np.unique(np.r_[a[rng.random(len(a)) > rng.random() / 2], more])
        if not len(b) or np.array_equal(a, b) or 100 * len(np.intersect1d(a, b)) < percent * len(np.union1d(a, b)):
            continue
        band = int(np.searchsorted(join.TOPS, max(len(a), len(b))))
        ways.add(join.allocation(int(join.TOPS[band]), percent)[1])
        assert len(np.intersect1d(join.segment_keys(a, band, percent), join.segment_keys(b, band, percent)))
    assert percent > 40 or True in ways  # whole subsets get small at low limits


def test_unrelated_sets_share_no_key():
    rng = np.random.default_rng(3)
    band = int(np.searchsorted(join.TOPS, 60))
    keys = [join.segment_keys(np.unique(rng.integers(0, 1 << 64, 60, np.uint64)), band, 90) for _ in range(20_000)]
    assert len(np.unique(np.concatenate(keys))) == sum(map(len, keys))


def test_a_family_is_compared_with_one_hub(spark, monkeypatch):
    """Made-up family: each text has its own words in some places, so that no text is in all groups."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(160)]
    docs = []
    for i in range(300):
        text = list(base)
        for at in rng.sample(range(160), rng.randint(1, 5)):
            text[at] = f"own{i}x{at}"
        docs.append((i, " ".join(text)))
    hubs = []
    dealt = join.dealt_join

    def noted(rows, lookup, on, size=None):
        if on == ["hub"]:
            hubs.append(rows.select("hub").distinct().count())
        return dealt(rows, lookup, on, size)

    monkeypatch.setattr(join, "dealt_join", noted)
    found = join.similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == plain(docs, 90)
    assert hubs[0] == 1


def test_few_candidates_are_paired_without_listing_differences(spark, monkeypatch):
    def compared(*_):
        raise AssertionError("differences of sets in small groups need not be listed")

    monkeypatch.setattr(join, "compared", compared)
    docs = list(enumerate(families(random.Random(5))[::12]))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(map(tuple, join.similar_documents(table).collect())) == plain(docs, 90)


@pytest.mark.parametrize("percent", [90, 40])
def test_sketches_never_differ_in_more_than_the_sets(percent):
    rng = np.random.default_rng(percent)
    for size in (1, 30, 3000):
        a = np.unique(rng.integers(0, 1 << 64, size, np.uint64))
        b = np.unique(np.r_[a[rng.random(len(a)) < percent / 100], rng.integers(0, 1 << 64, size // 10, np.uint64)])
        x, y = (np.frombuffer(join.sketch(s), np.uint64) for s in (a, b))
        assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))


def test_no_documents(spark):
    assert join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_memory_of_hashing_does_not_grow_with_a_batch():
    rng = random.Random(5)
    text = " ".join(str(rng.randrange(10 ** 6)) for _ in range(2000))
    texts = pa.array([text] * 700)  # about 10 MB
    tracemalloc.start()
    try:
        sizes = {len(found) for found in join._sets(texts)}
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sizes == {1998}
    assert peak < 100_000_000
