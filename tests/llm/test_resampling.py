"""Resampling towards a target, against a plain computation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from rillflow.llm.resampling import resampled

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWERED = {i: i + 32 for i in range(65, 91)}


def plain(docs, target, percent, least, longest):
    def features(text):
        w = WORD.findall((text or "").translate(LOWERED))
        return w, [" ".join(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    bucket = lambda f: zlib.crc32(f.encode()) % 10000
    s = Counter(bucket(f) for _, text in docs for f in features(text)[1])
    t = Counter(bucket(f) for text in target for f in features(text)[1])
    big_s, big_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (big_s + 10000) / ((s[b] + 1) * (big_t + 10000))))
    rows = []
    for doc_id, text in docs:
        w, fs = features(text)
        weight = sum(gain(bucket(f)) for f in fs)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(fs), weight, score, None, len(w) >= least])
    able = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], -math.inf if r[0] is None else r[0]))
    for i, r in enumerate(able[:percent * len(able) // 100]):
        r[4] = i + 1
    return [tuple(r[:5]) for r in rows]


def text(i):
    return " ".join(f"Wort{(i * k) % 37} ünï-{i % 5}" for k in range(i % 9))


@pytest.mark.parametrize("longest, few", [(1, 60), (2, 100_000)])
def test_draw_equals_plain_computation(spark, longest, few):
    docs = [(i, text(i)) for i in range(300)] + [(7, text(7)), (7, text(7)), (None, text(8)), (900, None), (901, ""),
                                                 (902, "word " * 3_000)]
    target = ["wort3 wort6 ünï", None, "", "WORT12 x"]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(7)
    found = resampled(frame, spark.createDataFrame([(t,) for t in target], "text string"),
                      percent=30, least_words=4, longest=longest, few=few)
    order = lambda r: tuple((v is None, v or 0) for v in r)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(plain(docs, target, 30, 4, longest), key=order)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampled(none, none).count() == 0
