"""Leaked passages against a full alignment of every passage with every text."""

import random
import re

import numpy as np

from rillflow.llm import contamination as c


def edits(passage: str, text: str) -> int:
    """Fewest edits that turn the passage into some part of the text."""
    low = lambda s: re.sub(" +", " ", "".join(x if x.isalnum() else " " for x in s.lower()))
    p, t = low(passage), low(text)
    row = np.zeros(len(t) + 1, int)
    at = np.arange(len(t) + 1)
    letters = np.array(list(t) or [""])
    for ch in p:
        step = row + 1
        step[1:] = np.minimum(step[1:], row[:-1] + (letters != ch)[:len(t)])
        row = np.minimum.accumulate(step - at) + at
    return int(row.min())


def test_equals_full_alignment(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeimnorst", k=rng.randint(2, 7))) for _ in range(150)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    items = [prose(rng.randint(6, 60)) for _ in range(25)] + ["too short", None, ""]

    def damaged(text, n):
        for _ in range(n):
            i = rng.randrange(len(text))
            text = text[:i] + rng.choice(["", "x", text[i] + "y"]) + text[i + 1:]
        return text

    texts = [None, "", "short", prose(3000)]
    for i in range(150):
        item = rng.choice(items[:25])
        texts.append(prose(rng.randint(0, 80)) + " " + damaged(item, rng.randint(0, len(item) // 7)).upper()
                     + "! " + prose(rng.randint(0, 80)))
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, edits int")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in c.leaked_passages(docs, benchmark).collect()}
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items[:25]):
            if len(item) >= c.LEAST_CHARS and len(item) <= c.WINDOW:
                n = edits(item, text or "")
                if n <= min(int(len(item) * c.ERROR_SHARE), len(item) // c.Q - 1):
                    expected[d, i] = n
    assert len(expected) > 60
    assert found == expected


def test_part_of_a_long_item_and_blocks(spark, monkeypatch):
    rng = random.Random(2)
    long = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(400))
    docs = spark.createDataFrame([(1, "see " + long[500:1150]), (2, long[500:700])], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", long), ("b", long[::-1])], "item_id string, text string")
    assert [r.item_id for r in c.leaked_passages(docs, benchmark).where("doc_id = 1").collect()] == ["a"]
    monkeypatch.setattr(c, "BLOCK_CHARS", 1000)
    assert [tuple(r)[:2] for r in c.leaked_passages(docs, benchmark).collect()] == [(1, "a")]
    assert c.leaked_passages(docs, benchmark.limit(0)).count() == 0
    assert c.leaked_passages(docs.limit(0), benchmark).count() == 0


def test_part_between_two_windows(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    long = prose(150)
    docs = spark.createDataFrame([(1, prose(20) + long[100:500] + prose(20)), (2, prose(90))], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", long)], "item_id string, text string")
    assert [r.doc_id for r in c.leaked_passages(docs, benchmark).collect()] == [1]


def test_other_spacing_and_short_items(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
    item = " ".join(words[:30])
    texts = ["  ".join(words), ", ".join(words), "\n\n".join(words[:30]), "Été: who -- RAN?", "who rang", "so who ran", "who ranéx", "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([("a", item), ("b", "Who ran?"), ("c", "who  ran"), ("d", "?!"), ("e", None)],
                                      "item_id string, text string")
    found = {(r.doc_id, r.item_id, r.end, r.edits) for r in c.leaked_passages(docs, benchmark).collect()}
    assert found == {(i, "a", len(item), 0) for i in (0, 1, 2)} | {(3, x, 13, 0) for x in "bc"} | {(5, x, 10, 0) for x in "bc"}
