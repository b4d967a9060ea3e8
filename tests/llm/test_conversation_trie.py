"""The conversation trie, against one built turn by turn."""

import hashlib
import re
import zlib
from collections import defaultdict

from rillflow.llm import conversation_trie as trie


def plain(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [x[2:] for x in sorted(t)] for c, t in turns.items()}
    nodes, ends = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        h = zlib.crc32(str(c).encode()) % 4
        whole = tuple(turns.get(c - c % 20, [])[:h] + turns[c][h:])
        ends[whole].append(c)
        for d in range(len(whole) + 1):
            nodes[whole[:d]].append(c)
    children = defaultdict(list)
    for n in nodes:
        if n:
            children[n[:-1]].append(n)
    leaves, saved = {}, {}
    for n in sorted(nodes, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        leaves[n] = sum(leaves[k] for k in children[n]) or 1
        saved[n] = (len(nodes[n]) - 1) * words + sum(saved[k] for k in children[n])
    return sorted((min(nodes[n]), len(n), min(nodes[n[:-1]]) if n else -1, len(nodes[n]), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in nodes)


def test_trie_equals_plain_one(spark, monkeypatch):
    monkeypatch.setattr(trie, "STRETCH", 4)  # so that short conversations cross stretches
    # Made-up chat turns: few different ones, so that conversations share openings or are equal.
    rows = [(c, t, ["user", "bot"][t % 2], f"turn {c % k} said\tagain") for c in range(0, 130, 1) if c % 7
            for k in [1 + c % 3] for t in range(c % 11)]
    rows += [(140, t, "user", "same") for t in range(30)]
    rows += [(1000 + i, 0, "user", "hello there") for i in range(60)]  # equal conversations
    rows += [(2001, None, "user", "null first"), (2001, 1, None, None), (2001, 2, "", ""), (None, 1, "user", "nobody's"),
             (2002, 0, "user", "twice"), (2002, 0, "user", "twice"), (2003, 5, "bot", "long " * 20_000)]
    table = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, depth int").repartition(5)
    found = trie.conversation_trie(table)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found.collect()) == plain(rows)


def test_long_lists_of_ends_are_hashed_in_pieces(spark):
    ends = spark.range(5, 4005).selectExpr("0L AS depth", "0L AS a", "0L AS b", "id AS conv_id").repartition(3)
    assert [r.ends_sha256 for r in trie.ends_digests(ends).collect()] == [
        hashlib.sha256(",".join(map(str, range(5, 4005))).encode()).hexdigest()]


def test_no_conversations(spark):
    assert trie.conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
