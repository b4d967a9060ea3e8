"""The term automaton against edit distances, and scores on made-up texts."""

import random

from rillflow.llm import toxicity
from rillflow.llm.toxicity import Term


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_finds_all_words_in_budget():
    terms = [Term("abab"), Term("ababa"), Term("babab"), Term("cacababac"), Term("cab", is_stem=True)]
    automaton, rng = toxicity.TermAutomaton(terms), random.Random(4)
    words = ["".join(rng.choices("abcé", weights=[4, 4, 2, 1], k=rng.randint(1, 11))) for _ in range(6000)]
    found = {}
    for start, _, n, edits in automaton.hits(" ".join(words)).tolist():
        found[start] = (terms[n].text, edits)
    at = 0
    for word in words:
        best = min((distance(word, t.text) for t in terms if not t.is_stem
                    and distance(word, t.text) <= t.edits), default=None)
        if word.startswith("cab"):
            assert found[at][0] == "cab"
        else:
            assert (found[at][1] if at in found else None) == best, word
        at += len(word) + 1


def test_use_scores_above_mention(spark):
    terms = [Term("scoundrel", weight=0.9, near=0.8)]
    # Made-up texts: used, misspelled, quoted, reported, clean, odd.
    texts = ["you SCOUNDREL", "you scoundrrel", 'the "old scoundrel" line', "the word: scoundrel", "hello", "", None,
             "clean " * 50_000 + "scoundrel"]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id int, text string, score double")
    rows = {r.doc_id: r.t for r in docs.select("doc_id", toxicity.assessed("text", terms).alias("t")).collect()}
    assert rows[0].score > rows[1].score >= 0.5 > rows[2].score > rows[4].score == rows[5].score == rows[6].score
    assert rows[2].hits[0].mentioned and rows[3].hits[0].mentioned and not rows[0].hits[0].mentioned
    assert (rows[0].hits[0].start, rows[0].hits[0].end) == (4, 13)
    assert rows[7].score > 0.5


def test_learns_words_and_stems(spark):
    rng, rows = random.Random(1), []
    for i in range(600):
        words = ["".join(rng.choices("lmnopr", k=5)) for _ in range(30)]
        if i % 5 == 0:
            words[3:5] = ["zonk", "quaxi" + rng.choice("abcdefgh")]
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    rows += [(1000 + i, rows[1][1], 1) for i in range(50)]  # copies count once
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows] + [(2000, None, 1)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(2000, 1), (3, None)], "doc_id long, toxic int")
    lexicon = toxicity.fit_lexicon(docs, labels)
    assert {(t.text, t.is_stem) for t in lexicon} == {("zonk", False), ("quaxi", True)}
    assert toxicity.fit_lexicon(docs.limit(0), labels) == toxicity.fit_lexicon(docs, labels.limit(0)) == []
    assert docs.select(toxicity.assessed("text", [])["score"].alias("s")).distinct().count() == 1
