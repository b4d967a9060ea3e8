"""Toxicity of texts from a learned lexicon, its misspellings and their context.

``fit_lexicon`` learns from a bounded sample of labelled documents: it takes
words, and stems shared by several words, that occur in toxic texts far more
often than chance allows and that say more than the terms taken before.

The trie of these terms is intersected with Levenshtein automata, which gives
one deterministic automaton for all terms and their misspellings: words of five
or more letters may differ by one edit, of nine or more by two, stems by none.
``assessed`` runs it over every word of every text and looks at a window around
each hit: inside quotation marks, or right after a word of reporting, a term is
mentioned rather than used and counts for less.  Hits add up as independent
evidence.  Texts without a hit, null and empty ones included, score lowest.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.common import materialize

# Labelled documents to learn from, for each label (about as many; chosen by hash).
SAMPLE_ROWS = 8_000
MOST_CANDIDATES = 3_000
STEM_LENGTHS = (4, 5, 6, 7, 8)
STEM_FORMS = 4
# What a toxic text still counts for once terms explain it, at least.
EXPLAINED = 0.4
NO_HIT = 0.02
MENTIONED = 0.35
WINDOW = 60
BLOCK_CHARS = 2_000_000
# Words after which a term is mentioned.
REPORTING = re.compile(r"\b(word|term|insult|slur|called|quoted?|said|says|wrote|mot|terme|wort|"
                       r"begriff|palabra|término)\W{1,4}$", re.IGNORECASE)
QUOTES = ('""', "“”", "„“", "«»")
TYPE = "struct<score: double, hits: array<struct<term: string, start: int, end: int, edits: int, mentioned: boolean>>>"


@dataclass(frozen=True)
class Term:
    """``weight``: the chance that a text with this term is toxic; ``near``: with a misspelled one."""

    text: str
    is_stem: bool = False
    weight: float = 0.95
    near: float = 0.6

    @property
    def edits(self) -> int:
        return 0 if self.is_stem else (len(self.text) >= 5) + (len(self.text) >= 9)


class TermAutomaton:
    """One automaton for a trie of terms and all words within each term's edit budget."""

    def __init__(self, terms: list[Term]):
        self.terms = terms
        letters = {c: i + 2 for i, c in enumerate(sorted({c for t in terms for c in t.text}))}
        self.width = len(letters) + 2
        # 0: no part of a word, 1: a letter of no term.
        self.kinds = np.array([letters.get(c.lower(), 1) if c.isalnum() else 0
                               for c in map(chr, range(1 << 16))], np.uint8 if self.width < 256 else np.uint16)
        child: list[dict[int, int]] = [{}]
        ends: dict[int, list[int]] = defaultdict(list)
        budget = [0]  # the largest of any term below a node
        for n, term in enumerate(terms):
            node = 0
            budget[0] = max(budget[0], term.edits)
            for c in term.text:
                if letters[c] not in child[node]:
                    child[node][letters[c]] = len(child)
                    child.append({})
                    budget.append(0)
                node = child[node][letters[c]]
                budget[node] = max(budget[node], term.edits)
            ends[node].append(n)

        def closed(state: dict[int, int]) -> frozenset:
            """With the nodes that skipping letters of terms leads to."""
            todo = list(state.items())
            while todo:
                node, edits = todo.pop()
                for n in child[node].values():
                    if edits < budget[n] and state.get(n, 9) > edits + 1:
                        state[n] = edits + 1
                        todo.append((n, edits + 1))
            return frozenset(state.items())

        start = closed({0: 0})
        number, order, rows = {frozenset(): 0, start: 1}, [frozenset(), start], []
        for state in order:  # grows meanwhile
            row = [0]
            for letter in range(1, self.width):
                to: dict[int, int] = {}
                for node, edits in state:
                    moves = [(n, edits + (c != letter)) for c, n in child[node].items()] + [(node, edits + 1)]
                    for n, e in moves:
                        if e <= budget[n] and to.get(n, 9) > e:
                            to[n] = e
                key = closed(to)
                if key not in number:
                    number[key] = len(order)
                    order.append(key)
                row.append(number[key])
            rows.append(row)
        self.next = np.array(rows, np.int32).ravel()
        self.word, self.stem = np.full((2, len(order)), -1)
        self.edits = np.zeros(len(order), int)
        for i, state in enumerate(order):
            accepted = sorted((e, n) for node, e in state for n in ends[node] if e <= terms[n].edits)
            if words := [x for x in accepted if not terms[x[1]].is_stem]:
                self.edits[i], self.word[i] = words[0]
            if stems := [n for _, n in accepted if terms[n].is_stem]:
                self.stem[i] = stems[0]

    def hits(self, text: str) -> np.ndarray:
        """Rows of (start, end, term, edits); a stem's end is where the stem ends."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        kinds = np.append(self.kinds[np.minimum(codes, 0xFFFF)], 0)
        inside = kinds != 0
        start = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
        state, at, found = np.ones(len(start), np.int32), start, []

        def note(which: np.ndarray, term: np.ndarray, edits: np.ndarray) -> None:
            if which.any():
                found.append(np.stack([start[which], at[which], term[which], edits[which]], axis=1))

        while len(start):
            kind = kinds[at]
            note((kind == 0) & (self.word[state] >= 0), self.word[state], self.edits[state])
            state = self.next[state * self.width + kind]
            keep = state > 0
            start, state, at = start[keep], state[keep], at[keep] + 1
            stem = self.stem[state]
            note(stem >= 0, stem, np.zeros_like(stem))
            start, state, at = start[stem < 0], state[stem < 0], at[stem < 0]
        return np.concatenate(found) if found else np.zeros((0, 4), int)


def is_mentioned(text: str, start: int, end: int) -> bool:
    """Whether the window around a hit shows that it is quoted or reported."""
    before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
    for opening, closing in QUOTES:
        if opening == closing:
            quoted = before.count(opening) % 2 == 1
        else:
            quoted = before.rfind(opening) > before.rfind(closing)
        if quoted and closing in after:
            return True
    return bool(REPORTING.search(before))


def assessed(text: Column | str, terms: list[Term]) -> Column:
    """Score from 0 to 1 and the hits that made it, as a struct column."""

    @F.arrow_udf(TYPE)
    def assess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = TermAutomaton(terms) if terms else None
        kind = pa.struct([("score", pa.float64()), ("hits", pa.list_(pa.struct([
            ("term", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32()),
            ("mentioned", pa.bool_())])))])

        def result(text: str, hits: list) -> dict:
            innocent, out = 1 - NO_HIT, []
            for start, end, n, edits in hits:
                term, mentioned = terms[n], is_mentioned(text, start, end)
                innocent *= 1 - (term.near if edits else term.weight) * (MENTIONED if mentioned else 1)
                out.append({"term": term.text, "start": start, "end": end, "edits": edits,
                            "mentioned": mentioned})
            return {"score": 1 - innocent, "hits": out}

        for batch in batches:
            texts, out, at = [t or "" for t in batch.to_pylist()], [], 0
            while at < len(texts):
                chars, to = 0, at
                while to < len(texts) and (to == at or chars < BLOCK_CHARS):
                    chars += len(texts[to]) + 1
                    to += 1
                begins = np.cumsum([0, *(len(t) + 1 for t in texts[at:to])])
                by_text = defaultdict(list)
                if automaton:
                    hits = automaton.hits("\n".join(texts[at:to]))
                    rows = np.searchsorted(begins, hits[:, 0], side="right") - 1
                    hits[:, :2] -= begins[rows][:, None]
                    for row, hit in sorted(zip(rows.tolist(), hits.tolist())):
                        by_text[row].append(hit)
                out += [result(t, by_text.get(i, [])) for i, t in enumerate(texts[at:to])]
                at = to
            yield pa.array(out, kind)

    return assess(text)


def evidence(toxic: float, clean: float, base: float) -> float:
    """Log-likelihood ratio of a term's texts being toxic more often than ``base``."""
    share = toxic / max(toxic + clean, 1e-9)
    if share <= base:
        return 0.0
    return toxic * math.log(share / base) + (clean * math.log((1 - share) / (1 - base)) if clean else 0)


def choose_terms(candidates: dict[str, tuple[np.ndarray, int]], n_toxic: int, base: float, least: float
                 ) -> list[Term]:
    """Take terms by what they add to those before; words end in ``$``, stems don't.

    ``candidates``: for each term the numbers of its toxic texts and the count of its clean ones.
    """
    left, chosen = np.ones(n_toxic), []
    while candidates:
        gain = {t: evidence(left[rows].sum(), clean, base) for t, (rows, clean) in candidates.items()}
        best = max(gain, key=lambda t: (round(gain[t], 6), len(t), t))
        if gain[best] < least:
            break
        rows, clean = candidates.pop(best)
        left[rows] = np.maximum(left[rows] / 2, EXPLAINED)
        weight = (len(rows) + 1) / (len(rows) + clean + 1.05)
        chosen.append(Term(best.rstrip("$"), not best.endswith("$"), weight))
        # Longer forms of a stem add nothing, and a shorter stem only what it has beyond this one.
        candidates = {t: x for t, x in candidates.items() if best.endswith("$") or not (
            t.startswith(best) or best.startswith(t) and len(x[0]) <= 1.2 * len(rows))}
    return chosen


def fit_lexicon(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Term]:
    """Learn terms from ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) mark.

    Equal texts count once.  Without toxic or clean texts the lexicon is empty.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = {r.toxic: sample_rows / r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(share) < 2:
        return []
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    picked = labels.where(chance < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))
    sample = materialize(docs.select("doc_id", F.lower("text").alias("text")).where("text IS NOT NULL")
                         .join(F.broadcast(picked), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
                         .withColumn("key", F.xxhash64("text")))
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return []
    base = sizes[1] / (sizes[0] + sizes[1])

    word = F.explode(F.array_distinct(F.split("text", r"[^\p{L}\p{N}]+"))).alias("word")
    words = sample.select("key", "toxic", word).where("length(word) >= 3")
    by_word = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    stems = F.explode(F.array(*(F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_LENGTHS)))
    # Words of one stem may share a text, so these are upper bounds; the exact texts follow below.
    by_stem = (by_word.select(stems.alias("word"), "toxic", "clean").where("word IS NOT NULL").groupBy("word")
               .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                    F.count(F.when(F.col("toxic") > 0, 1)).alias("forms"))
               .where(F.col("forms") >= STEM_FORMS).drop("forms"))
    terms = by_word.withColumn("word", F.concat("word", F.lit("$"))).unionByName(by_stem).where("toxic >= 3")
    least = math.log(max(terms.count(), 1)) + 2
    strong = (terms.where("toxic >= 20 * clean").orderBy(F.desc("toxic"), "word").limit(MOST_CANDIDATES))
    names = [r.word for r in strong.collect()]
    if not names:
        return []
    forms = F.explode(F.array(F.concat("word", F.lit("$")), *(
        F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_LENGTHS))).alias("term")
    chosen = docs.sparkSession.createDataFrame([(n,) for n in names], "term string")
    rows = words.select("key", "toxic", forms).join(F.broadcast(chosen), "term").distinct().toPandas()
    number = {k: i for i, k in enumerate(rows.key[rows.toxic == 1].unique())}
    candidates = {t: (g.key[g.toxic == 1].map(number).to_numpy(int), int((g.toxic == 0).sum()))
                  for t, g in rows.groupby("term")}
    lexicon = choose_terms(candidates, len(number), base, least)

    hits = F.explode(assessed("text", lexicon)["hits"]).alias("hit")
    near = {r.term: r for r in sample.select("key", "toxic", hits).where("hit.edits > 0")
            .select("key", "toxic", "hit.term").distinct().groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()}
    # Words near a term that clean texts use as much as toxic ones are no misspellings.
    chance = {t: (r.toxic + 1.2) / (r.n + 2) for t, r in near.items()}
    return [replace(t, near=chance[t.text] if chance[t.text] >= 0.5 else 0.0) if t.text in near else t
            for t in lexicon]
