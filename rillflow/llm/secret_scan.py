"""Secrets in document texts, found through a trigram index.

Each rule is a regular expression.  From its parsed form follows which strings
a match must contain, and from these a Boolean query over trigrams (all
trigrams of any one string, for each required place).  Every batch of
documents gets an inverted index from the trigrams that some rule needs to the
documents that hold them; intersecting its postings leaves the candidates, and
the expression itself decides on these.  Rules without a mandatory trigram,
such as bare hexadecimal runs, scan every text.  The index lives beside its
batch, so nothing is shuffled and no document waits for another.

Null texts count as empty and have no spans.  Positions are code points.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.llm.text import blocks

SPAN_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """``group`` of a match must have ``least`` characters; other matches are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Formats that issuers document for their own keys.
ISSUER_RULES = (
    Rule("repository", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
)
RULES = BASE_RULES + ISSUER_RULES

MOST_STRINGS = 64


def required_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings; a match holds at least one string of each set."""
    found: list[set[str]] = []

    def close(strings: set[str]) -> set[str]:
        if min(map(len, strings)) >= 3:
            found.append(strings)
        return {""}

    def walk(nodes) -> set[str] | None:
        """All strings that ``nodes`` match, or None after an open-ended part."""
        open_strings, exact = {""}, True
        for kind, arg in nodes:
            part: set[str] | None = None
            if kind is op.LITERAL:
                part = {chr(arg).lower()}
            elif kind is op.IN and all(k is op.LITERAL for k, _ in arg):
                part = {chr(c).lower() for _, c in arg}
            elif kind is op.SUBPATTERN:
                part = walk(arg[-1])
            elif kind is op.BRANCH:
                kept = len(found)
                options = [walk(x) for x in arg[1]]
                del found[kept:]  # what one option requires, the others may lack
                part = None if None in options else set().union(*options)
            elif kind is op.MAX_REPEAT and arg[1] == 1:
                kept = len(found)
                inner = walk(arg[2])
                if arg[0] == 0:
                    del found[kept:]
                part = inner and (inner | {""} if arg[0] == 0 else inner)
            if part is not None and len(open_strings) * len(part) <= MOST_STRINGS:
                open_strings = {a + b for a, b in product(open_strings, part)}
            else:
                open_strings, exact = close(open_strings), False
        if exact:
            return open_strings
        close(open_strings)
        return None

    if (whole := walk(_parser.parse(pattern))) is not None:
        close(whole)
    return found


def trigrams(text: str) -> list[int]:
    """Lower-case UTF-8 trigrams as 24-bit numbers."""
    b = text.encode()
    return [b[i] | b[i + 1] << 8 | b[i + 2] << 16 for i in range(len(b) - 2)]


class TrigramIndex:
    """Postings of the trigrams that a set of rules needs, over one batch of texts at a time."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.queries = [[[trigrams(s) for s in strings] for strings in required_strings(r.pattern)]
                        for r in rules]
        self.needed = sorted({t for q in self.queries for any_of in q for s in any_of for t in s})
        self.slot = np.zeros(1 << 24, np.uint8 if len(self.needed) < 255 else np.uint16)
        self.slot[self.needed] = np.arange(1, len(self.needed) + 1)
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32

    def candidates(self, data: np.ndarray, ends: np.ndarray) -> list[np.ndarray | None]:
        """For each rule the texts that may match; None: the rule has no mandatory trigram."""
        low = self.lower[data].astype(np.uint32)
        slots = self.slot[low[:-2] | low[1:-1] << 8 | low[2:] << 16]
        at = np.flatnonzero(slots)
        postings = np.zeros((len(self.needed) + 1, len(ends)), bool)
        postings[slots[at], np.searchsorted(ends, at, side="right")] = True
        row = {t: postings[i + 1] for i, t in enumerate(self.needed)}
        return [np.logical_and.reduce([np.logical_or.reduce(
            [np.logical_and.reduce([row[t] for t in s]) for s in any_of]) for any_of in q])
            if q else None for q in self.queries]


def _scanner(rules: tuple[Rule, ...], redact: bool):
    @F.arrow_udf("string" if redact else SPAN_TYPE)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = TrigramIndex(rules)
        compiled = [re.compile(r.pattern) for r in rules]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32())]))

        def spans(text: str, which: list[int]) -> list[tuple[int, int, int]]:
            return sorted((m.start(), i, m.end()) for i in which for m in compiled[i].finditer(text)
                          if m.end(rules[i].group) - m.start(rules[i].group) >= rules[i].least)

        for batch in batches:
            out: list = []
            for data, ends, texts in blocks(batch):
                may = index.candidates(data, ends) if len(data) > 2 else [None] * len(rules)
                for n, text in enumerate(texts.to_pylist()):
                    found = spans(text, [i for i, m in enumerate(may) if m is None or m[n]])
                    out.append(_redact(text, found, rules) if redact else
                               [{"kind": rules[i].kind, "start": a, "end": b} for a, i, b in found])
            yield pa.array(out, pa.string() if redact else kind)

    return scan


def _redact(text: str, spans: list[tuple[int, int, int]], rules: tuple[Rule, ...]) -> str:
    parts, at = [], 0
    for start, i, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{rules[i].kind} secret]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and the spans of secrets, ordered by start and then by rule."""
    return docs.select("doc_id", _scanner(rules, redact=False)("text").alias("spans"))


def redacted(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with every secret replaced by its kind in brackets; overlapping spans as one."""
    return _scanner(rules, redact=True)(text)
