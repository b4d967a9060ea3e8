"""Benchmark passages inside documents, found by the q-gram lemma.

If a passage of m characters occurs with at most e edits, at least
m + 1 - q(e + 1) of its q-grams survive, all near one diagonal of the
alignment.  Three steps use this bound, none of which can lose a match: count
hits of any benchmark q-gram in sliding windows; in the windows left, count hits
for each passage in overlapping bands of diagonals; align the passages left
within their band.

Case, punctuation and spacing don't matter: letters are lowered, and any run of
other characters but digits counts as one space.  Passages longer than ``WINDOW``
characters are sought in overlapping windows, so a document that holds a part of
that length is found.  Passages of under ``LEAST_CHARS`` characters have too few
q-grams for edits and are sought exactly, as whole words.  Texts that are null or
hold no letter or digit match nothing.  Repeated rows count once.

The benchmark is taken in blocks of about ``BLOCK_CHARS`` characters; the
driver holds and sends one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.text import IN_WORD, blocks

Q = 8
ERROR_SHARE = 0.1
WINDOW = 400
# Any part of a window's length then lacks at most 20 characters of some window, within its 40 edits.
STRIDE = 40
LEAST_CHARS = 30
BLOCK_CHARS = 2_000_000
TABLE_BITS = 22

BETWEEN_WORDS = r"[\x00-/:-@\[-`{-\x7F]+"
LOWERED = np.where(IN_WORD, np.arange(256), 32).astype(np.uint8)


def plain(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and end offsets of lowered texts with one space between words, block by block."""
    for data, ends, _ in blocks(pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))):
        data = LOWERED[data]
        repeated = np.flatnonzero((data[1:] == 32) & (data[:-1] == 32)) + 1
        repeated = repeated[~np.isin(repeated, ends)]  # those between texts
        yield np.delete(data, repeated), ends - np.searchsorted(repeated, ends)


def grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(data) - Q + 1, "<u8", np.ascontiguousarray(data).data, strides=(1,))


def slots(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


def aligned(passage: np.ndarray, text: np.ndarray, low: int, high: int, most: int) -> tuple[int, int]:
    """Fewest edits that turn ``passage`` into a part of ``text``, and where that part ends.

    Position i of the passage only meets positions i + low to i + high of the
    text.  Beyond ``most`` edits the result is only some greater number.
    """
    exact = text[max(low, 0):high + len(passage)].tobytes().find(passage.tobytes())
    if exact >= 0:
        return 0, max(low, 0) + exact + len(passage)
    shift = np.arange(high - low + 1)
    padded = np.full(len(passage) + high - low + 1, 255, np.uint8)
    begin, end = max(low, 0), min(len(text), low + len(padded))
    padded[begin - low:end - low] = text[begin:end]
    cost = np.zeros(len(shift), np.int32)
    for i, c in enumerate(passage):
        step = cost + (padded[i:i + len(shift)] != c)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(step - shift) + shift
        if i % 8 == 7 and cost.min() > most:
            break
    best = int(cost.argmin())
    return int(cost[best]), len(passage) + low + best


class PassageIndex:
    """q-grams of a block of passages with their places."""

    def __init__(self, passages: list[np.ndarray]):
        self.passages = passages
        length = np.array([len(p) for p in passages])
        # Short passages may only have as many edits as leave one q-gram whole.
        self.edits = np.minimum((length * ERROR_SHARE).astype(int), length // Q - 1)
        self.least = length + 1 - Q * (self.edits + 1)
        codes = np.concatenate([grams(p) for p in passages])
        owner = np.repeat(np.arange(len(passages)), length - Q + 1)
        place = np.concatenate([np.arange(n - Q + 1) for n in length])
        order = np.argsort(codes, kind="stable")
        self.codes, self.first, self.count = np.unique(codes[order], return_index=True, return_counts=True)
        self.owner, self.place = owner[order], place[order]
        self.known = np.zeros(1 << TABLE_BITS, bool)
        self.known[slots(self.codes)] = True
        # Passages of similar length share a sliding window.
        kind = np.floor(4 * np.log2(length)).astype(int)
        self.windows = [(int((length + self.edits)[kind == k].max()), int(self.least[kind == k].min()))
                        for k in np.unique(kind)]

    def matches(self, data: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(text, passage, end, edits), at most one for each band of diagonals."""
        codes = grams(data)
        hit = self.known[slots(codes)]
        total = np.r_[0, np.cumsum(hit, dtype=np.int32)]
        cover = np.zeros(len(codes), bool)
        for width, least in self.windows:
            if width >= len(codes):
                cover |= total[-1] >= least
                continue
            full = np.zeros(len(codes) + width, np.int32)  # windows with enough hits, by their last place
            full[width - 1:len(codes)] = total[width:] - total[:-width] >= least
            full = np.cumsum(full, dtype=np.int32)
            cover |= full[width - 1:-1] > np.r_[0, full[:len(codes) - 1]]
        at = np.flatnonzero(hit & cover)
        known = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        exact = self.codes[known] == codes[at]
        at, known = at[exact], known[exact]
        n = self.count[known]
        posting = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.first[known], n)
        at, owner = np.repeat(at, n), self.owner[posting]
        text = np.searchsorted(ends, at, side="right")
        begins = np.r_[0, ends[:-1]]
        # Bands overlap by half, so that one holds all diagonals of a match.
        half = self.edits[owner] + 1
        band = (at - begins[text] - self.place[posting] + len(data)) // half
        n_bands = int(band.max(initial=0)) + 1
        key = (text * len(self.passages) + owner) * n_bands + band
        keys, counts = np.unique(np.r_[key, key[band > 0] - 1], return_counts=True)
        pair, band = np.divmod(keys, n_bands)
        text, owner = np.divmod(pair, len(self.passages))
        enough = counts >= self.least[owner]
        out = []
        for t, p, b in zip(text[enough].tolist(), owner[enough].tolist(), band[enough].tolist()):
            edits = int(self.edits[p])
            low = b * (edits + 1) - len(data)
            cost, end = aligned(self.passages[p], data[begins[t]:ends[t]], low - edits, low + 3 * edits + 2,
                                edits)
            if cost <= edits:
                out.append((t, p, end, cost))
        return out


class WholeWords:
    """Short passages, found where they stand as whole words."""

    def __init__(self, passages: dict[int, str]):
        self.found = ahocorasick.Automaton()
        for place, passage in passages.items():
            key = f" {passage} "
            self.found.add_word(key, [*self.found.get(key, []), place])
        self.found.make_automaton()

    def matches(self, data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, passage, end, 0) of each occurrence."""
        for text, (a, b) in enumerate(zip([0, *ends], ends) if len(self.found) else []):
            words = data[a:b].tobytes().decode()
            for last, places in self.found.iter(f" {words} "):
                end = len(words[:last - 1].encode())
                yield from ((text, place, end, 0) for place in places)


def benchmark_passages(benchmark: DataFrame) -> DataFrame:
    """item_id and the windows that its text is sought in."""
    benchmark = benchmark.select("item_id", F.trim(F.regexp_replace("text", BETWEEN_WORDS, " ")).alias("text"))
    size = F.length("text")
    starts = F.when(size <= WINDOW, F.array(F.lit(1))).otherwise(F.array_union(
        F.sequence(F.lit(1), size - WINDOW + 1, F.lit(STRIDE)), F.array(size - WINDOW + 1)))
    return (benchmark.where(size > 0).select("item_id", "text", F.explode(starts).alias("start"))
            .select("item_id", F.expr(f"substring(text, start, {WINDOW})").alias("passage")).distinct())


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, end, edits: the closest occurrence of each benchmark item in each document.

    ``benchmark`` holds item_id and text.  ``end`` is the byte where the passage
    ends in the document's lowered text with one space between words.
    """
    passages = benchmark_passages(benchmark)
    n_blocks = max(1, -(-(passages.agg(F.sum(F.length("passage"))).first()[0] or 0) // BLOCK_CHARS))
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    spark = docs.sparkSession

    def search(block: pd.DataFrame) -> DataFrame:
        texts = [data[a:b] for data, ends in plain(pa.array(block.passage, pa.string()))
                 for a, b in zip([0, *ends], ends)]
        long = [i for i, passage in enumerate(block.passage) if len(passage) >= LEAST_CHARS]
        short = {i: text.tobytes().decode() for i, text in enumerate(texts) if len(block.passage[i]) < LEAST_CHARS}
        sent = spark.sparkContext.broadcast((PassageIndex([texts[i] for i in long]) if long else None, WholeWords(short)))

        @F.arrow_udf("array<struct<passage: int, end: int, edits: int>>")
        def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            kind = pa.list_(pa.struct([("passage", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]))
            index, whole_words = sent.value
            for batch in batches:
                out: list[list] = []
                for data, ends in plain(batch):
                    found: list[list] = [[] for _ in ends]
                    for text, passage, end, edits in index.matches(data, ends) if index else []:
                        found[text].append({"passage": long[passage], "end": end, "edits": edits})
                    for text, passage, end, edits in whole_words.matches(data, ends):
                        found[text].append({"passage": passage, "end": end, "edits": edits})
                    out += found
                yield pa.array(out, kind)

        items = spark.createDataFrame(list(enumerate(block.item_id.tolist())), f"passage int, item_id {item_type}")
        return (docs.select("doc_id", F.explode(find("text")).alias("hit")).select("doc_id", "hit.*")
                .join(F.broadcast(items), "passage"))

    block = F.pmod(F.xxhash64("passage"), F.lit(n_blocks))
    found = [search(passages.where(block == i).toPandas()) for i in range(n_blocks)]
    closest = F.min(F.struct("edits", "end"))
    return (reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(closest.alias("best"))
            .select("doc_id", "item_id", "best.end", "best.edits"))
