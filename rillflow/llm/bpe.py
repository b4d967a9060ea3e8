"""Byte-level BPE encoding and decoding of document texts.

Token ids equal those of the tokenizer file's own library.  A text is encoded
where it is read.  Texts longer than ``leaf_chars`` are cut into leaves that
many tasks encode at once: between pre-tokens the leaves simply follow one
another; inside one long unsplit run the encoded halves are joined by encoding
a window around the joint again, and growing it until it ends, on both sides,
with tokens that the halves already hold.  In BPE a sequence of tokens is the
encoding of its text exactly if every neighbouring pair is, so a window that
agrees on both sides makes the joined sequence right.

Token ids are stored packed, as little-endian unsigned 32-bit integers in a
binary column, which is also how training shards hold them.

Nulls count as empty texts and give no tokens.  Repeated rows stay repeated.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How byte-level tokenizers split text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
LEAF_CHARS = 65_536
ID = np.dtype("<u4")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves, the others take the
    characters from U+0100 on in byte order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The tokenizer of a byte-level BPE JSON file; ids must follow merge order."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    symbols = byte_symbols()
    ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "")
              for m in spec["model"]["merges"]]
    order = [spec["model"]["vocab"][m] for m in merged]
    if order != sorted(order):
        raise ValueError(f"{path}: token ids do not follow the order of merges")
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def encode_text(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    return np.asarray(tokenizer.encode(text, allowed_special="all"), dtype=ID)


def cut_leaves(tokenizer: tiktoken.Encoding, text: str, leaf_chars: int
               ) -> list[tuple[int, int, str]]:
    """Cut a text into (part, slice, text) leaves of about ``leaf_chars`` each.

    Parts begin where a pre-token begins after a character that isn't white
    space, as how white space is split depends on what follows it.  A single
    pre-token longer than a leaf is a part of its own, cut into slices from 1
    on, and so are the white-space pre-tokens just before it; other parts have
    slice 0 only.
    """
    special = "|".join(regex.escape(s) for s in sorted(tokenizer.special_tokens_set))
    leaves: list[tuple[int, int, str]] = []
    start, spaces = 0, []  # of the open part; of the pre-tokens since its last possible end

    def add(*texts: str, first: int) -> None:
        part = leaves[-1][0] + 1 if leaves else 0
        leaves.extend((part, first + i, t) for i, t in enumerate(texts))

    pos = 0
    for piece in regex.split(f"({special})", text) if special else [text]:
        if piece in tokenizer.special_tokens_set:
            spaces = []
        else:
            for m in regex.finditer(SPLIT_PATTERN, piece):
                begin, end = pos + m.start(), pos + m.end()
                if not begin or not text[begin - 1].isspace():
                    spaces = []
                    if end - start > leaf_chars and begin > start:
                        add(text[start:begin], first=0)
                        start = begin
                if end - begin > leaf_chars:
                    cuts = [*spaces, begin]
                    if cuts[0] > start:
                        add(text[start:cuts[0]], first=0)
                    for a, b in zip(cuts, cuts[1:]):
                        add(text[a:b], first=1)
                    add(*(text[at:min(at + leaf_chars, end)]
                          for at in range(begin, end, leaf_chars)), first=1)
                    start, spaces = end, []
                else:
                    spaces.append(begin)
        pos += len(piece)
    if start < len(text):
        add(text[start:], first=0)
    return leaves


def join_halves(tokenizer: tiktoken.Encoding, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The encoding of one unsplit run from the encodings of its two halves."""
    if not len(left) or not len(right):
        return np.concatenate([left, right])
    width = 4
    while True:
        a, b = left[-width:], right[:width]
        window = np.asarray(tokenizer._encode_single_piece(
            tokenizer.decode_bytes([*a.tolist(), *b.tolist()])), dtype=ID)
        begins = len(a) == len(left) or window[0] == a[0]
        ends = len(b) == len(right) or window[-1] == b[-1]
        if begins and ends:
            return np.concatenate([left[:-width], window, right[width:]])
        width *= 2


def join_tree(tokenizer: tiktoken.Encoding, parts: list[np.ndarray]) -> np.ndarray:
    """Join the encoded slices of one run pairwise until one sequence is left."""
    while len(parts) > 1:
        parts = [join_halves(tokenizer, *parts[i:i + 2]) if i + 1 < len(parts) else parts[i]
                 for i in range(0, len(parts), 2)]
    return parts[0]


def _encoder(path: str, unsplit: bool = False):
    """A column function from texts to packed ids; ``unsplit``: texts are slices of one run."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(path)
        for batch in batches:
            yield pa.array((
                (np.asarray(tokenizer._encode_single_piece(t), dtype=ID) if unsplit and t
                 else encode_text(tokenizer, t)).tobytes()
                for t in (x.as_py() or "" for x in batch)), pa.binary())

    return encode


def encode_texts(docs: DataFrame, tokenizer_path: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Encode ``text`` of every document: doc_id, token_ids (packed).

    Texts over ``leaf_chars`` characters go through the leaves described above.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > leaf_chars
    short = rows.where(~is_long).select("doc_id", _encoder(tokenizer_path)("text").alias("token_ids"))

    @F.arrow_udf("array<struct<part: int, slice: int, text: string>>")
    def leaves(texts: pa.Array) -> pa.Array:
        tokenizer = load_tokenizer(tokenizer_path)
        kind = pa.list_(pa.struct([("part", pa.int32()), ("slice", pa.int32()),
                                   ("text", pa.string())]))
        return pa.array([[{"part": p, "slice": s, "text": t} for p, s, t in
                          cut_leaves(tokenizer, x.as_py(), leaf_chars)] for x in texts], kind)

    def join(key: tuple, leaf: pd.DataFrame) -> pd.DataFrame:
        tokenizer = load_tokenizer(tokenizer_path)
        leaf = leaf.sort_values(["part", "slice"])
        runs = [join_tree(tokenizer, [np.frombuffer(x, ID) for x in ids])
                for _, ids in leaf.groupby("part")["ids"]]
        packed = np.concatenate(runs).tobytes()
        return pd.DataFrame({"doc_id": leaf.doc_id.iloc[0], "token_ids": [packed],
                             "copies": leaf.copies.iloc[0]})

    # Copies of a row are encoded once, so that the leaves of a text have one key.
    id_type = docs.schema["doc_id"].dataType.simpleString()
    cut = (rows.where(is_long).groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
           .select("doc_id", "copies", F.xxhash64("text").alias("text_key"),
                   F.explode(leaves("text")).alias("leaf"))
           .select("doc_id", "copies", "text_key", "leaf.*").repartition("doc_id", "part", "slice"))
    encoded = cut.where("slice = 0").withColumn("ids", _encoder(tokenizer_path)("text")).unionByName(
        cut.where("slice > 0").withColumn("ids", _encoder(tokenizer_path, unsplit=True)("text")))
    joined = (encoded.drop("text").groupBy("doc_id", "text_key")
              .applyInPandas(join, f"doc_id {id_type}, token_ids binary, copies long")
              .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))
    return short.unionByName(joined.select("doc_id", "token_ids"))


def decoded(token_ids: Column | str, tokenizer_path: str) -> Column:
    """The text of packed token ids, special tokens included."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            yield pa.array((tokenizer.decode(np.frombuffer(x.as_py() or b"", ID).tolist())
                            for x in batch), pa.string())

    return decode(token_ids)
