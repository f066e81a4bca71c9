"""Best-fit packing of tokenised documents into sequences of a fixed length.

Packing goes in sweeps. Documents stand ranked by length, and open sequences
by the gap they have left. In one sweep every document length looks up the
smallest gap that still holds it; where several documents want the same gap,
ranks decide who gets which sequence; gaps shrink, and the next sweep follows
until no document is left. Lengths are whole numbers up to the sequence
length, so equal documents and equal gaps move as runs of ranks, and a sweep
touches a few thousand runs however many documents there are.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from base64 import b64decode
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from struct import pack as pack_ids
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.memo import Memo
from churnlens.llm.staging import cut, numbered

#: The split into words that the vocabulary was made with.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space other than the space and the line feed.
_OTHER_BLANK = re.compile("[\t\x0b-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class Ranks(NamedTuple):
    """A rank file's content, and the tokens added to it, which stand for themselves wherever a text holds them."""

    merges: bytes
    added: tuple[tuple[str, int], ...]


class TextIds:
    """Token ids of texts by byte-level BPE, worked out once for each word between two spaces."""

    def __init__(self, ranks: Ranks):
        pairs = (line.split() for line in ranks.merges.splitlines())
        self.added = {token: pack_ids("<I", number) for token, number in ranks.added}
        longest_first = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.marks = re.compile(f"({'|'.join(longest_first)})") if self.added else None
        self.encoding = tiktoken.Encoding("texts", pat_str=WORDS, special_tokens={},
                                          mergeable_ranks={b64decode(token): int(rank) for token, rank in pairs})
        self.words = Memo(lambda word: self._ids(" " + word))

    def _ids(self, text: str) -> bytes:
        ids = self.encoding.encode_ordinary(text)
        return pack_ids(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; added tokens part a text into texts of their own."""
        if self.marks is None or not self.marks.search(text):
            return self._encode_plain(text)
        return b"".join(self.added[part] if k % 2 else self._encode_plain(part)
                        for k, part in enumerate(self.marks.split(text)))

    def _encode_plain(self, text: str) -> bytes:
        """Ids of a text without added tokens.

        No token holds a space behind another character, so single spaces part
        a text into words with ids of their own. Texts with other white space
        beside a space are encoded as a whole.
        """
        if "  " in text or " \n" in text or "\n " in text or _OTHER_BLANK.search(text):
            return self._ids(text)
        first, *rest = text.split(" ")
        return self._ids(first) + b"".join(self.words.all(rest))


@lru_cache(maxsize=2)
def _text_ids(ranks: Ranks) -> TextIds:
    return TextIds(ranks)


def read_ranks(path: str | None = None) -> Ranks:
    """A rank file and the added tokens of the .json file beside it; by default byte_bpe_50k in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as merges, open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as tokenizer:
        return Ranks(merges.read(), tuple((t["content"], t["id"]) for t in json.load(tokenizer)["added_tokens"]))


def token_pieces(docs: DataFrame, ranks: Ranks, length: int = 1024, end_id: int = 2, with_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids and an end id, cut into pieces of `length` if longer; the first piece takes the rest.

    Returns doc_id, piece, start, length, ids_crc32 and, on request, the ids as
    little-endian unsigned 32-bit integers. A null text counts as empty: one
    piece with the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _text_ids(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                out = []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = codec.encode(text or "") + end
                    n = len(ids) // 4
                    edges = [0, *range(n % length or length, n, length), n]
                    out += [(doc, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), ids[4 * a : 4 * b] if with_ids else None)
                            for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    pieces = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, schema)
    return pieces if with_ids else pieces.drop("ids")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for `counts[length]` documents of each length, longest first, each in the smallest gap that holds it.

    Returns runs (length, first rank, ranks, first sequence, offset): the
    documents of this length with these ranks go, one each, to consecutive
    sequences, at this offset.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: list[tuple[int, int, int]] = []  # (gap left, first sequence, sequences), smallest first
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        shrunk = []
        while left:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                gap, first, size = gaps.pop(at)
            elif shrunk and max(shrunk)[0] >= length:
                for run in shrunk:
                    insort(gaps, run)
                shrunk = []
                continue
            else:
                gap, first = capacity, sequences
                size = -(-left // (capacity // length))
                sequences += size
            taken = min(size, left)
            runs.append((length, rank, taken, first, capacity - gap))
            if gap > length:
                shrunk.append((gap - length, first, taken))
            if size > taken:
                insort(gaps, (gap, first + taken, size - taken))
            rank, left = rank + taken, left - taken
        for run in shrunk:
            insort(gaps, run)
    return runs


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset to rows with a `length` from 1 to `capacity`; no two rows overlap.

    Rows of one length are interchangeable, so any order among them is right.
    The driver sees the number of rows of each length and nothing else.
    """
    stored = cut(pieces)
    counts = {r["length"]: r["count"] for r in stored.groupBy("length").count().collect()}
    runs = best_fit(counts, capacity)
    spark = pieces.sparkSession
    places = spark.createDataFrame(runs or [(0, 0, 0, 0, 0)], "length long, _rank long, _size long, _first long, offset long")
    ranked = numbered(stored, "length", "_n")
    fits = [ranked["length"] == places["length"], F.col("_n") >= F.col("_rank"), F.col("_n") < F.col("_rank") + F.col("_size")]
    return (ranked.join(F.broadcast(places), fits)
            .select(*[ranked[c] for c in pieces.columns], (F.col("_first") + F.col("_n") - F.col("_rank")).alias("sequence_id"),
                    "offset"))


def pack_documents(docs: DataFrame, ranks: Ranks, capacity: int = 1024, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Tokenise and pack whole documents: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Only documents longer than `capacity` are cut. Repeated rows are packed as
    documents of their own; other columns play no part.
    """
    return pack(token_pieces(docs, ranks, capacity, id_col=id_col, text_col=text_col), capacity)
