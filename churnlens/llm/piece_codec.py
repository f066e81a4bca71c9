"""SentencePiece BPE encoding and decoding without a merge queue.

For every prefix of a text, the table keeps the one token that its encoding
ends with. An automaton finds the tokens that end at a place; the right one is
the one that may follow the last token of the prefix before it. The ids are
then read from the end of the table backwards. The work is linear in the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from churnlens.llm.memo import Memo

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_NEVER = 1 << 60


class PieceCodec:
    """Encoder and decoder for one BPE model with byte fallback and no text normalisation.

    The model's content comes as bytes, so that tasks need no file of their own.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        if (proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback
                or spec.name != "identity" or spec.remove_extra_whitespaces or not spec.add_dummy_prefix):
            raise ValueError("needs a BPE model with byte fallback, identity normalisation and a dummy prefix")
        self.texts = [p.piece for p in proto.pieces]
        kinds = [p.type for p in proto.pieces]
        self.begin, self.end = self.texts.index("<s>"), self.texts.index("</s>")
        self.byte_ids = [self.texts.index(f"<0x{b:02X}>") for b in range(256)]
        self.raw = [b"" if k == CONTROL else " ⁇ ".encode() if k == UNKNOWN else bytes([int(t[3:5], 16)]) if k == BYTE
                    else t.replace(SPACE, " ").encode() for t, k in zip(self.texts, kinds)]
        normal = [i for i, k in enumerate(kinds) if k == NORMAL]
        self.ids = {self.texts[i]: i for i in normal}
        # When a merge happens: better scores first. Single characters are there from the start.
        order = {s: n for n, s in enumerate(sorted({proto.pieces[i].score for i in normal}, reverse=True))}
        self.turn = {i: 2 * order[proto.pieces[i].score] if len(self.texts[i]) > 1 else -1 for i in normal}
        self.parts: dict[int, tuple[int, int]] = {}
        self.follows: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for i in sorted(normal, key=lambda i: (self.turn[i], len(self.texts[i]))):
            text = self.texts[i]
            if len(text) > 1:
                halves = ((self.ids.get(text[:k]), self.ids.get(text[k:])) for k in range(1, len(text)))
                made = next((h for h in halves if None not in h and self._reached(h[0]) and self._reached(h[1])
                             and self._stays_apart(*h, self.turn[i])), None)
                if made is None:
                    continue  # no order of merges makes this piece
                self.parts[i] = made
            self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()
        self.words = Memo(self._word)

    def _reached(self, token: int) -> bool:
        return token in self.parts or self.turn[token] < 0

    def _stays_apart(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether no merge crosses the border of two tokens before `until`.

        Goes back in time: the later of the two merges beside the border is
        undone, and what then meets there must not merge sooner than it. Of
        equal merges the left one comes first.
        """
        texts, turn = self.texts, self.turn
        while True:
            joined = self.ids.get(texts[left] + texts[right])
            if joined is not None and turn[joined] < until:
                return False
            if turn[left] < 0 and turn[right] < 0:
                return True
            if turn[left] > turn[right]:
                until, left = turn[left], self.parts[left][1]
            else:
                until, right = turn[right] + 1, self.parts[right][0]

    def _word(self, word: str) -> bytes:
        """Ids of a space (none before a whole run's first) and the characters up to the next space."""
        text = SPACE + word.replace(" ", SPACE)
        last = [-1] * len(text)
        sizes = [1] * len(text)
        follows = self.follows
        for at, (token, size) in self.automaton.iter(text):
            if last[at] >= 0:
                continue
            if at >= size and (before := last[at - size]) >= 0:
                pair = before << 32 | token
                if pair not in follows:
                    if len(follows) > 500_000:
                        follows.clear()
                    follows[pair] = self._stays_apart(before, token)
                if not follows[pair]:
                    continue
            last[at], sizes[at] = token, size
        out, at = [], len(text) - 1
        while at >= 0:
            if last[at] >= 0:
                out.append(last[at])
            else:  # a character without a piece
                out.extend(self.byte_ids[b] for b in reversed(text[at].encode()))
            at -= sizes[at]
        out.reverse()
        return pack(f"<{len(out)}I", *out)

    def encode(self, text: str) -> bytes:
        """Ids with begin and end, as little-endian unsigned 32-bit integers."""
        ends = np.array([self.begin], "<u4").tobytes(), np.array([self.end], "<u4").tobytes()
        if not text:
            return b"".join(ends)
        words = text.replace(SPACE, " ").split(" ")
        if "" in words:  # no piece crosses from a character to a space, so a run of spaces belongs to the word behind it
            merged, spaces = [], ""
            for k, word in enumerate(words):
                if word or k == len(words) - 1:
                    merged.append(spaces + word)
                    spaces = ""
                else:
                    spaces += " "
            words = merged
        return ends[0] + b"".join(self.words.all(words)) + ends[1]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: control ids vanish, and so does the space put before the text."""
        body = b"".join(map(self.raw.__getitem__, ids.tolist()))
        return body.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids): each text's ids with begin and end, as little-endian unsigned 32-bit integers.

    A null text counts as empty and has the two outer ids. Every row is encoded
    by itself, repeated ones too; other columns play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [codec.encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), "ids": pa.array(ids, pa.binary())})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, text) for (doc_id, ids) as :func:`encode_texts` returns them; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [codec.decode(np.frombuffer(i or b"", "<u4")) for i in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "ids": part.column("ids"),
                                                  "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def round_trip(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens and digests of the ids and of the decoded text."""
    back = decode_ids(encode_texts(docs, model, id_col, text_col), model)
    return back.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
