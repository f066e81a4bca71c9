"""Fill-in-middle transformation: texts are cut between words and their parts put in a new order.

A text is n units: words with the white space before them, and white space at
its end. To find the places of the cuts, texts are split into content-defined
chunks, so that passages that many documents share give the same chunks. What
has to be known about a chunk is worked out once in a task and remembered by the
chunk's content; adding up these summaries shows which chunk holds a cut, and
only that chunk is looked at again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm import kernel
from churnlens.llm.chunk_dedup import chunk_ends
from churnlens.llm.memo import Memo

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MEAN_CHUNK = 256
BLOCK_BYTES = 1 << 20


def _word_ends(chunk: bytes) -> np.ndarray:
    """Where words end inside a chunk; an end that needs the next chunk to be seen is not among them."""
    space = kernel.IS_SPACE[np.frombuffer(chunk, np.uint8)]
    return np.flatnonzero(~space[:-1] & space[1:]) + 1


def _summary(chunk: bytes) -> int:
    """Word ends inside, characters, and whether the first byte is a space and the last one is none, as one number."""
    characters = int(np.count_nonzero(np.frombuffer(chunk, np.uint8) & 0xC0 != 0x80))
    edges = 2 * bool(kernel.IS_SPACE[chunk[0]]) + (not kernel.IS_SPACE[chunk[-1]])
    return len(_word_ends(chunk)) << 34 | characters << 2 | edges


class _Units:
    """Units of all texts of one block, and the places where they end."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, summaries: Memo):
        self.body, self.bounds = data.tobytes(), bounds
        ends = chunk_ends(data, bounds, MEAN_CHUNK)
        self.edges = np.concatenate([np.zeros(1, np.int64), ends])
        cuts = self.edges.tolist()
        known = np.array(summaries.all([self.body[a:b] for a, b in zip(cuts, cuts[1:])]), np.int64)
        self.inside, open_end, opens = known >> 34, known & 1 > 0, known & 2 > 0
        self.chunk_of_row = np.searchsorted(self.edges, bounds)  # rows end where chunks end
        last = np.zeros(len(known) + 1, bool)
        last[self.chunk_of_row] = True  # a text begins behind the chunk before this one
        follows = np.append(opens[1:], True) | last[1:] if len(known) else opens
        self.done = np.concatenate([np.zeros(1, np.int64), np.cumsum(self.inside + (open_end & follows))])
        self.characters = np.concatenate([np.zeros(1, np.int64), np.cumsum(known >> 2 & 0xFFFFFFFF)])
        first, behind = self.chunk_of_row[:-1], self.chunk_of_row[1:]
        blank_end = np.zeros(len(first), bool)
        some = behind > first
        blank_end[some] = ~open_end[behind[some] - 1]
        self.counts = self.done[behind] - self.done[first] + blank_end

    def end_of(self, row: int, unit: int) -> tuple[int, int]:
        """(bytes, characters) of the row's first `unit` units."""
        first = int(self.chunk_of_row[row])
        start = int(self.bounds[row])
        if unit == 0:
            return 0, 0
        if unit == self.counts[row]:
            behind = int(self.chunk_of_row[row + 1])
            return int(self.bounds[row + 1]) - start, int(self.characters[behind] - self.characters[first])
        wanted = int(self.done[first]) + unit
        chunk = int(np.searchsorted(self.done, wanted)) - 1
        a, b = int(self.edges[chunk]), int(self.edges[chunk + 1])
        nth = wanted - int(self.done[chunk])
        at = a + int(_word_ends(self.body[a:b])[nth - 1]) if nth <= self.inside[chunk] else b
        return at - start, int(self.characters[chunk] - self.characters[first]) + len(self.body[a:at].decode())


def rearrange(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Put the middle of about `percent` % of all texts at their end, marked for training.

    SHA-256 of `seed:id` draws both cuts and the form: psm is
    `<P>`prefix`<S>`suffix`<M>`middle; spm, in about `suffix_first` % of the
    changed texts, is `<S>`suffix`<P>`prefix`<M>`middle; plain is the text as it
    was. Empty and null texts, texts that hold one of the marks and rows without
    an id stay plain. Rows repeated under one id are cut by the same draw.

    Returns doc_id, n (units), form, prefix_chars and middle_chars (null if
    plain) and text. Other columns of the input play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = Memo(_summary, limit=50_000, longest=4096)
        for batch in batches:
            ids = batch.column("id").to_pylist()
            for first, data, bounds in kernel.blocks(batch.column("text"), BLOCK_BYTES):
                units, out, cuts = _Units(data, bounds, summaries), [], bounds.tolist()
                for row, (n, a, b) in enumerate(zip(units.counts.tolist(), cuts, cuts[1:])):
                    key, text = ids[first + row], units.body[a:b]
                    draw = np.frombuffer(hashlib.sha256(f"{seed}:{key}".encode()).digest(), ">u4").tolist()
                    if not text or key is None or draw[2] % 100 >= percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                        out.append((n, "plain", None, None, text))
                        continue
                    (x, x_chars), (y, y_chars) = (units.end_of(row, u) for u in sorted(h % (n + 1) for h in draw[:2]))
                    head, tail = PREFIX + text[:x], SUFFIX + text[y:]
                    form, parts = ("spm", tail + head) if draw[3] % 100 < suffix_first else ("psm", head + tail)
                    out.append((n, form, x_chars, y_chars - x_chars, parts + MIDDLE + text[x:y]))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(out)), *columns[:4], columns[4].cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string")


def restored(text: Column, form: Column) -> Column:
    """The text as it was before :func:`rearrange`, from the rearranged text and its form alone."""
    parts = F.split(text, "<[PSM]>")
    head, tail = F.when(form == "psm", 1).otherwise(2), F.when(form == "psm", 2).otherwise(1)
    return F.when(form == "plain", text).otherwise(F.concat(F.get(parts, head), F.get(parts, F.lit(3)), F.get(parts, tail)))
