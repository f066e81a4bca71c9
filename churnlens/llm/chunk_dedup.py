"""Removal of passages that an earlier document already has, by content-defined chunks.

A gear rolling hash over the last 16 bytes decides where a chunk ends, so an
insertion moves the borders near it and no others. Chunks with equal digests
are copies; the document with the smallest id keeps its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm import kernel
from churnlens.llm.staging import cut

WINDOW = 16
#: Bytes between two places that may end a chunk, at least; keeps runs of one character in one chunk.
APART = 8
#: 96 bits tell the chunks of 100 terabytes apart; digests are most of what is shuffled.
DIGEST_BYTES = 12
_GEAR = (kernel.BYTE_CODES >> np.uint64(40)).astype(np.uint16)


def chunk_ends(data: np.ndarray, bounds: np.ndarray, mean: int = 32) -> np.ndarray:
    """Ends of all chunks in order; every row's end is one. Chunks hold whole characters.

    Borders depend on the 24 bytes before them alone, never on another row.
    """
    h = _GEAR[data]
    for step in (1, 2, 4, 8):
        h[step:] += h[:-step] << np.uint16(step)
    hit = h < round(65536 / (mean - APART))
    hits = np.concatenate([np.zeros(1, np.int64), np.cumsum(hit)])
    at = np.flatnonzero(hit)
    row = bounds[np.searchsorted(bounds, at, "right") - 1]
    at, row = at[at - row >= WINDOW + APART], row[at - row >= WINDOW + APART]
    at = at[hits[at] == hits[at - APART]] + 1
    for _ in range(3):  # a border inside a character moves behind it
        inside = at < len(data)
        inside[inside] = data[at[inside]] & 0xC0 == 0x80
        at = at + inside
    return np.unique(np.concatenate([at, bounds[1:][np.diff(bounds) > 0]]))


def chunks(docs: DataFrame, mean: int = 32, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, digest, start, size) of every chunk of every text, in bytes; null and empty texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, bounds in kernel.blocks(batch.column(1)):
                ends = chunk_ends(data, bounds, mean)
                starts = np.concatenate([np.zeros(1, np.int64), ends[:-1]])[: len(ends)]
                owner = np.searchsorted(bounds, starts, "right") - 1
                body = data.tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids[row + owner], pa.int64()),
                    "digest": pa.array([xxhash.xxh3_128_digest(body[a:b])[:DIGEST_BYTES] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                    "start": pa.array(starts - bounds[owner], pa.int32()), "size": pa.array(ends - starts, pa.int32())})

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.where("id is not null").mapInArrow(run, "doc_id long, digest binary, start int, size int")


def _merged(spans: list[dict], least: int) -> list[tuple[int, int]]:
    """Neighbouring copied chunks as runs (start, end), without runs under `least` bytes."""
    runs: list[list[int]] = []
    for span in spans:
        if runs and span["start"] <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], span["start"] + span["size"])
        else:
            runs.append([span["start"], span["start"] + span["size"]])
    return [(a, b) for a, b in runs if b - a >= least]


def repeated_spans(docs: DataFrame, least: int = 100, mean: int = 32, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, spans): byte runs (start, end) of at least `least` bytes made of chunks that a smaller doc_id also has."""
    found = chunks(docs, mean, id_col, text_col)
    shared = cut(found.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                 .where(F.col("first") < F.col("last")).select("digest", "first"))
    copied = found.join(shared, "digest").where(F.col("doc_id") > F.col("first"))
    by_doc = copied.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("chunks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [_merged(c, least) for c in batch.column("chunks").to_pylist()]
            spans = pa.array([[{"start": a, "end": b} for a, b in r] for r in runs],
                             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans], ["doc_id", "spans"])

    return by_doc.mapInArrow(run, "doc_id long, spans array<struct<start:int,end:int>>").where("size(spans) > 0")


def drop_repeats(docs: DataFrame, least: int = 100, mean: int = 32, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The input with repeated passages cut out of its texts, and the column `removed_spans`.

    A passage goes when chunks that a document with a smaller id also has cover
    at least `least` bytes in a row; passages are judged on the input, not on
    what is left. Repeats inside one document stay. Rows with a null id or text
    stay as they are; rows repeated under one id count as one document. All
    other columns stay.
    """
    spans = cut(repeated_spans(docs, least, mean, id_col, text_col).select(F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans")))
    joined = docs.join(spans, docs[id_col].cast("long") == spans["_doc"], "left")
    text = F.col(text_col).cast("string")
    body = text.cast("binary")
    edges = F.concat(F.array(F.lit(0)), F.flatten(F.transform("_spans", lambda s: F.array(s["start"], s["end"]))),
                     F.array(F.octet_length(body)))
    kept = F.transform(F.sequence(F.lit(0), F.size("_spans")), lambda k: F.substring(
        body, F.get(edges, 2 * k) + 1, F.get(edges, 2 * k + 1) - F.get(edges, 2 * k)).cast("string"))
    left = F.when(F.col("_spans").isNull(), text).otherwise(F.array_join(kept, ""))
    return joined.select(*[left.alias(c) if c == text_col else docs[c] for c in docs.columns],
                         F.col("_spans").alias("removed_spans"))


def dedup_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the text that is left, for every row."""
    left = drop_repeats(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    removed = F.coalesce(F.aggregate("removed_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]), F.lit(0))
    return left.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + removed).cast("long").alias("n_bytes"),
                       removed.cast("long").alias("n_removed"),
                       F.greatest(F.size("removed_spans"), F.lit(0)).cast("long").alias("n_spans"), "text")
