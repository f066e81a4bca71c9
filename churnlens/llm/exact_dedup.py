"""Exact dedup that no group of copies can overload.

Copies are combined in three steps, each comparing the whole normalised text:
inside every task, inside every salted slice of a group, and over the slices.
Only one row for each (text, slice) moves, however many copies there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm import kernel
from churnlens.llm.staging import cut


def _normalised(docs: DataFrame, id_col: str, text_col: str, with_body: bool) -> DataFrame:
    """(id, digest) of every row, and on request the body: the text with A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in kernel.blocks(batch.column("text"), 8 << 20):
                low = kernel.ASCII_LOWER[data].tobytes()
                cuts = bounds.tolist()
                digests = [hashlib.sha256(low[a:b]).digest() for a, b in zip(cuts, cuts[1:])]
                columns = {"id": batch.column("id").slice(row, len(digests)), "digest": pa.array(digests, pa.binary())}
                if with_body:
                    offsets = pa.py_buffer(bounds.astype(np.int32).tobytes())
                    columns["body"] = pa.Array.from_buffers(pa.binary(), len(digests), [None, offsets, pa.py_buffer(low)])
                yield pa.RecordBatch.from_pydict(columns)

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, "id long, digest binary" + (", body binary" if with_body else ""))


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """For every row: which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. The row with the largest id stays; a null id is smaller than any
    other. Rows repeated under one id stay or go together.

    Returns doc_id, keep_id, group_size, kept, text_sha256 (of the normalised
    text). Other columns of the input play no part.
    """
    salt = F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt")
    slices = (_normalised(docs, id_col, text_col, True).groupBy("digest", "body", salt)
              .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("n")))
    groups = slices.groupBy("digest", "body").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    copied = cut(groups.where("group_size > 1").select("digest", "keep_id", "group_size"))
    rows = _normalised(docs, id_col, text_col, False).join(copied, "digest", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return rows.select(F.col("id").alias("doc_id"), keep.alias("keep_id"),
                       F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                       F.col("id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input without the rows whose text a row with a larger id repeats; columns stay as they are."""
    gone = group_copies(docs, id_col, text_col).where("not kept").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs[id_col].cast("long").eqNullSafe(F.col("_gone")), "left_anti")
