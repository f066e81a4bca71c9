"""Removal of byte strings that an earlier document holds, one bucket of suffixes at a time.

Two equal strings of 50 bytes need not start at the same place of their
documents' grid. The sampled places form a difference cover, so at some shift
under 31 both strings have a sampled place, and the 20 bytes from there are
equal too. Names of these samples are worked out first and show which suffixes
can have a partner at all; only those are sorted, bucket by bucket, so that the
rows on the move stay few. The names live in a table of fixed size: a fuller
table lets more suffixes through and changes no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm import kernel
from churnlens.llm.staging import cut
from churnlens.session import round_tables

U64 = np.uint64
PERIOD = 31
#: Every difference modulo 31 occurs between two of these places.
COVER = (0, 1, 3, 8, 12, 18)
PARTS = 64
_IN_COVER = np.isin(np.arange(PERIOD), COVER)


def _samples(hashes: kernel.SpanHash, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sampled places whose string lies within its row, and the names of these strings."""
    size = np.diff(bounds)
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], size)
    at = np.flatnonzero(_IN_COVER[place % PERIOD] & (np.repeat(size, size) - place >= width))
    return at, hashes.spans(at, at + width)


def _slots(names: np.ndarray, part_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bits of a part's table for each name of 32 bits."""
    h = kernel.mix(names.astype(U64))
    return (h & U64(part_bits - 1)).astype(np.int64), (h >> U64(32) & U64(part_bits - 1)).astype(np.int64)


def _by_part(hashes: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Sorted hashes as ranges of their first six bits."""
    edges = np.searchsorted(hashes >> U64(58), np.arange(PARTS + 1, dtype=U64)).tolist()
    return ((p, slice(a, b)) for p, (a, b) in enumerate(zip(edges, edges[1:])) if b > a)


def _repeated_names(docs: DataFrame, width: int, megabytes: int) -> np.ndarray:
    """The table of sample names that occur more than once."""
    part_bits = megabytes * (8 << 20) // PARTS

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def out():
            names = np.sort(np.concatenate(held))
            held.clear()
            rows = [{"part": p, "names": (names[s] << U64(6) >> U64(32)).astype(np.uint32).tobytes()} for p, s in _by_part(names)]
            return pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), ("names", pa.binary())]))

        for batch in batches:
            for _, data, bounds in kernel.blocks(batch.column("text")):
                held.append(_samples(kernel.SpanHash(data), bounds, width - PERIOD + 1)[1])
                size += len(held[-1])
                if size > 6_000_000:
                    yield out()
                    size = 0
        if held:
            yield out()

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                held.setdefault(row["part"], []).append(np.frombuffer(row["names"], np.uint32))
        for part, runs in held.items():
            names = np.sort(np.concatenate(runs))
            runs.clear()
            flags = np.zeros(part_bits, bool)
            for slots in _slots(names[1:][names[1:] == names[:-1]], part_bits):
                flags[slots] = True
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": pa.array(
                [np.packbits(flags, bitorder="little").tobytes()], pa.binary())})

    table = np.zeros((PARTS, part_bits // 8), np.uint8)
    found = cut(docs.select("text").mapInArrow(name, "part int, names binary").repartition(PARTS, "part")
                .mapInArrow(repeated, "part int, bits binary"))
    for row in found.toLocalIterator():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return table


def _copied_starts(docs: DataFrame, table, width: int, bucket: int, buckets: int) -> DataFrame:
    """(part, docs, counts, starts) of the strings in one bucket that also start in a document with a smaller id."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held, size = table.value, [], 0
        part_bits = names.shape[1] * 8

        def out():
            hashes, docs, starts = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = np.argsort(hashes)
            hashes, docs, starts = hashes[order], docs[order], starts[order]
            rows = [{"part": p, "hashes": hashes[s].tobytes(), "docs": docs[s].tobytes(), "starts": starts[s].tobytes()}
                    for p, s in _by_part(hashes)]
            return pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32())] + [(c, pa.binary()) for c in ("hashes", "docs", "starts")]))

        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, data, bounds in kernel.blocks(batch.column("text")):
                if len(data) < width:
                    continue
                spans = kernel.SpanHash(data)
                at, found = _samples(spans, bounds, width - PERIOD + 1)
                part = (found >> U64(58)).astype(np.int64)
                one, two = _slots(found << U64(6) >> U64(32), part_bits)
                known = (names[part, one >> 3] >> (one & 7).astype(np.uint8) & names[part, two >> 3] >> (two & 7).astype(np.uint8) & 1) > 0
                before = np.zeros(len(data) + 1, np.int32)
                before[at[known] + 1] = 1
                before = np.cumsum(before, dtype=np.int32)
                start = np.flatnonzero(before[PERIOD : len(data) - width + 1 + PERIOD] > before[: len(data) - width + 1])
                owner = np.searchsorted(bounds, start, "right") - 1
                inside = start + width <= bounds[owner + 1]
                start, owner = start[inside], owner[inside]
                hashes = spans.spans(start, start + width)
                mine = hashes % U64(buckets) == U64(bucket)
                start, owner, hashes = start[mine], owner[mine], hashes[mine]
                held.append((hashes, ids[row + owner], (start - bounds[owner]).astype(np.int32)))
                size += len(hashes)
                if size > 3_000_000:
                    yield out()
                    size = 0
        if held:
            yield out()

    def copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                held.setdefault(row["part"], []).append([np.frombuffer(row[c], t) for c, t in (
                    ("hashes", U64), ("docs", np.int64), ("starts", np.int32))])
        for runs in held.values():
            hashes, docs, starts = (np.concatenate(x) for x in zip(*runs))
            runs.clear()
            order = np.argsort(hashes)
            hashes, docs, starts = hashes[order], docs[order], starts[order]
            first = np.flatnonzero(np.concatenate([np.ones(min(1, len(hashes)), bool), hashes[1:] != hashes[:-1]]))
            if not len(first):
                continue
            least = np.repeat(np.minimum.reduceat(docs, first), np.diff(np.append(first, len(docs))))
            docs, starts = docs[docs > least], starts[docs > least]
            group = kernel.mix(docs.view(U64)) >> U64(58)
            order = np.lexsort((starts, docs, group))
            docs, starts, group = docs[order], starts[order], group[order]
            edges = np.searchsorted(group, np.arange(PARTS + 1, dtype=U64)).tolist()
            rows = []
            for g, (a, b) in enumerate(zip(edges, edges[1:])):
                if b > a:
                    own, counts = np.unique(docs[a:b], return_counts=True)
                    rows.append({"part": g, "docs": own.tobytes(), "counts": counts.astype(np.int32).tobytes(), "starts": starts[a:b].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32())] + [(c, pa.binary()) for c in ("docs", "counts", "starts")]))

    return (docs.mapInArrow(suffixes, "part int, hashes binary, docs binary, starts binary").repartition(PARTS, "part")
            .mapInArrow(copied, "part int, docs binary, counts binary, starts binary"))


def _runs(starts: DataFrame, width: int) -> DataFrame:
    """(id, spans): what the copied strings of each document cover, as runs (start, end)."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                held.setdefault(row["part"], []).append((np.repeat(np.frombuffer(row["docs"], np.int64), np.frombuffer(row["counts"], np.int32)),
                                                         np.frombuffer(row["starts"], np.int32)))
        for runs in held.values():
            docs, at = (np.concatenate(x) for x in zip(*runs))
            runs.clear()
            order = np.lexsort((at, docs))
            docs, at = docs[order], at[order]
            new = np.concatenate([np.ones(1, bool), (docs[1:] != docs[:-1]) | (at[1:] - at[:-1] > width)])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(docs)) - 1
            owners, begin = np.unique(docs[first], return_index=True)
            spans = pa.StructArray.from_arrays([pa.array(at[first]), pa.array(at[last] + np.int32(width))], ["start", "end"])
            yield pa.RecordBatch.from_arrays([pa.array(owners), pa.ListArray.from_arrays(
                pa.array(np.append(begin, len(first)), pa.int32()), spans)], ["id", "spans"])

    return starts.repartition(PARTS, "part").mapInArrow(join, "id long, spans array<struct<start:int,end:int>>")


def _joined(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans (start, end) in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, width: int = 50, buckets: int = 4, megabytes: int = 64, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a string of `width` bytes that also starts in a document with a smaller id.

    Strings never cross documents and are judged on the input, not on what is
    left. Whole copies of a smaller document are settled by their digest. A
    null text counts as empty; a row with a null id loses nothing and takes
    nothing; rows repeated under one id are one document.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 (of the bytes left) and kept (those bytes).
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    digests = rows.where("doc_id is not null").select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = cut(digests.join(firsts.where("first < last"), "digest").where("doc_id > first").select("doc_id").distinct())
    with round_tables(spark) as store:
        own = store(rows.where("doc_id is not null").join(copies, "doc_id", "left_anti"))
        table = spark.sparkContext.broadcast(_repeated_names(own, width, megabytes))
        # Runs of a bucket take far less room than its starts; runs of several buckets are joined document by document.
        runs = reduce(DataFrame.unionByName, [store(_runs(_copied_starts(own, table, width, b, buckets), width)) for b in range(buckets)])
        spans = cut(runs.groupBy("id").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    whole = copies.select(F.col("doc_id").alias("id"), F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"), F.lit(True).alias("whole"))
    spans = spans.withColumn("whole", F.lit(False)).unionByName(whole)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                out = []
                for doc, text, runs, whole in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "spans", "whole"))):
                    runs = [(0, len(text))] if whole and len(text) >= width else _joined(runs or [])
                    edges = [0, *(e for run in runs for e in run), len(text)]
                    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    out.append((doc, len(text), len(text) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return rows.join(spans, rows["doc_id"] == spans["id"], "left").select("doc_id", "text", "spans", "whole").mapInArrow(
        apply, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
