"""Shards of nearly equal bytes out of groups that must stay together, by multiway differencing.

The Karmarkar-Karp rule joins the two partial partitions with the largest
spread, the heaviest shard of one with the lightest of the other. It runs in
levels: tasks difference bounded units of groups, then the units' own partial
partitions are differenced in the same way until one is left.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.staging import cut, numbered

#: Partial partitions that one task or the last step differences at a time.
UNIT = 20_000


def difference(loads: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions into one.

    `loads` has a row for each partial partition and a column for each of its
    parts (one column: a single indivisible group). Returns the shard of every
    part, in the shape of `loads`, and the bytes of each shard.
    """
    n, parts = loads.shape
    above: list[tuple[int, int]] = []  # for each joined part, the two parts below it
    heap = []
    for row, sizes in enumerate(loads.tolist()):
        held = sorted((size, row * parts + part) for part, size in enumerate(sizes))
        held = [(0, -1)] * (shards - parts) + held
        heap.append((held[0][0] - held[-1][0], row, held))
    heapq.heapify(heap)
    turn = n
    while len(heap) > 1:
        _, _, one = heapq.heappop(heap)
        _, _, two = heapq.heappop(heap)
        held = []
        for (a, x), (b, y) in zip(one, reversed(two)):
            if x >= 0 and y >= 0:
                above.append((x, y))
                x = n * parts + len(above) - 1
            held.append((a + b, max(x, y)))
        held.sort()
        heapq.heappush(heap, (held[0][0] - held[-1][0], turn, held))
        turn += 1
    shard = np.full(n * parts + len(above), -1, np.int32)
    sums = np.zeros(shards, np.int64)
    for place, (size, node) in enumerate(heap[0][2] if heap else []):
        sums[place] = size
        if node >= 0:
            shard[node] = place
    for k in range(len(above) - 1, -1, -1):
        shard[list(above[k])] = shard[n * parts + k]
    return shard[: n * parts].reshape(n, parts), sums


def _differenced(partials: DataFrame, shards: int) -> DataFrame:
    """Join the partial partitions of each task unit by unit: (key, unit, places, sums).

    `sums` is set on one row of each unit only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, loads, held, count = [], [], 0, 0

        def joined():
            table = np.concatenate(loads)
            places, sums = difference(table, shards)
            names = pa.concat_arrays(keys)
            unit = names[0].as_py()
            return pa.RecordBatch.from_pydict({
                "key": names, "unit": pa.array([unit] * len(names), names.type),
                "places": pa.array(places.tolist(), pa.list_(pa.int32())),
                "sums": pa.array([sums.tolist()] + [None] * (len(names) - 1), pa.list_(pa.int64()))})

        for batch in batches:
            for start in range(0, batch.num_rows, UNIT):
                piece = batch.slice(start, UNIT)
                if held and held + piece.num_rows > UNIT:
                    yield joined()
                    keys, loads, held = [], [], 0
                keys.append(piece.column("key"))
                loads.append(np.array(piece.column("loads").to_pylist(), np.int64).reshape(piece.num_rows, -1))
                held += piece.num_rows
        if held:
            yield joined()

    return partials.select("key", "loads").mapInArrow(
        run, "key binary, unit binary, places array<int>, sums array<bigint>")


def assign(groups: DataFrame, shards: int) -> DataFrame:
    """(key, shard) for groups of (key binary, bytes long), each in one shard."""
    level = cut(_differenced(groups.select("key", F.array("bytes").alias("loads")), shards))
    placed = level.select("key", "unit", F.col("places")[0].alias("part"))
    while True:
        units = level.where("sums is not null").select(F.col("unit").alias("key"), F.col("sums").alias("loads"))
        if (n := units.count()) <= 1:
            break
        level = cut(_differenced(units.repartition(max(1, n // UNIT)), shards))
        up = F.broadcast(level) if n <= UNIT else level
        placed = (placed.join(up.select(F.col("key").alias("unit"), F.col("unit").alias("_up"), "places"), "unit")
                  .select("key", F.col("_up").alias("unit"), F.expr("places[part]").alias("part")))
    return placed.select("key", F.col("part").alias("shard"))


def shard_documents(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of `shards` shards of nearly equal bytes; equal texts share a shard.

    A row's size is the UTF-8 bytes of its text plus 8; a null text has no
    bytes and counts as equal to an empty one. Repeated rows are rows of their
    own. A group larger than a fair shard fills one alone.

    Returns doc_id, size, text_crc32, law ('bytes'), shard, slot (gapless from
    0 within the shard) and grown_shard (null: this law moves rows freely when
    a shard is added). Other columns of the input play no part.
    """
    body = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(body) + 8).cast("long").alias("size"),
                       F.crc32(body).alias("text_crc32"), F.unhex(F.sha2(body, 256)).alias("key"))
    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes"))
    placed = cut(rows.join(assign(groups, shards), "key").select("doc_id", "size", "text_crc32", "shard"))
    return numbered(placed, "shard", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
