"""Exact similarity join of documents on their word shingles.

Shingles are hashed into groups. Two sets that are similar enough differ in
fewer shingles than there are groups, so they agree on a whole group, and only
such pairs meet. The numbers of shingles in 128 groups, or more for a large set,
are a point; the summed minima of two points bound the overlap, and an R-tree over
the points of the sets that meet bounds it for many pairs at once. Surviving pairs
are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm import kernel
from churnlens.llm.kernel import shingle_sets
from churnlens.llm.set_links import linked_groups, one_of_each, set_id
from churnlens.llm.staging import cut
from churnlens.session import round_tables

U64 = np.uint64
#: Least number of coordinates of a set's point, and shingles for each coordinate at most. With more of them for each, the
#: points of any two large sets look alike.
COORDINATES, DENSITY = 128, 8
#: Boxes below one box of the tree.
FANOUT = 32
#: Ranges of keys that tasks compare.
PARTS = 64


class Levels:
    """Size levels, and the number of groups that makes similar sets of a level agree on one.

    Sets of similar size fall into the same level or into neighbouring ones; a
    set takes part in its own level and the next.
    """

    def __init__(self, percent: int):
        self.percent, self.starts, self.groups, self.spare = percent, [1], [], []

    def of(self, size: int) -> int:
        while self.starts[-1] <= size or len(self.groups) < len(self.starts) - 1:
            self._grow()
        return int(np.searchsorted(self.starts, size, "right")) - 1

    def _grow(self) -> None:
        low = self.starts[-1]
        self.starts.append(low * 100 // self.percent + 1)
        differ = 2 * (self.starts[-1] - 1) * (100 - self.percent) // (100 + self.percent)
        spare = 0
        while True:  # groups without shingles say nothing; enough others must agree
            groups = differ + 1 + spare
            empty = groups * np.exp(-low * self.percent / 100 / groups)
            if spare >= min(empty + 3 * np.sqrt(empty), differ):
                break
            spare += 1
        self.groups.append(differ + 1 + spare)
        self.spare.append(spare)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """One key for each group that the set may share with a similar one."""
        own, out = self.of(len(shingles)), []
        self.of(self.starts[own + 1])
        sums = np.concatenate([np.zeros(1, U64), np.cumsum(kernel.mix(shingles))])
        high = shingles >> U64(32)
        for level in (own, own + 1):
            groups = self.groups[level]
            edges = np.searchsorted(high, (np.arange(groups + 1, dtype=U64) << U64(32)) // U64(groups))
            empty = edges[1:] == edges[:-1]
            keys = kernel.mix(sums[edges[1:]] - sums[edges[:-1]] + np.arange(groups, dtype=U64) * U64(0x9E3779B97F4A7C15)
                              + U64(level << 40))
            out.append(keys if empty.sum() > self.spare[level] else keys[~empty])
        return np.concatenate(out)


def point(shingles: np.ndarray) -> np.ndarray:
    """The numbers of shingles by their last bits, in bytes."""
    width = max(COORDINATES, 1 << (max(len(shingles) - 1, 0) // DENSITY).bit_length())
    return np.minimum(np.bincount((shingles & U64(width - 1)).astype(np.int64), minlength=width), 255).astype(np.uint8)


def _points(sketches: list[bytes], rows: np.ndarray, width: int) -> np.ndarray:
    """The points of some rows with equally many coordinates, added up to `width` of them."""
    return np.frombuffer(b"".join(sketches[k] for k in rows), np.uint8).reshape(len(rows), -1, width).sum(1, dtype=np.uint32)


def _may_overlap(x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Whether points leave room for the overlap that similar sets have."""
    return np.minimum(x, y).sum(1, dtype=np.int64) * (100 + percent) >= (x.sum(1, dtype=np.int64) + y.sum(1, dtype=np.int64)) * percent


def pairs_may_overlap(x: list[bytes], y: list[bytes], percent: int) -> np.ndarray:
    """Whether the sets of each pair of points may be similar."""
    widths, found = np.array([(len(a), len(b)) for a, b in zip(x, y)]), np.zeros(len(x), bool)
    for pair in np.unique(widths, axis=0):
        rows, width = np.flatnonzero((widths == pair).all(1)), int(pair.min())
        found[rows] = _may_overlap(_points(x, rows, width), _points(y, rows, width), percent)
    return found


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, node, n, sketch) of every row: the set's digest, size and point."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in kernel.blocks(batch.column("text")):
                out = [(set_id(s), len(s), point(s).tobytes()) for s in shingle_sets(data, bounds, words)]
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(out)), *columns],
                                                 ["doc_id", "node", "n", "sketch"])

    return docs.mapInArrow(run, "doc_id long, node long, n long, sketch binary")


def _meetings(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(key, node) for the sets that share a group of shingles; sets that share many groups have one key for all of them."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, held, size = Levels(percent), [], 0

        def out():
            keys, nodes = np.concatenate([k for k, _ in held]), np.array([n for _, n in held], np.int64)
            owner = np.repeat(np.arange(len(held), dtype=np.int32), [len(k) for k, _ in held])
            held.clear()
            part = (keys >> U64(58)).astype(np.uint8)
            order = np.argsort(part, kind="stable")
            keys, owner, edges = keys[order], owner[order], np.searchsorted(part[order], np.arange(PARTS + 1)).tolist()
            rows = []
            for p, (a, b) in enumerate(zip(edges, edges[1:])):
                if b > a:  # six bytes of each key, and each set once with its number of keys
                    first = np.flatnonzero(np.diff(owner[a:b], prepend=-1))
                    counts = np.diff(np.append(first, b - a)).astype(np.int32).view(np.uint8).reshape(-1, 4)
                    rows.append((p, keys[a:b].view(np.uint8).reshape(-1, 8)[:, :6].tobytes(), nodes[owner[a:b][first]].tobytes(),
                                 counts.T.tobytes()))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], ["part", "keys", "nodes", "counts"])

        for batch in batches:
            for _, data, bounds in kernel.blocks(batch.column("text")):
                for shingles in shingle_sets(data, bounds, words):
                    if len(shingles):
                        held.append((levels.keys(shingles), set_id(shingles)))
                        size += len(held[-1][0])
                if size > 2_000_000:
                    yield out()
                    size = 0
        if held:
            yield out()

    def read(row: dict) -> tuple[np.ndarray, np.ndarray]:
        short = np.frombuffer(row["keys"], np.uint8).reshape(-1, 6)
        keys = np.zeros((len(short), 8), np.uint8)
        keys[:, :6] = short
        counts = np.ascontiguousarray(np.frombuffer(row["counts"], np.uint8).reshape(4, -1).T).view(np.int32).ravel()
        return keys.view(U64).ravel(), np.repeat(np.frombuffer(row["nodes"], np.int64), counts)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                runs.setdefault(row["part"], []).append(row)
        for part in runs.values():
            keys, nodes = (np.concatenate(x) for x in zip(*map(read, part)))
            part.clear()
            order = np.argsort(keys)
            keys, nodes = keys[order], nodes[order]
            first = np.concatenate([np.ones(1, bool), keys[1:] != keys[:-1]])
            shared = ~first | ~np.append(first[1:], True)  # keys with several rows
            keys, nodes = keys[shared], nodes[shared]
            if not len(keys):
                continue
            order = np.lexsort((nodes, keys))
            keys, nodes = keys[order], nodes[order]
            new = np.concatenate([np.ones(1, bool), (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])
            keys, nodes = keys[new], nodes[new]
            start = np.flatnonzero(np.concatenate([np.ones(1, bool), keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(start, len(keys)))
            together = kernel.mix(np.add.reduceat(kernel.mix(nodes.view(U64)), start))  # names the sets that share the key
            keep = np.zeros(len(start), bool)
            keep[np.unique(together, return_index=True)[1]] = True
            keep = np.repeat(keep & (sizes > 1), sizes)
            keys, nodes = np.repeat(together, sizes)[keep].view(np.int64), nodes[keep]
            for at in range(0, len(keys), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(x[at : at + 100_000]) for x in (keys, nodes)], ["key", "node"])

    return (docs.select("text").mapInArrow(emit, "part int, keys binary, nodes binary, counts binary").repartition(PARTS, "part")
            .mapInArrow(meet, "key long, node long").distinct())


class CountTree:
    """An R-tree over the count points of some sets, packed level by level.

    A box keeps the largest coordinates and the smallest size below it. The
    summed minima of a point and a box bound the overlap with every set in it.
    """

    def __init__(self, points: np.ndarray, percent: int):
        self.percent, self.points = percent, points.view(np.uint32)
        self.sizes = self.points.sum(1, dtype=np.int64)
        self.order = np.lexsort((self.points.argmax(1), self.sizes))
        self.levels = [(self.points[self.order], self.sizes[self.order])]
        while len(self.levels[-1][1]) > FANOUT:
            corners, least = self.levels[-1]
            starts = np.arange(0, len(least), FANOUT)
            self.levels.append((np.maximum.reduceat(corners, starts), np.minimum.reduceat(least, starts)))

    def partners(self, row: int) -> np.ndarray:
        """Whether each set may be similar to that of the row."""
        at = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, least = self.levels[depth]
            both = np.minimum(self.points[row], corners[at]).sum(1, dtype=np.int64)
            at = at[both * (100 + self.percent) >= (self.sizes[row] + least[at]) * self.percent]
            if depth:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(self.levels[depth - 1][1])]
        found = np.zeros(len(self.order), bool)
        found[self.order[at]] = True
        return found


def partner_index(sketches: list[bytes], percent: int) -> Callable[[int], np.ndarray]:
    """A function of a row that marks the rows whose sets may be similar: the tree finds them, all coordinates confirm them."""
    widths = np.array([len(s) for s in sketches])
    coarse = np.empty((len(sketches), COORDINATES), np.uint32)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        coarse[rows] = _points(sketches, rows, COORDINATES)
    tree = CountTree(coarse.view(np.uint8), percent)

    def partners(row: int) -> np.ndarray:
        found = tree.partners(row)
        for width in np.unique(widths[found]):
            least = int(min(width, widths[row]))
            if least > COORDINATES:
                rows = np.flatnonzero(found & (widths == width))
                found[rows] = _may_overlap(_points(sketches, np.array([row]), least), _points(sketches, rows, least), percent)
        return found

    return partners


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent`, and name their groups.

    Words are split at spaces and the controls from tab to carriage return,
    with A-Z in lower case. A text with fewer than `words` words has its whole
    sequence as its one shingle; a text without words, or null, has none and
    links with nothing.

    Equal sets count as one set from the start; no link between groups is lost.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to. A row without an id belongs to the group of an equal set with one;
    otherwise its component_id is null.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    with round_tables(docs.sparkSession) as store:
        sets = store(_sketches(rows, words))
        nodes = store(one_of_each(sets))
        groups = linked_groups(rows, nodes, store(_meetings(rows, words, percent)), words, percent,
                               lambda x, y: pairs_may_overlap(x, y, percent), lambda sketches: partner_index(sketches, percent), store)
        return cut(sets.join(groups, "node", "left").select(
            "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
