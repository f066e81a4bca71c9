"""Links between sets of word shingles: which sets share a key, and which of them really are similar.

Both steps keep large groups spread out: pairs are looked for in blocks of
bounded size, and the text of a set with many partners is sent once for every
thousand of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm import kernel
from churnlens.llm.components import components
from churnlens.llm.kernel import shingle_sets

#: Partners of one set that meet in one task, about.
SLICE = 1000
#: Texts looked up at once by sending their ids to every executor, about 60 bytes each; more meet the documents in a shuffle.
SENT = 2_000_000
#: Shingles of one key's sets in a slice, about, and what each set counts for besides; two slices make a block.
BLOCK_SHINGLES, ROW_COST = 2_000_000, 100

Store = Callable[[DataFrame], DataFrame]


def set_id(shingles: np.ndarray) -> int:
    """One number for a set of shingles."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 1


def runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of each run of equal keys."""
    edges = np.flatnonzero(np.concatenate([np.ones(1, bool), keys[1:] != keys[:-1], np.ones(1, bool)])).tolist()
    return zip(edges, edges[1:])


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold all rows of every `key` they have; the input is sorted by it."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        keys = held.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))  # the last group may go on in the next batch
        if last:
            yield held.slice(0, last)
            held = held.slice(last)
    if held is not None:
        yield held


def _texts(nodes: DataFrame, wanted: DataFrame, docs: DataFrame, store: Store) -> DataFrame:
    """(node, text): a text for each wanted node. Up to SENT of them are sent to the documents, not the documents to them."""
    wanted = store(wanted.distinct().join(nodes.select("node", "doc_id"), "node"))
    return store(docs.join(F.broadcast(wanted) if wanted.count() <= SENT else wanted, "doc_id").select("node", "text"))


class _Groups:
    """Components that grow while the links of one block are found."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def top(self, group: int) -> int:
        while group in self.above:
            group = self.above[group]
        return group

    def join(self, a: int, b: int) -> bool:
        """Whether a and b were apart until now."""
        a, b = self.top(a), self.top(b)
        if a != b:
            self.above[a] = b
        return a != b


def _outsiders(groups: np.ndarray) -> np.ndarray:
    """Rows outside the largest group; each pair of rows in different groups has at least one of them."""
    names, sizes = np.unique(groups, return_counts=True)
    return np.flatnonzero(groups != names[np.argmax(sizes)])


def _blocks(rows: DataFrame, store: Store) -> DataFrame:
    """(block, node, component): the rows (key, node, component, n) of every key with several components.

    Sets of a large key are dealt out to slices, and every two slices meet in a block.
    """
    slices = F.ceil(F.sum(F.col("n") + ROW_COST) / BLOCK_SHINGLES).cast("int").alias("slices")
    mixed = store(rows.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), slices)
                  .where("x <> y").select("key", "slices"))
    return (rows.join(mixed, "key").withColumn("own", F.pmod(F.xxhash64("node"), F.col("slices")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
            .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "node", "component"))


def links_between(meetings: DataFrame, nodes: DataFrame, joined: DataFrame, docs: DataFrame, words: int, percent: int,
                  index: Callable, store: Store) -> DataFrame:
    """Links (a, b) that join components which share keys, enough of them to connect all that are similar.

    `meetings` has (key, node), `nodes` (node, doc_id, n, sketch), `joined` (node, component) the components so far.
    The sets of a key meet in blocks of bounded size. `index` takes their sketches and returns a function of a row that
    marks its likely partners; only sets with a likely partner in another component then meet with their texts. Pairs
    that are not similar never leave a task, and of those that are only as many as connect the components.
    """
    rows = store(meetings.select("key", "node").join(joined, "node", "left").join(nodes.select("node", "n"), "node")
                 .select("key", "node", F.coalesce("component", "node").alias("component"), "n"))
    dealt = _blocks(rows, store).join(nodes.select("node", "sketch"), "node")

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            groups = table.column("component").to_numpy()
            sketch = table.column("sketch").to_pylist()
            keep = np.zeros(len(groups), bool)
            for a, b in runs(table.column("block").to_numpy()):
                partners_of = index(sketch[a:b])
                for row in _outsiders(groups[a:b]):
                    partners = partners_of(row) & (groups[a:b] != groups[a + row])
                    keep[a:b] |= partners
                    keep[a + row] |= partners.any()
            yield from table.select(["block", "node", "component"]).filter(pa.array(keep)).combine_chunks().to_batches()

    meeting = store(dealt.repartition("block").sortWithinPartitions("block").mapInArrow(likely, "block long, node long, component long"))
    # The same sets may meet under many keys; with all that they lead to, they are compared once.
    first = store(meeting.groupBy("block").agg(F.min("node").alias("a")))
    circles = components(meeting.join(first, "block").select("a", F.col("node").alias("b")).distinct())
    rows = store(meeting.select("node", "component").distinct().join(circles.select("node", F.col("component").alias("key")), "node")
                 .join(nodes.select("node", "n"), "node"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            names, groups = (table.column(c).to_numpy() for c in ("node", "component"))
            found = []
            for a, b in runs(table.column("block").to_numpy()):
                sets = [s for _, data, bounds in kernel.blocks(table.column("text").slice(a, b - a).combine_chunks())
                        for s in shingle_sets(data, bounds, words)]
                good = [k for k, s in enumerate(sets) if set_id(s) == names[a + k]]  # not another text under the same doc_id
                if len(good) < 2:
                    continue
                sets, own, group, seen = [sets[k] for k in good], names[a:b][good], groups[a:b][good], _Groups()
                sizes = np.array([len(s) for s in sets])
                _, codes = np.unique(np.concatenate(sets), return_inverse=True)
                starts = np.cumsum(sizes) - sizes
                for row in _outsiders(group):
                    has = np.zeros(codes.max() + 1, bool)
                    has[codes[starts[row] : starts[row] + sizes[row]]] = True
                    both = np.add.reduceat(has[codes], starts, dtype=np.int64)
                    for other in np.flatnonzero(100 * both >= percent * (sizes + sizes[row] - both)).tolist():
                        if seen.join(int(group[row]), int(group[other])):
                            found.append((int(own[row]), int(own[other])))
            yield _pairs(found)

    texts = _texts(nodes, rows.select("node"), docs, store)
    return store(_blocks(rows, store).join(texts, "node").select("block", "node", "component", "text").repartition("block")
                 .sortWithinPartitions("block").mapInArrow(link, "a long, b long").distinct())


def confirmed(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, words: int, percent: int, store: Store) -> DataFrame:
    """The pairs (a, b) whose whole sets have a Jaccard similarity of at least `percent`.

    `nodes` has (node, doc_id), a document in `docs` (doc_id, text) that holds the set. Texts travel, not sets, since
    they are smaller; b's text goes to a, so a should be the set that stands in many pairs.
    """
    pairs = store(pairs)
    slices = store(pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices")))
    texts = _texts(nodes, pairs.select(F.explode(F.array("a", "b")).alias("node")), docs, store)
    hubs = slices.join(texts.withColumnRenamed("node", "a"), "a").select(
        "a", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.lit(None).cast("long").alias("b"), "text")
    placed = pairs.join(slices, "a").select("a", F.pmod(F.xxhash64("b"), F.col("slices")).cast("int").alias("slice"), "b")
    members = placed.join(texts.withColumnRenamed("node", "b"), "b").select("a", "slice", "b", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub = shared = None
        for batch in batches:
            found, left, right = [], batch.column("a").to_pylist(), batch.column("b").to_pylist()
            for row, data, bounds in kernel.blocks(batch.column("text")):
                for k, shingles in enumerate(shingle_sets(data, bounds, words), row):
                    if set_id(shingles) != (left[k] if right[k] is None else right[k]):
                        continue  # another text under the same doc_id
                    if right[k] is None:
                        hub, shared = left[k], shingles
                    elif hub == left[k]:
                        at = np.searchsorted(shared, shingles)
                        both = int(np.count_nonzero(shared[np.minimum(at, len(shared) - 1)] == shingles))
                        if 100 * both >= percent * (len(shared) + len(shingles) - both):
                            found.append((left[k], right[k]))
            yield _pairs(found)

    return store(hubs.unionByName(members).repartition("a", "slice").sortWithinPartitions("a", "slice", "b")
                 .mapInArrow(run, "a long, b long").distinct())


def _likely(pairs: DataFrame, nodes: DataFrame, may_link: Callable) -> DataFrame:
    """The pairs (a, b) whose sketches pass `may_link`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (batch.column(c).to_pylist() for c in "xy")
                yield batch.select(["a", "b"]).filter(pa.array(may_link(x, y)))

    one, two = (nodes.select(F.col("node").alias(n), F.col("sketch").alias(s)) for n, s in ("ax", "by"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def one_of_each(sets: DataFrame) -> DataFrame:
    """One row (node, doc_id, n, sketch and further columns) for each distinct set that has shingles and a document with an id."""
    more = [F.any_value(c).alias(c) for c in sets.columns if c not in ("node", "doc_id")]
    return sets.where("n > 0 and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), *more)


def linked_groups(docs: DataFrame, nodes: DataFrame, meetings: DataFrame, words: int, percent: int, may_link: Callable,
                  index: Callable, store: Store) -> DataFrame:
    """(node, component_id): the smallest doc_id that links lead to from each set.

    The sets of a key (`meetings`: key, node) first meet the one among them that
    meets most others, the likely original of its copies, which joins most of
    any large group at once. Only sets that are still apart are compared with
    each other then.
    """
    shared = store(meetings.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    met = store(meetings.join(shared, "key"))
    known = store(met.groupBy("node").agg(F.sum("size").alias("met")))
    centres = store(met.join(known, "node").groupBy("key").agg(F.max(F.struct("met", "node")).alias("best"))
                    .select("key", F.col("best.node").alias("a")))
    stars = met.join(centres, "key").where("a <> node").select("a", F.col("node").alias("b")).distinct()
    links = confirmed(_likely(stars, nodes, may_link), docs, nodes, words, percent, store)
    links = links.unionByName(links_between(met, nodes, components(links), docs, words, percent, index, store))
    placed = store(nodes.select("node", "doc_id").join(components(links), "node", "left")
                   .select("node", "doc_id", F.coalesce("component", "node").alias("component")))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return store(placed.join(smallest, "component").select("node", "component_id"))
