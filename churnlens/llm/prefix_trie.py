"""The prefix trie of conversations: which openings are shared, and what storing them once would save.

Identical conversations collapse into one weighted sequence before anything else
happens, and a sequence that another one continues is found by an anti-join; the
others end in leaves. Nodes then come from adding up weighted prefixes. A prefix
is named by the exclusive or of digests of its turns with their places, so the
names of a long conversation's prefixes can be worked out in blocks, by several
tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.staging import cut, numbered

#: Turns of one conversation that a task adds up in a row.
BLOCK = 1000
#: Ids in one piece of an end list.
PIECE = 1000
_ROOT = "named_struct('x', 0L, 'y', 0L) AS node"


def in_order(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of every turn, places gapless from 0 in the order of `turn`, null first.

    Turns with equal numbers are ordered by role and text. Null roles and texts
    become empty; rows without a conv_id belong to no conversation and go. The
    rows are dealt out by range, so a long conversation spreads over tasks.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    order = ["conv_id", "turn", "role", "text"]
    ranged = rows.where("conv_id is not null").repartitionByRange("conv_id", "turn", F.left("role", F.lit(32)), F.left("text", F.lit(32)))
    return numbered(cut(ranged.sortWithinPartitions(*order).drop("turn")), "conv_id", "place")


def _running(rows: DataFrame, values: list[str], total: Callable[[str], Column], both: Callable[[Column, Column], Column],
             last_first: bool = False) -> DataFrame:
    """Replace `values` by their running totals along each conversation, block by block."""
    def along(column: str) -> Column:
        return F.desc(column) if last_first else F.asc(column)

    rows = rows.withColumn("_block", F.floor(F.col("depth") / BLOCK))
    before = Window.partitionBy("conv_id").orderBy(along("_block")).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv_id", "_block").agg(*[total(v).alias(v) for v in values])
    carried = sums.select("conv_id", "_block", *[total(v).over(before).alias(f"_{v}") for v in values]).where(F.col(f"_{values[0]}").isNotNull())
    inside = Window.partitionBy("conv_id", "_block").orderBy(along("depth"))
    summed = rows.withColumns({v: total(v).over(inside) for v in values}).join(carried, ["conv_id", "_block"], "left")
    return summed.withColumns({v: both(F.col(v), F.coalesce(f"_{v}", F.lit(0))) for v in values}).drop("_block", *[f"_{v}" for v in values])


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, chars): a row for each turn, named by the turns up to it."""
    sha = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    halves = [F.conv(F.substring(sha, start, 15), 16, 10).cast("long") for start in (1, 16)]
    steps = in_order(turns).select("conv_id", (F.col("place") + 1).alias("depth"), F.length("text").cast("long").alias("chars"),
                                   *[h.alias(c) for h, c in zip(halves, "ab")])
    steps = steps.select("conv_id", "depth", "chars", *[F.xxhash64(F.lit(k), "depth", "a", "b").alias(c) for k, c in enumerate("uv")])
    named = _running(steps.withColumns({"x": F.col("u"), "y": F.col("v")}), ["x", "y"], F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    parent = F.struct(F.col("x").bitwiseXOR(F.col("u")).alias("x"), F.col("y").bitwiseXOR(F.col("v")).alias("y"))
    return named.select("conv_id", "depth", F.struct("x", "y").alias("node"), parent.alias("parent"), "chars")


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ids of each node's own conversations, ascending, with commas between them.

    Ids are first joined in pieces of bounded size. The pieces of a node then
    pass through one hash in order, so a list of any length takes no memory.
    """
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for x, y, ids in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "ids"))):
                if (x, y) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (x, y), hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, digest.hexdigest())])

    hashed = (pieces.select("node.x", "node.y", "piece", "ids").repartition("x", "y").sortWithinPartitions("x", "y", "piece")
              .mapInArrow(run, "x long, y long, ends_sha256 string"))
    return hashed.select(F.struct("x", "y").alias("node"), "ends_sha256")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                      ["x", "y", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in `turns` (conv_id, turn, role, text).

    An opening is the first `depth` turns, from the root without turns; its
    members are the conversations that begin with it. `conversations` (conv_id)
    may name further ones that have no turns; they are members of the root. No
    conversations give no rows. See :func:`in_order` for nulls and ties.

    Returns conv_id (the smallest member), depth, parent_conv_id (the parent's
    conv_id; null for the root), n_convs (members), n_children, n_leaves
    (openings in the subtree that nothing continues), saved_tokens (characters
    saved in the subtree by storing every shared turn once) and ends_sha256
    (digest of the members that end here, see :func:`_end_digests`).
    """
    steps = cut(_prefixes(turns))
    ends = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select("conv_id", "end.depth", "end.node")
    if conversations is not None:
        others = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        silent = others.join(ends, "conv_id", "left_anti").selectExpr("conv_id", "0L AS depth", _ROOT)
        ends = ends.unionByName(silent)
    ends = cut(ends)
    sequences = cut(ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("length"),
                                             F.count(F.lit(1)).alias("weight")))
    roots = sequences.selectExpr("conv_id", "0L AS depth", _ROOT, "0L AS chars")
    paths = cut(steps.unionByName(roots, allowMissingColumns=True).join(sequences.drop("node"), "conv_id"))
    continued = paths.where("depth < length").select("node").distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conv_id", F.col("conv_id").alias("leaf"))
    paths = cut(paths.join(leaves, "conv_id", "left"))
    nodes = cut(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.any_value("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.min("leaf").alias("leaf"),
        ((F.sum("weight") - 1) * F.max("chars")).alias("saved")))

    # Each node's saving counts on the path to one of its leaves; a sum from the leaf upwards brings it to all nodes above.
    saved = nodes.select(F.col("leaf").alias("conv_id"), "depth", "saved")
    climbing = paths.where("leaf is not null").select("conv_id", "depth", "node").join(saved, ["conv_id", "depth"], "left").fillna(0, ["saved"])
    subtrees = (_running(climbing, ["saved"], F.sum, lambda a, b: a + b, last_first=True)
                .groupBy("node").agg(F.sum("saved").alias("saved_tokens")))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    known = cut(nodes.join(subtrees, "node").join(children, "node", "left").join(_end_digests(ends), "node", "left"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return known.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
