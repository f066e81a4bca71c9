"""Exact nearest vectors by inner product over a vector-approximation file.

Every component is stored as one of 16 cells of its range. A scan of the cells
gives an upper bound of each score; exact vectors are then read from the best
bound downwards until no bound left can reach the k-th result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.staging import cut

CELLS = 16
#: Rows whose bounds are worked out together.
BLOCK = 2048


def approximation_file(vectors: DataFrame, scale: int = 1024, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """(vec_id, cells, exact) of every usable vector, and the lower edges and widths of the cells by component.

    Components become floor(scale * x). Vectors that are null or hold a null or
    non-finite component are left out; shorter ones count as ended by zeros.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), whole.alias("exact"))
    width = rows.agg(F.max(F.size("exact"))).first()[0] or 0
    at = [F.coalesce(F.get("exact", F.lit(k)), F.lit(0)) for k in range(width)]
    ranges = rows.agg(*[F.min(x) for x in at], *[F.max(x) for x in at]).first() if width else ()
    low, high = np.array(ranges[:width], np.int64), np.array(ranges[width:], np.int64)
    step = (high - low) // CELLS + 1

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("exact")
            sizes = lists.value_lengths().to_numpy()
            exact = np.zeros((len(sizes), width), np.int64)
            exact[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
            cells = ((exact - low) // step).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([c.tobytes() for c in cells], pa.binary()),
                 pa.array([e.tobytes() for e in exact], pa.binary())], ["vec_id", "cells", "exact"])

    return cut(rows.mapInArrow(store, "vec_id long, cells binary, exact binary")), low, step


class _Best:
    """The k best (score, id) found so far for one query; ties go to the smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0), np.zeros(0, np.int64)

    @property
    def least(self) -> float:
        return self.scores[-1] if len(self.scores) == self.k else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


def nearest(vectors: DataFrame, is_query, k: int = 10, scale: int = 1024, group: int = 50_000, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The k other rows with the highest inner product for every row where `is_query` (on vec_id) holds.

    Ties go to the smaller id; with fewer than k other rows all are returned.
    Queries go to the workers in groups of at most `group` vectors, a pass over
    the file each; rows repeated under a query's id count as the query itself.

    Returns query_id, rank (from 1), vec_id, score.
    """
    file, low, step = approximation_file(vectors, scale, id_col, vector_col)
    width = len(low)
    queries = file.where(is_query).select("vec_id", "exact").dropDuplicates(["vec_id"])
    groups = -(-queries.count() // group)
    spark, found = vectors.sparkSession, None

    def search(sent):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, asked = sent.value
            up, down = np.maximum(asked, 0.0), np.minimum(asked, 0.0)
            best = [_Best(k) for _ in names]
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK):
                    part = batch.slice(start, BLOCK)
                    ids = part.column("vec_id").to_numpy()
                    cells = np.frombuffer(b"".join(part.column("cells").to_pylist()), np.uint8).reshape(-1, width)
                    edge = (low + cells * step).astype(float)
                    exact = part.column("exact")
                    for first in range(0, len(names), 1024):
                        some = slice(first, first + 1024)
                        bounds = up[some] @ (edge + (step - 1)).T + down[some] @ edge.T
                        for q, bound in enumerate(bounds, first):
                            _refine(best[q], names[q], asked[q], bound, ids, exact)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(names, [len(b.ids) for b in best])),
                 pa.array(np.concatenate([b.ids for b in best])),
                 pa.array(np.concatenate([b.scores for b in best]).astype(np.int64))], ["query_id", "vec_id", "score"])
        return run

    for g in range(groups):
        mine = queries if groups == 1 else queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == g)
        rows = mine.toPandas()
        asked = np.frombuffer(b"".join(rows["exact"]), np.int64).reshape(len(rows), width).astype(float)
        if len(rows):
            sent = spark.sparkContext.broadcast((rows["vec_id"].to_numpy(np.int64), asked))
            part = file.mapInArrow(search(sent), "query_id long, vec_id long, score long")
            found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _refine(best: _Best, name: int, query: np.ndarray, bound: np.ndarray, ids: np.ndarray, exact: pa.Array) -> None:
    """Read exact vectors from the highest bound downwards, in growing steps, until none left can enter."""
    open_rows = np.flatnonzero((bound >= best.least) & (ids != name))
    open_rows = open_rows[np.argsort(-bound[open_rows], kind="stable")]
    at, size = 0, 2 * best.k
    while at < len(open_rows) and bound[open_rows[at]] >= best.least:
        rows = open_rows[at : at + size]
        vectors = np.frombuffer(b"".join(exact.take(pa.array(rows)).to_pylist()), np.int64).reshape(len(rows), -1)
        best.add(vectors @ query, ids[rows])
        at, size = at + size, size * 2
