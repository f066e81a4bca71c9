"""Text quality as a generalised additive model with pairwise interactions.

Each measure of a text adds a number looked up in a table, and so do a few
pairs of measures. The tables are sums of shallow trees, boosted in turn over
the measures, so that every part of a score can be read. Scoring a batch is one
table lookup and one addition for each measure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm import kernel
from churnlens.llm.staging import cut

MEASURES = ("words", "word_bytes", "capitals", "digits", "symbols", "sentence_marks", "lines", "other_letters",
            "same_as_previous", "distinct_words", "distinct_pairs", "commonest_word")

_BYTES = np.arange(256)
_ALNUM = np.isin(_BYTES, [*range(48, 58), *range(65, 91), *range(97, 123)])
_KINDS = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57),
    (_BYTES < 128) & ~_ALNUM & ~kernel.IS_SPACE & ~np.isin(_BYTES, [44, 46]), np.isin(_BYTES, [33, 46, 63]),
    _BYTES == 10, _BYTES >= 128])


def _distinct(rows: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of n rows: how many distinct values it has, and how often the commonest occurs."""
    keys = np.sort((rows.astype(np.uint64) << np.uint64(44)) | (values >> np.uint64(20)))
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    owner = (keys[first] >> np.uint64(44)).astype(np.int64)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, owner, np.diff(np.append(first, len(keys))))
    return np.bincount(owner, minlength=n), most


def measures(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The measures of each row's whole text, in the order of MEASURES; all 0 for a text without words."""
    n, size = len(bounds) - 1, np.maximum(np.diff(bounds), 1)
    starts, ends, firsts = kernel.words(data, bounds)
    counts = np.diff(firsts)
    some = np.maximum(counts, 1)
    rows = np.repeat(np.arange(n), counts)
    words = kernel.SpanHash(data).spans(starts, ends)
    pairs = kernel.mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) else words
    inner = rows[1:] == rows[:-1]
    kinds = []
    for kind in _KINDS:
        total = np.concatenate([np.zeros(1, np.int64), np.cumsum(kind[data])])
        kinds.append(np.diff(total[bounds]) / size)
    same = np.bincount(rows[1:][inner & (words[1:] == words[:-1])], minlength=n)
    distinct, most = _distinct(rows, words, n)
    distinct_pairs, _ = _distinct(rows[1:][inner], pairs[inner], n)
    return np.stack([np.log1p(counts), np.bincount(rows, ends - starts, n) / some, *kinds, same / some, distinct / some,
                     distinct_pairs / np.maximum(counts - 1, 1), most / some], 1).astype(np.float32) * (counts > 0)[:, None]


@dataclass
class AdditiveModel:
    """Lookup tables by measure and by pair of measures; their sum is the log odds of good quality."""

    edges: list[np.ndarray]
    base: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        bins = self.bins(x)
        total = np.full(len(x), self.base)
        for k, table in enumerate(self.single):
            total += table[bins[:, k]]
        for (a, b), table in self.pairs.items():
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def _best_cut(g: np.ndarray, h: np.ndarray, damp: float) -> tuple[float, int]:
    """The gain of the best cut of a row of bins, and the first bin behind it."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(left_g):
        return 0.0, 0
    all_g, all_h = g.sum(), h.sum()
    gain = left_g**2 / (left_h + damp) + (all_g - left_g) ** 2 / (all_h - left_h + damp) - all_g**2 / (all_h + damp)
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _tree(g: np.ndarray, h: np.ndarray, damp: float) -> np.ndarray:
    """A tree of two levels over one measure's bins: the step for each bin."""
    step = np.zeros(len(g))
    middle = _best_cut(g, h, damp)[1]
    for a, b in ((0, middle), (middle, len(g))):
        if b > a:
            cut_at = a + _best_cut(g[a:b], h[a:b], damp)[1]
            for c, d in ((a, cut_at), (cut_at, b)):
                step[c:d] = -g[c:d].sum() / (h[c:d].sum() + damp)
    return step


def _pair_tree(g: np.ndarray, h: np.ndarray, damp: float) -> tuple[float, np.ndarray]:
    """A tree over a grid that cuts one measure and then, on either side, the other: its gain and steps."""
    step, gain = np.zeros(g.shape), 0.0
    middle = _best_cut(g.sum(1), h.sum(1), damp)[1]
    for side in (slice(0, middle), slice(middle, None)):
        if g[side].size:
            found, at = _best_cut(g[side].sum(0), h[side].sum(0), damp)
            gain += found
            for part in (slice(0, at), slice(at, None)):
                step[side, part] = -g[side, part].sum() / (h[side, part].sum() + damp)
    return gain, step


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 5, rate: float = 0.15,
        damp: float = 5.0) -> AdditiveModel:
    """Boost the tables in turn on log loss: first every measure, then the pairs that leave most to gain."""
    share = (y.sum() + 1) / (len(y) + 2)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for c in x.T]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], {})
    if not len(x):
        return model
    at = model.bins(x)
    total = np.full(len(x), model.base)

    def slopes(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(places, p - y, size), np.bincount(places, p * (1 - p), size)

    for _ in range(rounds):
        for k, table in enumerate(model.single):
            step = rate * _tree(*slopes(at[:, k], len(table)), damp)
            table += step
            total += step[at[:, k]]
    grids = {}
    for a, b in combinations(range(x.shape[1]), 2):
        shape = len(model.single[a]), len(model.single[b])
        places = at[:, a] * shape[1] + at[:, b]
        g, h = (v.reshape(shape) for v in slopes(places, shape[0] * shape[1]))
        grids[a, b] = _pair_tree(g, h, damp)[0], shape, places
    for key in sorted(grids, key=lambda k: -grids[k][0])[:pairs]:
        model.pairs[key] = np.zeros(grids[key][1])
    for _ in range(rounds // 3):
        for key, table in model.pairs.items():
            _, shape, places = grids[key]
            g, h = (v.reshape(shape) for v in slopes(places, table.size))
            step = rate * _pair_tree(g, h, damp)[1]
            table += step
            total += step.ravel()[places]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, held_out, most_rows: int = 200_000, threshold: float = 0.3,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Score every whole text from 0 to 1; higher means label 1 is likelier.

    The model learns from labelled rows where `held_out` (an expression on
    doc_id) is false: from all of them up to `most_rows`, and beyond that from a
    share chosen by a hash of the id. Only the text enters a score. Null and
    empty texts are scored too, as texts without words. Without labels every
    score is 0.5. Repeated rows keep a row each.

    Returns doc_id, held_out, score and predicted (1 from `threshold` on).
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in kernel.blocks(batch.column("text")):
                x = measures(data, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(x)), pa.FixedSizeListArray.from_arrays(
                        pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float32()))], ["doc_id", "x"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    measured = cut(rows.mapInArrow(measure, "doc_id long, x array<float>"))
    known = (measured.join(labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).alias("y")), "doc_id")
             .where(F.col("y").isNotNull() & ~held_out))
    share = min(1.0, most_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).orderBy("doc_id").toPandas()
    x = np.array(sample["x"].tolist(), np.float32).reshape(len(sample), len(MEASURES))
    model = fit(x, sample["y"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
