"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

The filter keeps how often words and word pairs occur, as levels that double:
an n-gram of level k is stored once for each level up to k, and a count is read
back by asking for level after level until one is missing. Its size follows the
number of entries, so that answers are as good for a large corpus as for a small
one. A worker holds a limited range of it at a time and goes through the ranges
one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm import kernel
from churnlens.llm.staging import cut

U64 = np.uint64
END = U64(0x5851F42D4C957F2D)  # stands for the end of a text
PROBES = 4
#: Bits for each entry; with four probes, fewer than one in a hundred missing entries seem to be there.
ENTRY_BITS = 12
MAX_LEVEL = 60
#: Tasks that merge counts; each fills pieces of the filter of its own.
PARTS = 64
#: Tokens looked up together when the filter has several ranges, each of which is loaded once for them.
LOOKUP = 1_500_000


def token_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's lower-cased words and its end, and the n + 1 bounds of the rows."""
    low = kernel.SpanHash(kernel.ASCII_LOWER[data])
    starts, ends, firsts = kernel.words(data, bounds)
    rows = len(bounds) - 1
    tokens = np.full(len(starts) + rows, END, U64)
    owner = np.repeat(np.arange(rows), np.diff(firsts))
    tokens[np.arange(len(starts)) + owner] = low.spans(starts, ends)
    return tokens, firsts + np.arange(rows + 1)


def pair_hashes(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each token the hash of it and the one before; a row's first token follows an end."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = END
    return kernel.mix(before * U64(3) + tokens)


def _counted(values: np.ndarray, sizes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order and how often each occurs."""
    if sizes is None:
        values = np.sort(values)
    else:
        order = np.argsort(values)
        values, sizes = values[order], sizes[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]))
    if sizes is None:
        return values[first], np.diff(np.append(first, len(values)))
    return values[first], np.add.reduceat(sizes, first) if len(first) else sizes


class CountFilter:
    """A Bloom filter of (n-gram, level) in pieces; each piece holds the n-grams from its first one to the next piece's.

    `pieces` has a row for each piece: its first n-gram, its range, and its place and size there in bytes.
    """

    def __init__(self, ranges: list[Broadcast], pieces: list[tuple[int, int, int, int]]):
        self.ranges = ranges
        self.firsts, self.range_of, self.base, self.size = (
            np.array(c, t) for c, t in zip(zip(*sorted(pieces)) if pieces else [()] * 4, (U64, np.int64, np.int64, U64)))

    @staticmethod
    def places(grams: np.ndarray, level: int, piece_bits: np.ndarray | np.uint64) -> Iterator[np.ndarray]:
        """For each probe, the bit of each n-gram inside its piece."""
        h = kernel.mix(grams + U64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
        step = (h << U64(32)) | U64(1)
        for _ in range(PROBES):
            yield ((h >> U64(32)) * piece_bits) >> U64(32)
            h = h + step

    @staticmethod
    def filled(grams: np.ndarray, counts: np.ndarray, most_bytes: int) -> Iterator[tuple[int, bytes]]:
        """Pieces of up to about `most_bytes` with all n-grams, given in order."""
        levels = np.log2(counts).astype(np.int64) + 1
        entries = np.cumsum(levels)
        edges = np.searchsorted(entries, np.arange(0, entries[-1] if len(entries) else 0, most_bytes * 8 // ENTRY_BITS), "right")
        for a, b in zip(edges, [*edges[1:], len(grams)]):
            if b > a:
                own, depth = grams[a:b], levels[a:b]
                flags = np.zeros(-(-int(depth.sum()) * ENTRY_BITS // 64) * 64, bool)
                for level in range(1, int(depth.max()) + 1):
                    for at in CountFilter.places(own[depth >= level], level, U64(len(flags))):
                        flags[at] = True
                yield int(own[0]), np.packbits(flags, bitorder="little").tobytes()

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """About how often each n-gram occurs: the middle of its level, 0 if it isn't stored."""
        found = np.zeros(len(grams), np.int64)
        if self.ranges:
            piece = np.maximum(np.searchsorted(self.firsts, grams, "right") - 1, 0)
        for k, sent in enumerate(self.ranges):
            bits = sent.value
            left = np.flatnonzero(self.range_of[piece] == k)
            for level in range(1, MAX_LEVEL + 1):
                base, size = self.base[piece[left]], self.size[piece[left]] * U64(8)
                there = np.ones(len(left), bool)
                for at in self.places(grams[left], level, size):
                    there &= (bits[base + (at >> U64(3)).astype(np.int64)] >> (at & U64(7)).astype(np.uint8) & 1) > 0
                left = left[there]
                if not len(left):
                    break
                found[left] = level
            if len(self.ranges) > 1 and "_path" in vars(sent):
                vars(sent).pop("_value", None)  # a worker keeps what it has loaded; the next use loads it again
        return np.where(found > 0, (3 * 2.0 ** (found - 1) - 1) / 2, 0.0)


def load_filter(pieces: DataFrame, megabytes: int) -> CountFilter:
    """Send the pieces (first, bits) to the workers in ranges of up to `megabytes`; the driver holds one range at a time."""
    context = pieces.sparkSession.sparkContext
    ranges: list[Broadcast] = []
    index, held, size = [], [], 0
    for row in pieces.toLocalIterator():
        if held and size + len(row["bits"]) > megabytes << 20:
            ranges.append(context.broadcast(np.frombuffer(b"".join(held), np.uint8)))
            held, size = [], 0
        index.append((row["first"] % (1 << 64), len(ranges), size, len(row["bits"])))
        held.append(row["bits"])
        size += len(row["bits"])
    if held:
        ranges.append(context.broadcast(np.frombuffer(b"".join(held), np.uint8)))
    return CountFilter(ranges, index)


def learn(docs: DataFrame, megabytes: int = 32, flush: int = 6_000_000) -> DataFrame:
    """Count all words and word pairs of the column `text`: rows (gram, n) for words, (first, bits) for pieces of the filter.

    Tasks count what they read before anything moves. One moved row holds a
    sorted run of hashes, and a part is a range of hashes, so no n-gram, however
    frequent, makes one part larger than another.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {1: [], 2: []}
        size = 0

        def out():
            for kind, arrays in held.items():
                grams, sizes = _counted(np.concatenate(arrays) if arrays else np.zeros(0, U64))
                edges = np.searchsorted(grams >> U64(58), np.arange(PARTS + 1, dtype=U64))
                rows = [(p, kind, grams[a:b].tobytes(), sizes[a:b].astype(np.uint32).tobytes())
                        for p, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
                if rows:
                    columns = zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["part", "kind", "grams", "sizes"])
                arrays.clear()

        for batch in batches:
            for _, data, bounds in kernel.blocks(batch.column("text")):
                tokens, rows = token_hashes(data, bounds)
                held[1].append(tokens)
                held[2].append(pair_hashes(tokens, rows))
                size += len(tokens)
                if size >= flush:
                    yield from out()
                    size = 0
        yield from out()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, dict[int, list]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                held.setdefault(row["part"], {1: [], 2: []})[row["kind"]].append(
                    (np.frombuffer(row["grams"], U64), np.frombuffer(row["sizes"], np.uint32)))
        schema = pa.schema([("gram", pa.int64()), ("n", pa.int64()), ("first", pa.int64()), ("bits", pa.binary())])
        for kinds in held.values():
            stored = []
            for kind, runs in kinds.items():
                if runs:
                    grams, sizes = _counted(np.concatenate([r[0] for r in runs]),
                                            np.concatenate([r[1] for r in runs]).astype(np.int64))
                    runs.clear()
                    for at in range(0, len(grams) if kind == 1 else 0, 100_000):
                        some = grams[at : at + 100_000].view(np.int64)
                        none = pa.nulls(len(some))
                        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sizes[at : at + 100_000]),
                                                          none.cast(pa.int64()), none.cast(pa.binary())], schema=schema)
                    stored.append((grams, sizes))
            grams, sizes = (np.concatenate(x) for x in zip(*stored))
            order = np.argsort(grams, kind="stable")
            for first, bits in CountFilter.filled(grams[order], sizes[order], megabytes << 17):
                yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
                                                  pa.array(np.array([first], U64).view(np.int64)), pa.array([bits])], schema=schema)

    packed = docs.select("text").mapInArrow(count, "part int, kind int, grams binary, sizes binary")
    return packed.repartition(PARTS, "part").mapInArrow(merge, "gram long, n long, first long, bits binary")


def most_frequent(exact: DataFrame, common: int) -> tuple[np.ndarray, np.ndarray]:
    """The `common` most frequent words of (gram, n), in order of their hashes, and how often each occurs.

    They are stored before they are fetched: workers choose among the words of
    all parts, so that the driver receives `common` words and not as many from each part.
    """
    top = cut(exact.orderBy(F.desc("n"), "gram").limit(common)).toArrow()
    words, sizes = (top.column(c).to_numpy() for c in ("gram", "n"))
    order = np.argsort(words)
    return words[order], sizes[order]


def score_texts(docs: DataFrame, held_out, megabytes: int = 32, common: int = 1 << 18, prior: float = 2000.0,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a word-pair model and by word frequency, learning from rows where `held_out` is false.

    Tokens are the words of the text, split at spaces and the controls from tab
    to carriage return, with A-Z in lower case, and one end. A null text counts
    as empty: the end alone.

    `score` is the log10 probability under the model: the pair's count plus
    `prior` times the word's share, over the first word's count plus `prior`;
    counts come from the filter. `base_score` uses exact word counts with one
    added. The `common` most frequent words travel with the filter, and the
    others meet their counts in a join.

    Rows repeated under one id give one row with their mean. `megabytes` is how
    much of the filter a worker holds at a time; it changes no result.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learnt = cut(learn(rows.where("not held_out"), megabytes))
    exact = learnt.where("gram is not null").select("gram", "n")
    total = exact.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("n").alias("v")).first()
    model = load_filter(learnt.where("bits is not null").select("first", "bits"), megabytes)
    words, sizes = most_frequent(exact, common)
    sent = docs.sparkSession.sparkContext.broadcast((words, sizes))
    rarest = float(sizes.min()) if total["v"] > common else 0.5  # no other word occurs more often
    whole = total["n"] + total["v"] + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sizes = sent.value
        words, sizes = np.append(words, np.iinfo(np.int64).max), np.append(sizes, 0)
        held: list[tuple] = []
        size = 0

        def out():
            grams = [g for _, tokens, edges, _, known in held for g in (tokens[~known], pair_hashes(tokens, edges))]
            found = np.split(model.counts(np.concatenate(grams)), np.cumsum([len(g) for g in grams])[:-1])
            for (part, tokens, edges, exact_n, known), others, pairs in zip(held, found[::2], found[1::2]):
                rough = exact_n.astype(float)
                rough[~known] = np.clip(others, 0.5, rarest)
                before = np.empty_like(rough)
                before[1:] = rough[:-1]
                before[edges[:-1]] = rough[edges[1:] - 1]  # a text follows the end of another
                pairs = np.minimum(pairs, np.minimum(before, rough))
                chance = (pairs + prior * (rough + 1) / whole) / (before + prior)
                sums = [np.add.reduceat(x, edges[:-1]) for x in (np.log10(exact_n + 1), np.log10(chance), known.astype(np.int64))]
                rare = np.concatenate([np.zeros(1, np.int64), np.cumsum(~known)])[edges]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(np.diff(edges)), *map(pa.array, sums),
                     pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(tokens[~known].view(np.int64)))],
                    ["doc_id", "held_out", "n_tokens", "base", "score", "n_known", "rare"])
            held.clear()

        for batch in batches:
            for row, data, bounds in kernel.blocks(batch.column("text")):
                tokens, edges = token_hashes(data, bounds)
                at = np.searchsorted(words[:-1], tokens.view(np.int64))
                known = words[at] == tokens.view(np.int64)
                held.append((batch.select(["doc_id", "held_out"]).slice(row, len(bounds) - 1), tokens, edges,
                             np.where(known, sizes[at], 0), known))
                size += len(tokens)
                if len(model.ranges) < 2 or size >= LOOKUP:
                    yield from out()
                    size = 0
        if held:
            yield from out()

    scored = cut(rows.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, base double, score double, "
                                        "n_known long, rare array<long>"))
    others = (scored.select("doc_id", F.explode("rare").alias("gram")).join(exact, "gram")
              .select("doc_id", F.lit(None).cast("boolean").alias("held_out"), F.lit(0).alias("n_tokens"),
                      F.log10(F.col("n") + 1).alias("base"), F.lit(0.0).alias("score"), F.lit(1).alias("n_known"),
                      F.lit(0).alias("copies")))
    summed = (scored.drop("rare").withColumn("copies", F.lit(1)).unionByName(others).groupBy("doc_id").agg(
        F.max("held_out").alias("held_out"), *[(F.sum(c) / F.sum("copies")).alias(c)
                                               for c in ("n_tokens", "n_known", "base", "score")]))
    return summed.select("doc_id", "held_out", F.col("n_tokens").cast("long"), F.col("n_known").cast("long"),
                         F.lit(total["n"]).cast("long").alias("train_tokens"),
                         (F.col("base") - F.col("n_tokens") * float(np.log10(whole))).alias("base_score"), "score")
