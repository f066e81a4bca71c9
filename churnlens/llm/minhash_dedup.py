"""Near-duplicate documents by b-bit MinHash.

The minima of 128 hash functions stand for a set of word shingles. Groups of
four minima are band keys, and sets that share one are candidates. Of each
minimum, only its low four bits are kept in a packed signature; counting the bits
in which two signatures agree, less the share that agrees by chance, estimates
the similarity. Candidates that the estimate doesn't rule out are confirmed on
their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm import kernel
from churnlens.llm.kernel import shingle_sets
from churnlens.llm.set_links import linked_groups, one_of_each, set_id
from churnlens.llm.staging import cut
from churnlens.session import round_tables

U32, U64 = np.uint32, np.uint64
#: 32 bands of 4: sets with a similarity of 0.8 share no band with a chance of 5 in 10**8.
MINIMA, ROWS, BITS = 128, 4, 4
_draws = np.random.Generator(np.random.PCG64(4)).integers(0, 1 << 32, (2, MINIMA), U32)
_FACTORS, _SHIFTS = _draws[0] | U32(1), _draws[1]
_LOWEST = U64(0x1111111111111111)


def sketch(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Signatures (one row of packed bits each) and band keys of sets that are not empty."""
    shingles = (np.concatenate(sets) >> U64(32)).astype(U32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    minima = np.empty((len(sets), MINIMA), U32)
    for k in range(MINIMA):
        minima[:, k] = np.minimum.reduceat(shingles * _FACTORS[k] + _SHIFTS[k], starts)
    low = (minima & U32((1 << BITS) - 1)).astype(np.uint8)
    keys = np.zeros((len(sets), MINIMA // ROWS), U64)
    for k in range(ROWS):
        keys = kernel.mix(keys + minima[:, k::ROWS] + np.arange(1, MINIMA // ROWS + 1, dtype=U64) * U64(1 << 33))
    return low[:, ::2] << np.uint8(BITS) | low[:, 1::2], keys


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of signatures, row against row, corrected for minima whose low bits agree by chance."""
    differ = np.atleast_2d(np.ascontiguousarray(a).view(U64) ^ np.ascontiguousarray(b).view(U64))
    for step in range(1, BITS):
        differ |= (differ >> U64(1)) & ~(_LOWEST << U64(BITS - 1))
    agree = 1 - np.bitwise_count(differ & _LOWEST).sum(1, dtype=np.int64) / MINIMA
    return (agree - 2.0**-BITS) / (1 - 2.0**-BITS)


def signatures(sketches: list[bytes]) -> np.ndarray:
    """Packed signatures as rows."""
    return np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)


def _least_estimate(percent: int) -> float:
    """An estimate that sets with this similarity stay above, but for six standard deviations."""
    chance = 2.0**-BITS
    agree = chance + (1 - chance) * percent / 100
    return percent / 100 - 6 * np.sqrt(agree * (1 - agree) / MINIMA) / (1 - chance)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, node, n, sketch, keys) of every row; sets without shingles have no sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in kernel.blocks(batch.column("text")):
                sets = list(shingle_sets(data, bounds, words))
                packed, keys = [None] * len(sets), [None] * len(sets)
                full = [k for k, s in enumerate(sets) if len(s)]
                if full:
                    for k, bits, bands in zip(full, *sketch([sets[k] for k in full])):
                        packed[k], keys[k] = bits.tobytes(), bands.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(sets)), pa.array([set_id(s) for s in sets], pa.int64()),
                     pa.array([len(s) for s in sets], pa.int64()), pa.array(packed, pa.binary()),
                     pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "node", "n", "sketch", "keys"])

    return docs.mapInArrow(run, "doc_id long, node long, n long, sketch binary, keys array<long>")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by shingle sets with a Jaccard similarity of at least `percent`; one of each group stays.

    Words are split at spaces and the controls from tab to carriage return,
    with A-Z in lower case. A text with fewer than `words` words has its whole
    sequence as its one shingle; a text without words, or null, has none and
    links with nothing. Rows without an id link with nothing and stay. Rows
    repeated under one id count as one document for what follows from links.

    Equal sets count as one from the start.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to) and kept.
    """
    spark, least = docs.sparkSession, _least_estimate(percent)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def index(sketches: list[bytes]):
        many = signatures(sketches)
        return lambda row: similarity(many[row], many) >= least

    with round_tables(spark) as store:
        sets = store(_sketches(rows, words))
        nodes = store(one_of_each(sets))
        groups = linked_groups(rows, nodes.drop("keys"), nodes.select("node", F.explode("keys").alias("key")), words, percent,
                               lambda x, y: similarity(signatures(x), signatures(y)) >= least, index, store)
        found = sets.join(groups, "node", "left").withColumn(
            "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        return cut(found.select("doc_id", F.col("n").alias("n_shingles"), "component_id",
                                F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
