"""Near-duplicate groups against a comparison of all pairs, and the estimate against true similarities."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from churnlens.llm import jaccard_join, minhash_dedup, set_links


def groups_of_all_pairs(texts, words, percent):
    sets = {}
    for k, t in texts.items():
        low = re.sub(b"[A-Z]", lambda m: m[0].lower(), (t or "").encode())
        w = re.findall(rb"[^\x20\x09-\x0D]+", low)
        sets[k] = {tuple(w)} if 0 < len(w) < words else {tuple(w[i : i + words]) for i in range(len(w) - words + 1)}
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


@pytest.mark.parametrize("words, percent, slice_size", [(4, 80, 3), (5, 80, 1000), (2, 90, 1000)])
def test_groups_equal_a_comparison_of_all_pairs(spark, texts, words, percent, slice_size, monkeypatch):
    monkeypatch.setattr(set_links, "SLICE", slice_size)
    monkeypatch.setattr(set_links, "BLOCK_SHINGLES", 2000 * slice_size)
    rng, texts = random.Random(words), dict(texts)
    base = [f"w{rng.randint(0, 10**6)}" for _ in range(200)]
    for k in range(100, 160):  # made-up copies with a few words changed, some just similar enough and some not
        words_now = list(base)
        for _ in range(rng.randint(0, 14)):
            words_now[rng.randrange(200)] = f"c{rng.randint(0, 10**6)}"
        texts[k] = " ".join(words_now)
    rows = [(k, t, "other") for k, t in texts.items()]
    found = minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(3),
                                          words, percent).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == groups_of_all_pairs(texts, words, percent)


def test_estimates_are_corrected_for_chance():
    rng = np.random.default_rng(1)
    for share in (0.0, 0.5, 0.8, 1.0):
        both = rng.integers(0, 1 << 62, 2000).astype(np.uint64)
        estimates = []
        for _ in range(40):
            common = int(2 * 1000 * share / (1 + share))
            a, b = (np.unique(np.concatenate([both[:common], rng.integers(0, 1 << 62, 1000 - common).astype(np.uint64)])) for _ in "ab")
            bits, _ = minhash_dedup.sketch([a * np.uint64(4), b * np.uint64(4)])
            estimates += minhash_dedup.similarity(bits[:1], bits[1:]).tolist()
            rng.shuffle(both)
        assert np.mean(estimates) == pytest.approx(share, abs=0.03)


def test_rows_without_or_with_equal_ids(spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(None, text), (None, text), (5, text), (5, "something else entirely here"), (9, text + " end"), (9, text + " end")]
    found = minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 0, True), (5, 5, True), (5, 5, True), (9, 5, False), (9, 5, False)]


def test_an_empty_table_stays_empty(no_docs):
    assert minhash_dedup.near_duplicates(no_docs).count() == 0


def test_the_tree_of_counts_finds_every_set_with_enough_overlap():
    rng = np.random.default_rng(6)
    base = rng.poisson(3, (40, 128))
    points = np.maximum(np.repeat(base, 30, 0) + rng.integers(-1, 2, (1200, 128)) * (rng.random((1200, 128)) < 0.2), 0).astype(np.uint32)
    tree = jaccard_join.CountTree(points.view(np.uint8), 90)
    sizes = points.sum(1)
    for row in range(0, 1200, 97):
        bound = np.minimum(points[row], points).sum(1) * 190 >= (sizes + sizes[row]) * 90
        assert bound.sum() > 1 and (tree.partners(row) == bound).all()


def test_sets_that_share_many_groups_of_shingles_meet_under_one_key(spark):
    words = [f"w{k}" for k in range(3000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:-1])), (3, "something else"), (4, " ".join(words[::-1]))]
    met = jaccard_join._meetings(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert len(met) == 2 and len({r.key for r in met}) == 1 and len({r.node for r in met}) == 2


def test_points_tell_large_unrelated_sets_apart_and_keep_similar_ones():
    rng = np.random.default_rng(8)
    many = rng.integers(0, 1 << 62, 40_000).astype(np.uint64)
    sets = [many[:9000], many[500:9500], many[20_000:29_000], many[30_000:38_100], many[:8100]]  # 8192 is a border between widths
    sketches = [jaccard_join.point(s).tobytes() for s in sets]
    assert len({len(s) for s in sketches}) == 2
    found = [jaccard_join.partner_index(sketches, 80)(row).tolist() for row in range(5)]
    similar = {(0, 1), (0, 4), (1, 4)}
    expected = [[a == b or (a, b) in similar or (b, a) in similar for b in range(5)] for a in range(5)]
    assert found == expected
    assert [jaccard_join.pairs_may_overlap([s] * 5, sketches, 80).tolist() for s in sketches] == expected
