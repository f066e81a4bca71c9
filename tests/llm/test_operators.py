"""Every operator against a brute-force version over small rows, and over an empty table."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm import (
    chunk_dedup, exact_dedup, jaccard_join, lm_scoring, packing, piece_codec, quality, sharding, suffix_dedup, vector_search,
)


def lowered(text):
    return bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_dedup_keeps_the_largest_id(docs, texts):
    groups = {}
    for k, t in texts.items():
        groups.setdefault(lowered(t), []).append(k)
    for k, row in by_id(exact_dedup.group_copies(docs)).items():
        own = groups[lowered(texts[k])]
        assert (row.keep_id, row.group_size, row.kept) == (max(own), len(own), k == max(own))
        assert row.text_sha256 == hashlib.sha256(lowered(texts[k])).hexdigest()


def test_suffix_dedup_removes_exactly_the_repeated_bytes(docs, texts):
    found, seen = by_id(suffix_dedup.remove_repeats(docs, megabytes=1)), {}
    for k, t in texts.items():
        body = (t or "").encode()
        covered = bytearray(len(body))
        for at in range(len(body) - 49):
            if seen.setdefault(body[at : at + 50], k) < k:
                covered[at : at + 50] = b"\1" * 50
        assert found[k].kept == bytes(b for b, c in zip(body, covered) if not c)
        assert found[k].n_spans == len(re.findall(b"\1+", covered))


def test_pieces_match_the_library_and_decode_back(docs, texts):
    model = piece_codec.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for k, row in by_id(piece_codec.decode_ids(piece_codec.encode_texts(docs, model), model)).items():
        ids = library.encode(texts[k] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == library.decode(ids)


def test_packing_keeps_every_id_and_overlaps_nothing(spark, docs, texts):
    # Made up for the test: a text that holds the end mark of the vocabulary, whole and broken off.
    marked = {100: "one<|endoftext|> two  <|endoftext|><|endoftext|>\n three <|endoftext"}
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(list(marked.items()), "doc_id long, text string"))
    texts = texts | marked
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(packing.token_pieces(docs, packing.read_ranks(), 64, with_ids=True), 64).collect()
    for k, t in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        ids = [i for r in pieces for i in np.frombuffer(r.ids, "<u4").tolist()]
        assert ids == tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 64 for r in pieces[1:])
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 64 + 1


def test_shards_are_even_and_keep_copies_together(docs, texts):
    rows = by_id(sharding.shard_documents(docs, 3))
    assert {k: r.size for k, r in rows.items()} == {k: len((t or "").encode()) + 8 for k, t in texts.items()}
    assert rows[0].shard == rows[16].shard and rows[12].shard == rows[13].shard
    loads = Counter()
    for r in rows.values():
        loads[r.shard] += r.size
    assert max(loads.values()) - min(loads.values()) < 200
    for shard in loads:
        assert sorted(r.slot for r in rows.values() if r.shard == shard) == list(range(sum(r.shard == shard for r in rows.values())))


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (2, 50)])
def test_similarity_join_finds_every_link(docs, texts, words, percent):
    sets = {}
    for k, t in texts.items():
        w = re.findall(rb"[^\x20\x09-\x0D]+", lowered(t))
        sets[k] = {tuple(w)} if 0 < len(w) < words else {tuple(w[i : i + words]) for i in range(len(w) - words + 1)}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    rows = by_id(jaccard_join.similar_groups(docs, words, percent))
    assert {k: (r.n_shingles, r.component_id) for k, r in rows.items()} == {k: (len(sets[k]), group[k]) for k in sets}


def test_similarity_join_judges_long_texts_at_the_threshold(spark):
    rng = random.Random(1)
    base = [f"w{rng.randint(0, 10**9)}" for _ in range(6000)]

    def changed(n):
        return [f"c{k}" if k % (6000 // n) == 0 else w for k, w in enumerate(base)]

    passage = [f"p{k}" for k in range(5400)] + base[:600]
    texts = [base, changed(125), changed(150), passage]  # 125 changes leave 0.81 of all shingles in common, 150 leave 0.78
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {k: r.component_id for k, r in by_id(jaccard_join.similar_groups(docs)).items()}
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    linked = [len(sets[0] & s) >= 0.8 * len(sets[0] | s) for s in sets]
    assert linked == [True, True, False, False] and found == {0: 0, 1: 0, 2: 2, 3: 3}


def test_chunks_catch_a_long_shared_passage_and_leave_the_rest(docs, texts):
    rows = by_id(chunk_dedup.dedup_passages(docs))
    assert rows[19].n_removed > 300 and rows[19].text.startswith("other start")
    assert rows[18].text == texts[18]
    assert all(rows[k].text == texts[k] for k in range(12))
    assert all(r.n_bytes == len((texts[k] or "").encode()) for k, r in rows.items())


def test_word_scores_are_exact_and_pairs_help(docs, texts):
    rows = by_id(lm_scoring.score_texts(docs, F.col("doc_id") % 7 == 2, megabytes=1, common=5))
    tokens = {k: [*re.findall(rb"[^\x20\x09-\x0D]+", lowered(t)), None] for k, t in texts.items()}
    counts = Counter(w for k, ws in tokens.items() if k % 7 != 2 for w in ws)
    whole = sum(counts.values()) + len(counts) + 1
    for k, ws in tokens.items():
        assert rows[k].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / whole) for w in ws))
        assert (rows[k].n_tokens, rows[k].n_known) == (len(ws), sum(w in counts for w in ws))
        assert rows[k].score < 0


def test_most_frequent_words_are_chosen_among_all_parts_before_they_are_fetched(spark):
    counts = {k - 50: k % 10 for k in range(100)}
    exact = spark.createDataFrame(list(counts.items()), "gram long, n long").repartition(7)
    words, sizes = lm_scoring.most_frequent(exact, 25)
    expected = sorted(sorted(counts, key=lambda g: (-counts[g], g))[:25])
    assert words.tolist() == expected and sizes.tolist() == [counts[g] for g in expected]


def test_a_pair_seen_once_counts(spark):
    rows = [(0, "red fox"), (1, "fox red"), (2, "red fox")]
    found = by_id(lm_scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") > 0,
                                         megabytes=1, prior=1.0))
    # red, fox and the end occur once each: all three pairs of the same text are known, and none of the turned one
    assert found[2].score == pytest.approx(3 * math.log10((1 + 2 / 7) / 2))
    assert found[1].score == pytest.approx(3 * math.log10((0 + 2 / 7) / 2))


def test_pair_scores_stay_right_when_the_filter_outgrows_a_worker(spark):
    rng = np.random.default_rng(4)
    drawn = rng.integers(0, 4096, (2001, 500))  # numbers stand for words; all but the last text come twice
    rows = [(k, " ".join(map(str, t))) for k, t in enumerate([*drawn.tolist(), *drawn[:-1].tolist()])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = by_id(lm_scoring.score_texts(docs, F.col("doc_id") == 2000, megabytes=1))[2000].score
    END = 4096
    train = np.hstack([np.full((2000, 1), END), drawn[:-1], np.full((2000, 1), END)])
    words = 2 * np.bincount(train[:, 1:].ravel())
    pairs = Counter((train[:, :-1] * 5000 + train[:, 1:]).ravel().tolist())
    text, whole = [END, *drawn[-1].tolist(), END], words.sum() + 4097 + 1
    expected = sum(math.log10((2 * pairs[a * 5000 + b] + 2000 * (words[b] + 1) / whole) / (words[a] + 2000))
                   for a, b in zip(text, text[1:]))
    assert found == pytest.approx(expected, rel=0.005)


def test_quality_learns_repetition(spark):
    good = [(k, " ".join(f"w{k * j % 97}" for j in range(1, 60)), 1) for k in range(1, 150)]
    junk = [(k, f"w{k} " * 60, 0) for k in range(150, 300)]
    rows = spark.createDataFrame(good + junk + [(300, None, 0), (301, "", None)], "doc_id long, text string, quality int")
    found = by_id(quality.score_quality(rows.drop("quality"), rows.drop("text"), F.col("doc_id") % 5 == 0))
    held = [k for k in range(1, 300) if k % 5 == 0]
    assert len(found) == 301 and all(found[k].held_out for k in held)
    assert np.mean([found[k].predicted == (k < 150) for k in held]) > 0.95


def test_vector_search_equals_a_full_scan(spark):
    rng = np.random.default_rng(3)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=(300, 8)))]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (302, None), (303, [float("nan")] * 8), (304, [None] * 8)]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    x = np.floor(1024 * np.array([r[1] for r in rows[:302]], np.float32).astype(float))
    expected = []
    for q in range(0, 302, 50):
        order = sorted((-int(x[q] @ x[k]), k) for k in range(302) if k != q)[:10]
        expected += [(q, rank, k, -score) for rank, (score, k) in enumerate(order, 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_an_empty_table_gives_an_empty_result(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    model, never = piece_codec.read_model(), F.lit(False)
    for result in (exact_dedup.group_copies(no_docs), suffix_dedup.remove_repeats(no_docs, megabytes=1),
                   piece_codec.round_trip(no_docs, model), packing.pack_documents(no_docs, packing.read_ranks()),
                   sharding.shard_documents(no_docs), jaccard_join.similar_groups(no_docs), chunk_dedup.dedup_passages(no_docs),
                   lm_scoring.score_texts(no_docs, never, megabytes=1), quality.score_quality(no_docs, labels, never),
                   vector_search.nearest(vectors, never)):
        assert result.count() == 0
