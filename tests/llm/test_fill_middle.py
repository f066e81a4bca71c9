"""Fill-in-middle against a plain version that cuts whole texts with a regular expression."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from churnlens.llm import fill_middle


def plain_version(key, text):
    """(n, form, prefix_chars, middle_chars, output) as defined, unit by unit."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    n = len(units)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or key is None or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    x, y = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    a, b, c = "".join(units[:x]), "".join(units[x:y]), "".join(units[y:])
    if h[3] % 100 < 80:
        return n, "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return n, "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


def test_texts_are_cut_and_restored_exactly(spark, texts):
    rng = random.Random(2)
    passage = " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(300))
    rows = [(k, t) for k, t in texts.items()]
    for k in range(100, 300):  # random white space and accents around a shared passage, made up for the test
        noise = "".join(rng.choices(["a", "é", "漢", " ", "\n", "\t", "\x1c", "b c"], k=rng.randint(0, 400)))
        rows.append((k, noise[: len(noise) // 2] + passage * (k % 3) + noise[len(noise) // 2 :]))
    rows += [(400 + k, f"some text {m} with a mark") for k, m in enumerate(["<P>", "<S>", "<M>", "< P>", "<p>"])]
    rows += [(500, " \n "), (501, " " * 5000), (502, "long text " * 40_000), (503, "x" * 300_000), (None, "no id"), (7, "again, id 7")]
    found = fill_middle.rearrange(spark.createDataFrame(rows, "doc_id long, text string").repartition(2))
    found = found.withColumn("back", fill_middle.restored(F.col("text"), F.col("form"))).collect()
    assert sorted((r.doc_id or -1, r.back) for r in found) == sorted((k or -1, t or "") for k, t in rows)
    expected = sorted((k or -1, *plain_version(k, t)) for k, t in rows)
    assert sorted((r.doc_id or -1, r.n, r.form, r.prefix_chars, r.middle_chars, r.text) for r in found) == expected
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_an_empty_table_stays_empty(no_docs):
    assert fill_middle.rearrange(no_docs).count() == 0
