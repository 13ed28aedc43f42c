"""Rearranged middles on made-up texts, against a plain version and an exact round trip."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm.fill_in_middle import OffsetIndex, rearrange_middles, restored

# Made up for the tests.
TEXTS = ["", None, "one", "one\n", "\n", "\n\n\n", "a\nb\nc", "é\n日本語\n🙂\r\nend", "x <P> y\nz", "<S>\n", "a<M>",
         "<\nP>\nS>", "line <\n" * 50, "w" * 300000, "ab\n" * 100000, *(f"{i}\n" * i for i in range(60))]


def _expected(key, text, rearranged=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= rearranged:
        return len(lines), "plain", None, None, text
    parts = len(prefix), len(middle)
    if draws[3] % 100 < suffix_first:
        return len(lines), "spm", *parts, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", *parts, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("shares", [(100, 50), (40, 10), (0, 50)])
def test_middles_move_and_come_back(spark, shares):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] * 2 + [(None, "a\nb", "clash")],
                                 "doc_id long, text string, form string").repartition(3)
    rows = rearrange_middles(docs, *shares).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == 2 * len(TEXTS) + 1
    for r in rows:
        text = "a\nb" if r.doc_id is None else TEXTS[r.doc_id]
        key = "" if r.doc_id is None else r.doc_id
        assert (r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.output) == _expected(key, text, *shares)
        assert r.back == (text or "")
    assert rearrange_middles(docs.where("false")).count() == 0


@pytest.mark.parametrize("error", [0, 5, 8191])
def test_index_gives_exact_offsets(error):
    draw = np.random.default_rng(1)
    for steps in (draw.integers(0, 3000, 5000), np.full(5000, 40), np.array([10**12, 0, 1]), np.empty(0, int)):
        offsets = np.append(0, np.cumsum(steps))
        index = OffsetIndex.fit(offsets, error)
        assert (index[np.arange(len(offsets))] == offsets).all()
        assert np.abs(index.corrections).max() <= error
    assert len(OffsetIndex.fit(np.arange(5000) * 40, error).first) == 1
