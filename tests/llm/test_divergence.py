"""Wording of sources on made-up documents, against a plain count of every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from ordermart.llm import divergence

_draw = random.Random(5)
_TERMS = [*"abcdefghijkl", "É", "é", "日本", "Word", "WORD"]
# Made up: missing values, a language without common terms, texts without terms, and a long text.
ROWS = [(_draw.choice(["en", "de", None]), _draw.choice(["s1", "s2", "s3", "", None]),
         _draw.choice([" ", "-", "\0", "1"]).join(_draw.choices(_TERMS, k=_draw.randrange(30))))
        for _ in range(200)]
ROWS += [("xx", "s1", "only here"), ("xx", "s2", None), ("en", "s4", ""), ("en", "s5", "12 34"),
         ("de", "s1", "a b " * 50000)]


def _expected(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = ["".join(c.lower() if c.isascii() else c for c in t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = [s for at, s in counts if at == lang]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        own = {s: shares(counts[lang, s]) for s in sources}
        overall = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(gap(own[s][t], own[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-gap(own[s][t], overall[t]), t) for t in kept
                     if counts[lang, s][t] and own[s][t] > overall[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, s, part, item, -v, i) for i, (v, item) in enumerate(found, 1))


def test_divergence_equals_a_plain_count(spark):
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "lang string, source string, text string, value int")
    for least, top in ((10, 10), (1, 3)):
        found = divergence.source_divergence(docs, least_documents=least, top_terms=top)
        assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(map(tuple, found.collect())) == sorted(_expected(ROWS, least, top))
    assert divergence.source_divergence(docs.where("false")).count() == 0


def test_results_do_not_depend_on_batches(monkeypatch):
    batch = pa.RecordBatch.from_pylist([{"lang": r[0] or "", "source": r[1] or "", "text": r[2] or ""}
                                        for r in ROWS])

    def counted(size):
        parts = divergence._partial_counts(batch.slice(i, size) for i in range(0, len(batch), size))
        total = Counter()
        for part in parts:
            for row in part.to_pylist():
                total[row["lang"], row["source"], row["term"]] += row["occurrences"]
        return total

    whole = counted(len(batch))
    monkeypatch.setattr(divergence, "_HELD_COUNTS", 20)
    assert counted(7) == whole


def test_shares_are_exact_for_large_counts():
    part, whole = np.array([0, 1, 10**15 - 1, 10**15]), np.array([3, 3, 10**15, 10**15])
    assert divergence.scaled_share(part, whole).tolist() == [10**9 * p // w for p, w in zip(part.tolist(), whole.tolist())]
