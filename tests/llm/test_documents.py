"""Corpus operators on small made-up documents, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.llm import (bpe, exact_copies, fingerprints, near_copies, packing, personal_data,
                           quality, sharding, token_files, toxicity)

_draw = random.Random(7)
_WORDS = [f"w{i}" for i in range(400)]
_BASE = [_draw.choice(_WORDS) for _ in range(120)]


def _edited(changes: int) -> str:
    words = list(_BASE)
    for i in _draw.sample(range(len(words)), changes):
        words[i] = f"new{_draw.random()}"
    return " ".join(words)


# Made up for the tests: copies, near-copies, empty, missing, very long and non-English texts.
TEXTS = ["One text", "one TEXT", "Éa", "éa", "", None, "   ", "word " * 20000, "x" * 50000,
         *(_edited(c) for c in (0, 1, 1, 2, 3, 4, 6, 9)), "日本語 🙂 text", "a b c", "A b C"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1.0) for i, t in enumerate(TEXTS)] + [(None, "one text", "clash", 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, score double")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def _fold(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_copy_groups(docs, empty):
    groups = {}
    for row in docs.collect():
        groups.setdefault(_fold(row.text), []).append(row.doc_id)
    want = {(i, max((x for x in g if x is not None)), len(g)) for g in groups.values() for i in g}
    found = exact_copies.copy_groups(docs).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    assert exact_copies.copy_groups(empty).count() == 0


def test_one_of_repeated_rows_stays(docs):
    kept = exact_copies.drop_copies(docs.unionAll(docs))
    assert kept.columns == docs.columns
    assert kept.count() == len({_fold(t) for t in TEXTS})


def test_near_copies_match_all_pairs(docs, empty):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = _fold(text).split()
        sets[i] = {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_copies.near_copy_groups(docs, words=3, percent=80).where("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in found} == component
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert near_copies.near_copy_groups(empty).count() == 0


def test_two_bytes_name_a_text_beside_its_shingles(spark):
    rows = spark.range(70_000).coalesce(1).selectExpr("id AS row", "id", "CAST(id AS STRING) AS text")
    found = near_copies._spread(rows, 4, 4).selectExpr(
        "sum(length(hashes)) AS hashes", "sum(length(owners)) AS owners", "sum(size(ids)) FILTER (WHERE ids IS NOT NULL) "
        "AS texts", "max(size(ids)) AS most").first()
    assert tuple(found) == (8 * 70_000, 2 * 70_000, 70_000, 65_536)


def test_bpe_equals_the_tokenizers_library(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in bpe.encode_documents(docs.where("doc_id is not null"), path).collect():
        want = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)
    assert bpe.encode_documents(empty, path).count() == 0


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, before = Tokenizer.from_file(path), 0
    known = docs.where("doc_id is not null")
    token_files.write_token_files(known, f"{tmp_path}/ids", path)
    for row in token_files.read_token_files(spark, f"{tmp_path}/ids").orderBy("doc_id").collect():
        want = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (before, want)
        before += len(want)
    token_files.write_token_files(empty, f"{tmp_path}/none", path)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_long_white_space_encodes_like_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, encode = Tokenizer.from_file(path), token_files.byte_level_encoder(path)
    gap = " " * token_files.LONG_GAP
    for text in (" " * 2_000_000, f"a{gap}b", f"{gap}\n\tb {gap}", f"a{gap}<|endoftext|>{gap}\u3000é"):
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_bits_unpack_anywhere(width):
    values = np.random.default_rng(width).integers(0, 1 << width, 1000, dtype=np.uint64)
    data = token_files.pack_bits(values, width)
    assert len(data) == -(-1000 * width // 8)
    for start, stop in ((0, 1000), (63, 65), (999, 1000), (500, 500)):
        assert (token_files.unpack_bits(data, width, start, stop) == values[start:stop]).all()


def test_packing_keeps_every_limit():
    limits = packing.Limits(tokens=64, segments=4, loss_tokens=40)
    sizes = [_draw.randrange(1, 200) for _ in range(300)]
    pieces = [packing.Piece(i, 0, np.arange(n), n // 2, n) for i, n in enumerate(sizes)]
    seen = {i: [] for i in range(len(sizes))}
    for sequence in packing.SequencePacker(limits).pack(pieces):
        assert sum(len(p.ids) for p in sequence) <= 64 and len(sequence) <= 4
        assert sum(p.loss_tokens() for p in sequence) <= 40
        for p in sequence:
            seen[p.doc].extend(p.ids)
    assert all(sorted(ids) == list(range(n)) for ids, n in zip(seen.values(), sizes))


def test_packed_pieces_make_up_every_document(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found, sequences = {}, {}
    for p in packing.pack_documents(docs.unionAll(docs), path).collect():
        found.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    for doc_id, pieces in found.items():
        text = "one text" if doc_id is None else TEXTS[doc_id] or ""
        want = library.encode(text, add_special_tokens=False).ids + [0]
        assert {p.doc_tokens for p in pieces} == {len(want)}
        # Every document was given twice.
        covered = sorted((at, token) for p in pieces for at, token in
                         enumerate(np.frombuffer(p.ids, "<u4").tolist(), p.start))
        assert covered == sorted([*enumerate(want)] * 2)
    assert set(found) == {None, *range(len(TEXTS))}
    for pieces in sequences.values():
        pieces.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in pieces])
        assert [p.offset for p in pieces] == [0, *ends[:-1]]
        assert ends[-1] == 1024 or ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack_documents(empty, path).count() == 0


def test_shards_are_even_and_keep_copies_together(docs, empty):
    rows = sharding.shard_documents(docs, 3).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == len(TEXTS) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(empty, 3).count() == 0
    assert sharding.longest_first([(5, "a"), (4, "b"), (3, "c"), (3, "d")], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_shards_hold_equal_bytes_and_whole_groups(spark):
    # Made-up texts, each given one to six times.
    texts = [f"{i} " * _draw.randrange(1, 200) for i in range(400) for _ in range(1 + i % 6)]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 5)
    homes, loads = {}, dict.fromkeys(range(5), 0)
    for r in rows.collect():
        assert homes.setdefault(texts[r.doc_id], r.shard) == r.shard
        loads[r.shard] += len(texts[r.doc_id]) + 1
    assert max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values()) / 5


def test_personal_data_needs_its_checksum(spark):
    # Made-up addresses and numbers.
    text = "é a@b.com, 1.2.3.4, 999.1.1.1, 4111 1111 1111 1111, 4111 1111 1111 1112, +1 (555) 123-4567"
    rows = spark.createDataFrame([(text,), ("",), (None,)], "text string")
    rows = rows.withColumn("spans", personal_data.personal_data(F.col("text")))
    found = rows.withColumn("masked", personal_data.masked(F.col("text"), F.col("spans"))).collect()
    assert [text[s.start:s.end] for s in found[0].spans] == [
        "a@b.com", "1.2.3.4", "4111 1111 1111 1111", "+1 (555) 123-4567"]
    assert found[0].masked == "é <email>, <ip>, 999.1.1.1, <card>, 4111 1111 1111 1112, <phone>"
    assert found[1].spans == found[2].spans == []


def _found(spark, text):
    rows = spark.createDataFrame([(text,)], "text string")
    return [text[s.start:s.end] for s in rows.select(personal_data.personal_data(F.col("text"))).first()[0]]


@pytest.mark.parametrize("after", ["", " BIC COBADEFFXXX", " EUR 20", " 20"])
def test_account_number_ends_where_its_country_says(spark, after):
    # A made-up payment line around the number that banks print as an example.
    assert _found(spark, f"IBAN DE89 3704 0044 0532 0130 00{after}") == ["DE89 3704 0044 0532 0130 00"]


def test_ids_in_a_list_share_their_context(spark):
    # Made-up ids.
    ids = ["123-45-6789", "987-65-4321", "234-56-7890", "345-67-8901", "456-78-9012"]
    assert _found(spark, "SSNs: " + ", ".join(ids)) == ids
    assert _found(spark, "SSN\n" + "".join(f"Person {i}: {n}\n" for i, n in enumerate(ids))) == ids
    assert _found(spark, "Parts " + ", ".join(ids)) == []


def test_secrets_need_a_telling_word(spark):
    # Made-up keys.
    key = "Zk39vQ0a7LmXw2Rt8YbN"
    assert _found(spark, f'token = "{key}", API_KEY={key}x') == [key, f"{key}x"]
    assert _found(spark, f"order {key}") == []
    assert _found(spark, "password: aaaaaaaaaaaaaaaaaaaa1, secret: nothingbutverylongwordshere") == []


def test_fingerprints_follow_edits(docs, empty):
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(docs.where("doc_id is not null")).collect()}
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[9].near_next > 0.8 > rows[8].near_next
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_one_edit_leaves_anchors(spark):
    # Made up: a short text, and a long one in a script without spaces.
    short = "the quick brown fox jumps over it"
    dense = "".join(_draw.choice("天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏") for _ in range(300))
    pairs = [(short, short.replace("brown", "green")), (dense, dense[:150] + "新" + dense[150:])]
    rows = fingerprints.with_anchors(spark.createDataFrame(pairs, "a string, b string"), F.col("a"), "x")
    rows = fingerprints.with_anchors(rows, F.col("b"), "y").select(fingerprints.likeness(F.col("x"), F.col("y")))
    likeness = [r[0] for r in rows.collect()]
    assert 0 < likeness[0] < 1 and 0.9 < likeness[1] < 1


def test_anchors_are_closed_syncmers(spark):
    def hashed(words):
        seed = 42
        for word in words:
            seed = xxhash.xxh64_intdigest(word.encode(), seed)
        return seed

    def signed(number):
        return number - 2**64 if number >= 2**63 else number

    texts = [" ".join(_draw.choice(_WORDS) for _ in range(n)) for n in (0, 1, 7, 15, 16, 17, 500)] + [None, " ", "z" * 900]
    rows = fingerprints.with_anchors(spark.createDataFrame(list(enumerate(texts)), "id int, text string"),
                                     F.col("text"), "anchors").collect()
    for row in rows:
        words = [w[i:i + 32] for w in (row.text or "").split() for i in range(0, len(w), 32)]
        runs = [[w] for w in words]
        if len(words) >= 16:
            windows = [words[i:i + 8] for i in range(len(words) - 7)]
            ranks = [[signed(hashed(w[j:j + 2])) for j in range(7)] for w in windows]
            runs = [words[:1], *(w for w, r in zip(windows, ranks) if min(r) in (r[0], r[-1])), words[-1:]]
        assert row.anchors == [hashed(run) % 2**32 for run in runs]
    assert 8 * len(rows[6].anchors) < 0.6 * len(texts[6])


def test_clustered_ids_are_dealt_evenly(spark):
    ids = [*range(800), 2**62]
    docs = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    sizes = []

    def count(dealt):
        sizes.extend(r["count"] for r in dealt.groupBy("__range").count().collect())
        return dealt

    rows = fingerprints.with_next_document(docs, ["doc_id"], prepare=count).collect()
    assert {r.doc_id: r.next_doc_id for r in rows} == dict(zip(ids, ids[1:] + ids[:1]))
    assert max(sizes) < 2 * len(ids) / 8


def test_group_names_carry_no_toxicity(spark):
    # Made up: insults mark toxic texts, and one group is named in most of them.
    rows = [(i, f"the {'muslim' if i % 4 else 'jewish'} neighbour is {'scum' if i % 2 else 'kind'} {i}", i % 2)
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs)
    assert model.score("a scum") > 0.5 > model.score("a kind muslim")
    assert abs(model.score("a kind muslim") - model.score("a kind jewish")) < 0.05
    assert toxicity.fit_toxicity(docs, docs.where("false")).score("scum") < 0.01


def test_preferences_rank_and_cut(spark):
    rows = [(i, "PLAIN!! $$$ " * 5 if i % 3 == 0 else "a plain and quiet text " * 5, int(i % 3 > 0))
            for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs, docs)
    assert model.score(rows[1][1]) >= quality.CUT_SCORE > model.score(rows[0][1])
    assert 0 <= model.score(None) <= 1


def test_quality_cut_follows_all_labels(spark, monkeypatch):
    # Made up: quality falls with the share of marks, and most documents are good.
    rows = [(i, "word " * (i % 100 + 1) + "$$$ " * (100 - i % 100), int(i % 100 >= 20)) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    monkeypatch.setattr(quality, "ROWS_PER_CLASS", 60)
    model = quality.fit_quality(docs, docs)
    passed = sum(model.score(text) >= quality.CUT_SCORE for _, text, _ in rows)
    assert abs(passed - 800) <= 20
