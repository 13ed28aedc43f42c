"""Corpus jobs: each reads the tables under ``folder`` and returns one row per document or piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (
    bpe, divergence, exact_copies, fill_in_middle, fingerprints, near_copies, packing, personal_data, quality,
    sharding, token_files, toxicity, url_filter)
from ordermart.llm.text import is_held_out
from ordermart.session import prepare, work_dir

SHARDS = 16
SEQUENCE_TOKENS = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and the one that stays."""
    groups = exact_copies.copy_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score and whether it passes."""
    docs = _table(spark, folder, "documents")
    model = quality.fit_quality(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                         quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.CUT_SCORE).cast("int"))


def word_pair_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's word-level token ids and of the text decoded from them."""
    encoded = bpe.encode_documents(_table(spark, folder, "documents"),
                                   bpe.tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of documents that fill training sequences of 1,024 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"),
                                    bpe.tokenizer_file("byte_bpe_50k.json"),
                                    packing.Limits(tokens=SEQUENCE_TOKENS, segments=SEQUENCE_TOKENS,
                                                   loss_tokens=SEQUENCE_TOKENS))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to bit-packed files, then check each document as read back."""
    path = work_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, folder, "documents"), path,
                                  bpe.tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 16 shards of near-equal bytes."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score and whether it counts as toxic."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int"))


# Kinds whose spans make up the base digest.
BASE_KINDS = ("email", "ip", "card", "phone")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's spans of personal data, counted by kind and listed."""
    found = _table(spark, folder, "documents").select(
        "doc_id", personal_data.personal_data(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's component of texts that share 85% of their four-word shingles."""
    return near_copies.near_copy_groups(_table(spark, folder, "documents"), words=4, percent=85)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint beside those of an edited copy and of the next document."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


# Host, path and verdict of the address rules; every other address is allowed.
ADDRESS_RULES = [
    url_filter.Rule("org", "/", url_filter.ALLOW),
    url_filter.Rule("example.org", "/es/", url_filter.BLOCK),
    url_filter.Rule("example.org", "/en/1", url_filter.BLOCK),
    url_filter.Rule("com", "/fr/", url_filter.ALLOW),
    url_filter.Rule("com", "/de/", url_filter.BLOCK),
]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, by its address, and the rule that says so."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, ADDRESS_RULES).select("page_id", "judged.*")


def source_wording(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's wording departs from other sources, and its most typical terms."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document with its middle moved to the end, and of the text restored from that."""
    moved = fill_in_middle.rearrange_middles(_table(spark, folder, "documents"))
    original = fill_in_middle.restored(F.col("output"), F.col("form"))
    return moved.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(original.cast("binary"), 256).alias("restored_sha256"))
