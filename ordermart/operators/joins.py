"""Joins that stay balanced when a few keys hold a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a
third of a table would make one task do a third of the work.  Here hot
keys are found with one ``freqItems`` pass (bounded counters per
partition) and counted exactly with one grouping whose output has at most
one row per candidate.  Each hot key then gets salt buckets in proportion
to its share: its rows on the large side are spread over the buckets by a
hash of the row, and its (few) rows on the other side are replicated once
per bucket.  The join runs on (key, salt) in a single pass over both
inputs; rows of ordinary keys keep salt 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds for the hot-key share derived from the session's shuffle partitions.
MIN_HOT_SHARE, MAX_HOT_SHARE = 0.0001, 0.05
# Largest number of salt buckets given to one key.
MAX_SALT_BUCKETS = 1024
# Hashes of up to so many keys, 16 bytes each, may be sent to every task.
SENT_KEYS = 1 << 22


def task_share(spark) -> float:
    """Share of rows above which one key outweighs a typical shuffle task."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(MAX_HOT_SHARE, max(MIN_HOT_SHARE, 1.0 / (2 * parts)))


def hot_key_salts(df: DataFrame, key: str, min_share: float) -> dict:
    """Map each key holding at least ``min_share`` of the rows to its number of salt buckets.

    A key with share s gets about s / min_share buckets (at least 2), so
    each bucket carries roughly one task's worth of rows.  At most about
    ``1 / min_share`` keys can qualify; NULL is never hot.
    """
    found = df.select(key).stat.freqItems([key], min_share).first()[0] or []
    candidates = [v for v in found if v is not None]
    if not candidates:
        return {}
    slot = F.when(F.col(key).isin(candidates), F.col(key))
    counts = df.groupBy(slot.alias("_k")).agg(F.count(F.lit(1)).alias("n")).collect()
    total = sum(r["n"] for r in counts)
    salts = {}
    for r in counts:
        if r["_k"] is not None and total and r["n"] >= total * min_share:
            salts[r["_k"]] = min(MAX_SALT_BUCKETS, max(2, math.ceil(r["n"] / (total * min_share))))
    return salts


def hot_keys(df: DataFrame, key: str, min_share: float) -> list:
    """Keys holding at least ``min_share`` of the rows, most frequent first."""
    salts = hot_key_salts(df, key, min_share)
    return sorted(salts, key=lambda k: -salts[k])


def _salt_of(key: str, salts: dict) -> Column:
    """Salt bucket count of each row's key (1 for ordinary keys)."""
    if not salts:
        return F.lit(1)
    mapping = F.create_map(*[x for k, n in salts.items() for x in (F.lit(k), F.lit(n))])
    return F.coalesce(F.element_at(mapping, F.col(key)), F.lit(1))


def salted_sides(left: DataFrame, right: DataFrame, key: str, salts: dict) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``_salt``: hot keys' rows spread on the left, repeated per bucket on the right."""
    buckets = _salt_of(key, salts)
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = left.withColumn("_salt", F.pmod(row_hash, buckets.cast("bigint")).cast("int"))
    salted_right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), (buckets - 1).cast("int"))))
    return salted_left, salted_right


def by_key_hash(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose key has the hash of one in ``keys``, or with 'left_anti' those whose key has none.

    ``keys`` holds just the key's columns, and at most ``SENT_KEYS`` rows.  No row
    moves, as the hashes go to every task.  Different keys may share a hash.
    """
    key_hash = F.xxhash64(*keys.columns)
    return rows.join(F.broadcast(keys.select(key_hash.alias("_hash")).distinct()), key_hash == F.col("_hash"), how)


def skew_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "left",
                   salts: dict | None = None) -> DataFrame:
    """``left.join(right, key, how)`` with hot keys of ``left`` salted.

    ``how`` is 'left', 'inner' or 'left_anti'.  The result has the same rows
    and columns as the plain join.
    """
    if how == "left_anti":
        right = right.select(key).filter(F.col(key).isNotNull()).distinct()
    if not salts:
        return left.join(right, key, how)
    salted_left, salted_right = salted_sides(left, right, key, salts)
    return salted_left.join(salted_right, [key, "_salt"], how).drop("_salt")
