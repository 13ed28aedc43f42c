"""Deal documents into shards of near-equal size, keeping equal texts together.

Groups of equal texts are scheduled longest first: each goes to the shard
with the least so far, taken from a heap.  Only groups larger than a small
share of the corpus are scheduled one by one; the many small ones are first
bound into a fixed number of bundles by the hash of their text.  So the heap
sees at most ``2 * BUNDLES`` items, whatever the corpus size.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.session import shuffle_partitions, work_dir

# Small groups are bound into this many bundles; a group above 1/BUNDLES of all bytes stands alone.
BUNDLES = 4096


def longest_first(sizes: list[tuple[int, str]], shards: int) -> dict[str, int]:
    """Shard of each (size, name) item: the largest goes first, to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, name in sorted(sizes, key=lambda item: (-item[0], item[1])):
        load, shard = loads[0]
        placed[name] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return placed


def _lookup(spark: SparkSession, placed: dict[str, int], key: str, value: str) -> DataFrame:
    return F.broadcast(spark.createDataFrame(list(placed.items()), f"{key} string, {value} int"))


def _bundle(digest: Column) -> Column:
    return F.concat(F.lit("bundle-"), F.pmod(F.xxhash64(digest), F.lit(BUNDLES)))


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 length plus one.  Shards hold near-equal
    sizes unless one group of equal texts is itself larger than a fair share.
    A missing text counts as empty.  ``slot`` numbers the rows of a shard
    from 0 without gaps.  Repeated rows are separate documents of one group;
    an empty table gives an empty result; other columns are ignored.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark = docs.sparkSession
    path = work_dir(spark, "shard_sizes")
    content = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    (docs.select(F.col(id_col).alias("id"), (F.octet_length(content) + 1).cast("long").alias("size"),
                 F.crc32(content).alias("text_crc32"), F.sha2(content, 256).alias("digest"))
     .write.parquet(path))
    rows = spark.read.parquet(path)

    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    alone = F.col("size") * BUNDLES > F.lit(total)
    # At most BUNDLES groups can each exceed 1/BUNDLES of the total.
    large = {r["digest"]: r["size"] for r in groups.where(alone).collect()}
    bundles = (groups.where(~alone).groupBy(_bundle(F.col("digest")).alias("unit"))
               .agg(F.sum("size").alias("size")).collect())
    placed = longest_first([(size, name) for name, size in large.items()]
                           + [(r["size"], r["unit"]) for r in bundles], shards)

    by_text = _lookup(spark, {k: placed[k] for k in large}, "digest", "own_shard")
    by_bundle = _lookup(spark, {r["unit"]: placed[r["unit"]] for r in bundles}, "unit", "bundle_shard")
    dealt = (rows.join(by_text, "digest", "left").withColumn("unit", _bundle(F.col("digest")))
             .join(by_bundle, "unit", "left")
             .select("id", "size", "text_crc32",
                     F.coalesce("own_shard", "bundle_shard").alias("shard")))
    return number_slots(dealt).withColumnRenamed("id", id_col)


def number_slots(dealt: DataFrame) -> DataFrame:
    """Add ``slot``: the row's position in its shard, from 0 without gaps.

    A shard may hold far more rows than one task should sort, so its rows are
    numbered in hashed parts and each part starts where the one before ended.
    """
    spark = dealt.sparkSession
    parts = shuffle_partitions(spark)
    path = work_dir(spark, "shard_rows")
    (dealt.withColumn("part", F.pmod(F.xxhash64("id", F.monotonically_increasing_id()),
                                     F.lit(parts)).cast("int"))
     .write.parquet(path))
    dealt = spark.read.parquet(path)
    starts, before = [], {}
    # shards x parts counts, a bound that the settings fix.
    for r in dealt.groupBy("shard", "part").count().orderBy("shard", "part").collect():
        starts.append((r["shard"], r["part"], before.get(r["shard"], 0)))
        before[r["shard"]] = before.get(r["shard"], 0) + r["count"]
    first = spark.createDataFrame(starts, "shard int, part int, first long")
    within = F.row_number().over(
        Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size"))
    return (dealt.withColumn("within", within).join(F.broadcast(first), ["shard", "part"])
            .select("id", "size", "text_crc32", "shard",
                    (F.col("first") + F.col("within") - 1).alias("slot")))

