"""Exact duplicate removal by grouping digests in rounds.

Every row becomes a SHA-256 digest of its normalised text in one of R
runs.  Runs are then grouped in rounds, ``FAN_IN`` neighbours at a time, until one
level holds each digest once.  At every level a digest keeps only its best
row and its count, so a text that fills a third of the corpus is one row per
run after the first round and never meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.text import folded_sha256
from ordermart.session import shuffle_partitions, work_dir

# Runs that merge into one in each round.
FAN_IN = 16


def _run_count(spark: SparkSession) -> int:
    runs = FAN_IN
    while runs < shuffle_partitions(spark):
        runs *= FAN_IN
    return runs


def digest_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write (id, row, digest, run) as runs to the shared folder and read them back."""
    spark = docs.sparkSession
    runs = _run_count(spark)
    path = work_dir(spark, "digest_runs")
    (docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                 folded_sha256(F.col(text_col)).alias("digest"))
     .withColumn("run", F.pmod(F.xxhash64("row"), F.lit(runs)).cast("int"))
     .repartition(shuffle_partitions(spark), "run")
     .write.parquet(path))
    return spark.read.parquet(path)


def merge_runs(level: DataFrame, runs: int, pick: Callable = F.max) -> DataFrame:
    """Merge runs round by round until one is left: one (digest, best, size) row per text."""
    while runs > 1:
        runs //= FAN_IN
        level = (level.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
                 .groupBy("digest", "run")
                 .agg(pick("best").alias("best"), F.sum("size").alias("size")))
    return level.drop("run")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "largest") -> DataFrame:
    """One row per input row: its group of equal texts and whether it stays.

    Texts are equal when identical after lower-casing A-Z; a missing text
    counts as empty.  Returns ``id_col``, ``keep_id``, ``group_size``, ``kept``
    and ``digest``.  The row with the largest (or smallest) id stays; rows
    without an id lose to all others, and of rows that repeat the same id
    exactly one stays.  An empty table gives an empty result; other columns
    of ``docs`` are ignored.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    rows = digest_runs(docs, id_col, text_col)
    pick = F.max if keep == "largest" else F.min
    # Rows without an id come last either way.
    present = F.col("id").isNotNull() if keep == "largest" else F.col("id").isNull()
    rows = rows.withColumn("best", F.struct(present.alias("rank"), "id", "row"))
    leaves = rows.groupBy("digest", "run").agg(pick("best").alias("best"),
                                               F.count(F.lit(1)).alias("size"))
    merged = merge_runs(leaves, _run_count(docs.sparkSession), pick)
    # The answer goes back down the tree: once to each run that holds the digest, then to its rows.
    answers = (leaves.select("digest", "run").join(merged, "digest")
               .withColumnsRenamed({"best": "winner", "size": "group_size"}))
    return (rows.join(answers, ["digest", "run"])
            .select(F.col("id").alias(id_col), F.col("winner.id").alias("keep_id"), "group_size",
                    (F.col("best.row") == F.col("winner.row")).alias("kept"), "digest"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "largest") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Rows that repeat both id and text count as copies of one another.
    """
    digest, wanted_digest, wanted_id = "__digest", "__wanted_digest", "__wanted_id"
    groups = copy_groups(docs, id_col, text_col, keep)
    kept = groups.where("kept").select(F.col("digest").alias(wanted_digest),
                                       F.col(id_col).alias(wanted_id))
    # The id is part of the join key, so the many copies of one text spread over all tasks.
    found = (docs.withColumn(digest, folded_sha256(F.col(text_col)))
             .join(kept, (F.col(digest) == F.col(wanted_digest))
                   & F.col(id_col).eqNullSafe(F.col(wanted_id))))
    repeats = groups.where(~F.col("kept") & F.col(id_col).eqNullSafe(F.col("keep_id")))
    if not repeats.isEmpty():
        found = found.dropDuplicates([digest])
    return found.select(*docs.columns)
