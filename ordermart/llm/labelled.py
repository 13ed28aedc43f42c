"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import is_held_out


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, float]:
    """(text, label) of at most ``rows_per_class`` documents of each class, and class 1's share.

    The rows with the smallest hashed ids are taken, so a rerun finds the same
    ones.  Held-out documents are never taken.  The share is that among all
    labels that may be learnt from; with none of them it is one half.
    """
    known = (labels.where(F.col(label).isin(0, 1) & ~is_held_out(F.col(id_col)))
             .select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"),
                     F.xxhash64(id_col).alias("draw")))
    share = known.agg(F.avg("label")).first()[0]
    chosen = [known.where(F.col("label") == c).orderBy("draw", "id").limit(rows_per_class)
              for c in (0, 1)]
    # At most twice rows_per_class ids, so they go to every task.
    picked = F.broadcast(chosen[0].unionAll(chosen[1]).select("id", "label"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.join(picked, "id").select("text", "label"), 0.5 if share is None else share
