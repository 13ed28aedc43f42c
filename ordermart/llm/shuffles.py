"""Disk use of operators that run many queries one after the other."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def removed_after_each_query(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query inside when that query ends.

    They otherwise stay until the driver's garbage is collected, so the turns of
    an iterative operator pile up.  Results needed again must be checkpointed.
    """
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)
