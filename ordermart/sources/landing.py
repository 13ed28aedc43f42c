"""Checks on landed files before anything is loaded."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ordermart.sources.csv_files import header_columns
from ordermart.sources.datasets import BY_NAME

MIB = 1024 * 1024


def dataset_bytes(spark: SparkSession, folder: str) -> int:
    """Total size of the files under ``folder``; 0 when it is missing or holds only empty files.

    Uses the binary-file source's listing; file contents are never read.
    """
    try:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(folder).select("length"))
    except AnalysisException:
        return 0
    total = files.agg(F.sum("length")).first()[0]
    return int(total or 0)


def file_size_check(spark: SparkSession, folders: dict[str, str], min_mib: float = 0.1) -> DataFrame:
    """Per dataset: total bytes and 'passed' when at least ``min_mib`` MiB, else 'failed'."""
    need = math.ceil(min_mib * MIB)
    rows = []
    for name, folder in folders.items():
        size = dataset_bytes(spark, folder)
        rows.append((name, size, "passed" if size >= need else "failed"))
    return spark.createDataFrame(rows, "dataset string, bytes bigint, status string")


def schema_drift(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Columns whose presence in the landed headers differs from the declared columns.

    ``change`` is 'extra' for a column of any file that is not declared and
    'missing' for a declared column that any file lacks.  Only headers
    are read; nothing is loaded.
    """
    rows = []
    for name, folder in folders.items():
        declared = BY_NAME[name].column_names
        headers = header_columns(spark, folder)
        found = dict.fromkeys(c for header in headers for c in header)
        rows += [(name, c, "extra") for c in found if c not in declared]
        rows += [(name, c, "missing") for c in declared if any(c not in h for h in headers)]
    return spark.createDataFrame(rows, "dataset string, column_name string, change string")
