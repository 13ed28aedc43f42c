"""Ingest landed datasets: read, validate, republish as CSV and record lineage.

Each dataset is handled on its own: a missing file is reported as
skipped, and one dataset's failure does not stop the others.  Rows never
pass through the driver; only counts do.
"""

from __future__ import annotations

import datetime as _dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermart.sources.csv_files import path_exists, publish_csv, read_text_csv
from ordermart.sources.datasets import DATASETS, DatasetSpec

log = logging.getLogger(__name__)

DEFAULT_JOB_NAME = "daily_order_analytics"
NULL_WARN_SHARE = 0.10

SUMMARY_SCHEMA = "dataset string, rows bigint, columns int, status string, error string"
MANIFEST_SCHEMA = ("dataset string, source_file string, published_at timestamp_ntz, "
                   "row_count bigint, column_count int, job_name string")


class ValidationError(ValueError):
    """A dataset failed validation; ``rows`` is its row count when it was counted."""

    def __init__(self, message: str, rows: int | None = None):
        super().__init__(message)
        self.rows = rows


def validate(df: DataFrame, spec: DatasetSpec) -> tuple[int, dict[str, int]]:
    """Fail on a missing required column or zero rows; return rows and NULLs per required column.

    Extra columns are allowed.  One aggregation counts rows and NULLs.
    """
    missing = [c for c in spec.required if c not in df.columns]
    if missing:
        raise ValidationError(f"missing required columns: {', '.join(missing)}", rows=df.count())
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.col(c).isNull()).alias(c) for c in spec.required]).first()
    rows = int(stats["_rows"])
    if rows == 0:
        raise ValidationError("no rows", rows=0)
    nulls = {c: int(stats[c]) for c in spec.required}
    for c, n in nulls.items():
        if n > rows * NULL_WARN_SHARE:
            log.warning("%s.%s is %.1f%% NULL", spec.name, c, 100.0 * n / rows)
    return rows, nulls


def ingest_datasets(spark: SparkSession, sources: dict[str, str], publish_root: str,
                    manifest_path: str | None = None, job_name: str = DEFAULT_JOB_NAME,
                    specs: tuple[DatasetSpec, ...] = DATASETS) -> DataFrame:
    """Read, validate and republish each dataset; return one summary row per dataset.

    ``sources`` maps dataset name to its landed file or folder.  Valid
    datasets are republished as header CSV under ``publish_root/<name>``;
    with ``manifest_path`` a lineage row per published dataset is appended
    there, with the row count observed while writing.
    """
    def ingest_one(spec: DatasetSpec):
        path = sources.get(spec.name)
        if not path or not path_exists(spark, path):
            return (spec.name, None, None, "skipped", f"no file for {spec.name}"), None
        df = read_text_csv(spark, path)
        try:
            rows, _ = validate(df, spec)
            observed = Observation(f"publish_{spec.name}")
            publish_csv(df, f"{publish_root.rstrip('/')}/{spec.name}", observed)
            published = int(observed.get["rows"])
            published_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            lineage_row = (spec.name, path.rstrip("/").rsplit("/", 1)[-1], published_at,
                           published, len(df.columns), job_name)
            return (spec.name, rows, len(df.columns), "success", None), lineage_row
        except Exception as exc:  # one dataset's failure must not stop the others
            log.error("dataset %s failed: %s", spec.name, exc)
            rows = exc.rows if isinstance(exc, ValidationError) else None
            return (spec.name, rows, len(df.columns), "failed", str(exc)), None

    # Datasets are independent, so their Spark jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=max(1, len(specs))) as pool:
        results = list(pool.map(ingest_one, specs))
    summary = [r for r, _ in results]
    lineage = [m for _, m in results if m is not None]
    if manifest_path and lineage:
        append_manifest(spark, manifest_path, lineage)
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def append_manifest(spark: SparkSession, manifest_path: str, rows: list[tuple]) -> None:
    """Append lineage rows to the manifest table (never rewritten)."""
    spark.createDataFrame(rows, MANIFEST_SCHEMA).write.mode("append").parquet(manifest_path)


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)
