"""Catalog layers, raw table layout, external tables and atomic publication."""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources.datasets import DATASETS, DatasetSpec

LAYERS = ("raw", "staging", "marts")


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def table_location(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}.db/{table}"


def create_layers(spark: SparkSession, root: str, specs=DATASETS) -> None:
    """Create the raw, staging and marts schemas and the raw tables, if absent."""
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root.rstrip('/')}/{layer}.db'")
    for spec in specs:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS raw.{spec.table} ({_ddl(spec.table_schema())}) "
            f"USING parquet LOCATION '{table_location(root, 'raw', spec.table)}'")


def replace_raw_table(spark: SparkSession, root: str, spec: DatasetSpec, df: DataFrame) -> None:
    """Reload a raw table whole; readers switch once all new rows are written.

    The rows go to a new folder, in ranges of the layout and sort keys, so a
    key with very many rows fills several files and filters on it skip the
    rest.  A reload that fails leaves the table as it was.  Ids are hex
    text, which zstd stores in about half the space that snappy needs.
    """
    df = df.select(*spec.table_schema().fieldNames())
    keys = [k for k in (spec.layout_key, spec.sort_key) if k]
    if keys:
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    location = f"{table_location(root, 'raw', spec.table)}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(location)
    spark.sql(f"ALTER TABLE raw.{spec.table} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE raw.{spec.table}")


def register_external_csv(spark: SparkSession, name: str, folder: str, spec: DatasetSpec) -> DataFrame:
    """Register landed CSV files as a catalog table queried in place (no copy)."""
    from ordermart.sources.csv_files import READ_OPTIONS
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=folder, source="csv", schema=spec.text_schema(),
                              **READ_OPTIONS)
    return read_external(spark, name)


def read_external(spark: SparkSession, name: str) -> DataFrame:
    """Read an external table with the files that its folder holds now."""
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


# --- atomic publication -------------------------------------------------------

# Folder of empty files named '<number>.<version>'; the highest number is the published version.
COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _commits(spark: SparkSession, root: str) -> list[str]:
    fs, folder = _fs(spark, f"{root.rstrip('/')}/{COMMITS}")
    if not fs.exists(folder):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(folder))


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the published versions under ``root`` in the order of their commits."""
    return [name.split(".", 1)[1] for name in _commits(spark, root)]


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root.rstrip('/')}/{versions[-1]}" if versions else None


def read_published_tables(spark: SparkSession, root: str, tables: list[str]) -> dict[str, DataFrame]:
    """Read several tables from the same version: the one committed last under ``root``."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return {table: spark.read.parquet(f"{version}/{table}") for table in tables}


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read ``table`` from the version committed last under ``root``."""
    return read_published_tables(spark, root, [table])[table]


def new_version(root: str) -> str:
    """Path of a new, not yet visible version folder under ``root``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"


def write_version_table(version: str, name: str, df: DataFrame) -> None:
    """Write one table of a version (never overwriting a table already written there)."""
    df.write.mode("errorifexists").parquet(f"{version}/{name}")


def stage_version(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write every table into a new, not yet visible version folder; return its path."""
    version = new_version(root)
    # Independent tables: their writes run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        list(pool.map(lambda item: write_version_table(version, *item), tables.items()))
    return version


def commit_version(spark: SparkSession, version: str) -> None:
    """Make a staged version the published one, for all of its tables at once.

    The switch is a single new file in the commit folder.  One publisher
    at a time may work on a root.
    """
    root, name = version.rsplit("/", 1)
    last = max((int(c.split(".", 1)[0]) for c in _commits(spark, root)), default=0)
    fs, commit = _fs(spark, f"{root}/{COMMITS}/{last + 1:010d}.{name}")
    fs.create(commit, False).close()


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Publish several tables as one version; readers switch to it at once.

    A failure before the commit leaves readers on the previous version.
    """
    version = stage_version(spark, root, tables)
    commit_version(spark, version)
    return version
