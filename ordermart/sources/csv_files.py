"""Lossless header CSV: publishing DataFrames and reading landed files as text.

Values keep leading and trailing spaces, white-space-only text, double
quotes, commas, LF and CRLF line breaks and any UTF-8 character.  A NULL is
written as an empty field; an empty field reads back as NULL.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordermart.sources.csv_records import csv_records

# Writer options: RFC 4180 quoting, no trimming of surrounding spaces.
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Reader options: quoted fields may span lines, so records are parsed across line breaks.
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}

# Larger files are read in parts.
ONE_TASK_BYTES = 128 * 1024 * 1024


def quoted(name: str) -> str:
    """A column name that may hold dots or back-quotes, as an expression names it."""
    return "`" + name.replace("`", "``") + "`"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store holds it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def has_large_file(spark: SparkSession, path: str) -> bool:
    """Whether a file is too large for one task; only the listing is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return not files.select("length").filter(F.col("length") > ONE_TASK_BYTES).isEmpty()


def publish_csv(df: DataFrame, folder: str, observation=None) -> None:
    """Write ``df`` as header CSV into ``folder``, replacing its previous content.

    Every column is written as text.  Pass a ``pyspark.sql.Observation``
    to collect counts while the files are written (no second read).
    """
    out = df.select([F.col(quoted(c)).cast("string").alias(c) for c in df.columns])
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(folder)


def read_text_csv(spark: SparkSession, path: str, schema: StructType | None = None,
                  file_name: str | None = None, malformed: str | None = None) -> DataFrame:
    """Read header CSV with every column as text; an empty field is NULL.

    With ``schema`` the columns are taken by position and the header line is
    skipped; without it they are named by the header.  ``file_name`` names
    an extra column holding each row's file name, and ``malformed`` one
    holding the text of rows with more or fewer fields than the schema.
    Spark reads a file whose values may hold line breaks in one task, so
    files too large for that are read in parts.
    """
    reader = spark.read.options(**READ_OPTIONS)
    if schema is not None:
        if malformed:
            schema = StructType([*schema, StructField(malformed, StringType())])
            reader = reader.option("columnNameOfCorruptRecord", malformed)
        reader = reader.schema(schema).option("enforceSchema", "true")
    df = reader.csv(path)
    found, name = df.columns, F.col("_metadata.file_name")
    if has_large_file(spark, path):
        fields = ", ".join(f"{quoted(c)} string" for c in found)
        options = {**READ_OPTIONS, **({"columnNameOfCorruptRecord": malformed} if malformed else {})}
        df = csv_records(spark, path).select(F.from_csv("record", fields, options).alias("_row"), "file_name")
        df, name = df.select("_row.*", F.col("file_name").alias("_file_name")), F.col("_file_name")
    cols = [F.when(F.col(quoted(c)) != "", F.col(quoted(c))).alias(c) for c in found]
    if file_name:
        cols.append(name.alias(file_name))
    return df.select(cols)


def header_columns(spark: SparkSession, path: str) -> list[list[str]]:
    """The different headers of the landed files, each as its column names.

    Only the start of each file is read.
    """
    lines = (spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
             .where("file_block_start = 0").withColumn("line", F.monotonically_increasing_id()))
    heads = lines.groupBy("file_path").agg(F.min_by("value", "line").alias("head"))
    found = heads.select("head").distinct().orderBy("head").collect()
    return list(csv.reader(r["head"].removeprefix("\ufeff").rstrip("\r") for r in found))
