"""Typed bulk load of landed CSV files into raw tables, with a reject budget.

Files are read by position as text.  A row is rejected when a numeric
field does not parse or a text field holds more UTF-8 bytes than its
declared width; the reason names the first offending column in table
order, e.g. ``review_comment_message:width``.  A row with fewer or more
fields than the table is rejected as ``too_few_fields`` or
``too_many_fields``, whatever its values.  The parse is checkpointed
once to the shared folder, so counting rejects, keeping them and writing
the loaded rows all read the same rows without parsing the CSV again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.times import ts_literal
from ordermart.sources.csv_files import read_text_csv
from ordermart.sources.datasets import DatasetSpec

DEFAULT_MAX_REJECTS = 100


# Text of a number: no type suffixes, no NaN, no infinity.
NUMBER_TEXT = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def field_count(record: Column) -> Column:
    """Fields of a CSV record; commas within quotes end none."""
    bare = F.regexp_replace(record, r'"(?:[^"]++|"")*+"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def _offence(spec: DatasetSpec) -> Column:
    """Why a text row can't load: its field count, or 'column:width' or 'column:type'."""
    expr = F.when(F.col("_malformed").isNotNull(), F.when(F.col("_field_count") < len(spec.columns), "too_few_fields")
                  .otherwise("too_many_fields"))
    for c in spec.columns:
        text = F.col(c.name)
        if c.type == "string":
            bad = text.isNotNull() & (F.octet_length(text) > c.width) if c.width else F.lit(False)
            reason = f"{c.name}:width"
        else:
            bad = text.isNotNull() & ~(text.rlike(NUMBER_TEXT) & text.try_cast(c.type).isNotNull())
            reason = f"{c.name}:type"
        expr = expr.when(bad, reason)
    return expr


def parse_landed(spark: SparkSession, path: str, spec: DatasetSpec, loaded_at) -> DataFrame:
    """Landed rows with typed columns, audit columns and ``_reject`` (NULL when loadable)."""
    text = read_text_csv(spark, path, spec.text_schema(),
                         file_name="_file" if spec.has_source_file else None, malformed="_malformed")
    text = text.withColumn("_field_count", field_count(F.col("_malformed")))
    typed = [F.col(c.name).try_cast(c.type).alias(c.name) if c.type != "string"
             else F.col(c.name) for c in spec.columns]
    audit = [ts_literal(loaded_at).alias("_loaded_at")]
    if spec.has_source_file:
        audit.append(F.col("_file").alias("_source_file"))
    return text.select(
        *typed, *audit,
        _offence(spec).alias("_reject"),
        F.col(spec.columns[0].name).alias("_first_field"), "_field_count",
    )


@dataclass
class LoadResult:
    table_name: str
    loaded_rows: int
    rejected_rows: int
    status: str          # 'loaded' or 'failed'
    rejects: DataFrame   # table_name, first_field, reason, field_count


def load_table(spark: SparkSession, path: str, spec: DatasetSpec, loaded_at,
               write_table, max_rejects: int = DEFAULT_MAX_REJECTS) -> LoadResult:
    """Parse, check the reject budget, and replace the table only when within it.

    ``write_table(df)`` replaces the raw table whole; it is not called when
    the rejects number ``max_rejects`` or more, so the old contents stay.
    """
    parsed = parse_landed(spark, path, spec, loaded_at).checkpoint(eager=True)
    counts = parsed.agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.col("_reject").isNotNull()).alias("bad")).first()
    rejected = int(counts["bad"])
    rejects = parsed.filter(F.col("_reject").isNotNull()).select(
        F.lit(spec.table).alias("table_name"), F.col("_first_field").alias("first_field"),
        F.col("_reject").alias("reason"), F.col("_field_count").alias("field_count"))
    if rejected >= max_rejects:
        return LoadResult(spec.table, 0, rejected, "failed", rejects)
    good = parsed.filter(F.col("_reject").isNull()).drop("_reject", "_first_field", "_field_count")
    write_table(good)
    return LoadResult(spec.table, int(counts["n"]) - rejected, rejected, "loaded", rejects)
