"""Load newly arrived order files exactly once, as raw rows or as cleaned orders.

The file source remembers every file name it has read in the checkpoint,
and the Parquet sink commits each micro-batch atomically through its
metadata log, so a stop and restart (between or during files) neither
skips nor repeats a file.  A file rewritten under a name already seen is
not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators.cleaning import clean_orders
from ordermart.sources.csv_files import READ_OPTIONS
from ordermart.sources.datasets import ORDERS, DatasetSpec


def arriving_rows(spark: SparkSession, landing: str, spec: DatasetSpec = ORDERS,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed rows: declared text columns (empty field NULL) plus audit columns.

    ``_loaded_at`` is the time the row's micro-batch ran; ``_source_file``
    is the name of the file the row came from.
    """
    reader = spark.readStream.schema(spec.text_schema()).options(**READ_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.csv(landing)
    return raw.select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in spec.column_names],
        F.current_timestamp().cast("timestamp_ntz").alias("_loaded_at"),
        F.col("_metadata.file_name").alias("_source_file"),
    )


def _start(df: DataFrame, table_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def ingest_arrivals(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                    available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each newly arrived order file's rows to the raw orders table at ``table_path``."""
    return _start(arriving_rows(spark, landing, ORDERS, max_files_per_trigger), table_path,
                  checkpoint, available_now)


def stream_clean_orders(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean each arriving order row as clean_orders does and append it to ``table_path``."""
    cleaned = clean_orders(arriving_rows(spark, landing, ORDERS, max_files_per_trigger))
    return _start(cleaned, table_path, checkpoint, available_now)
