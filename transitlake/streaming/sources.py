"""Streaming reads of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: Input of one micro-batch of a stream.
BYTES_PER_BATCH = 2**30


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read the Parquet files of table ``name`` in ``folder`` as a stream.

    A micro-batch takes files up to 1 GB, or ``files_per_batch`` files. Each batch costs
    a fixed number of tasks and reports, however few rows it has, so small files
    are taken together.

    The table may be one file, several (``name*.parquet``) or a folder of part
    files; its schema is read from their footers once, so the stream never
    infers it.
    """
    files = f"{folder}/{name}*.parquet"
    schema = spark.read.parquet(files).schema
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    return spark.readStream.schema(schema).option(*limit).parquet(files)
