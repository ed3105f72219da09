"""Streaming jobs over a data folder: its tables are read as streams and drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake import values as V
from transitlake.plans.inputs import Layers
from transitlake.session import run_folder
from transitlake.streaming import kpi, landed, register
from transitlake.streaming.sources import table_stream


def stream_landed_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the four feed tables as streams into raw feeds, with a checkpoint for restarts."""
    root = root or run_folder(spark, "stream-landed")
    streams = {feed: table_stream(spark, folder, V.FEED_TABLES[feed]) for feed in V.FEEDS}
    return landed.stream_landed_files(spark, streams, Layers(spark, folder).landed, root)


def stream_monthly_kpi(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Maintain monthly validations per mode from the two count tables read as streams."""
    root = root or run_folder(spark, "stream-kpi")
    return kpi.stream_monthly_kpi(
        spark, table_stream(spark, folder, "rail_day_counts"), table_stream(spark, folder, "surface_day_counts"),
        Layers(spark, folder).landed, root,
    )


def stream_register_latest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Maintain the latest version of each stop from the stop snapshots read as a stream."""
    root = root or run_folder(spark, "stream-register")
    return register.stream_register_latest(spark, table_stream(spark, folder, "stop_snapshots"), root)
