"""Register jobs over a data folder: conformed snapshot tables and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.plans.inputs import Layers


def conform_operator_stops(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).operator_stops


def conform_stops(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).stops


def conform_stop_areas(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).stop_areas


def conform_interchanges(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).interchanges


def conform_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).lines


def dim_operator(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).operators


def dim_stop_or_interchange(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).points


def dim_line_group(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).line_groups


def upsert_register_latest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge each stop snapshot, in ingestion order, into the conformed stop table.

    Every merge writes a new version of the table (copy on write) and the
    next merge reads it back, so lineage stays one merge deep and a lost
    executor recomputes one step only.  The snapshot list is one row per load.
    Returns the final table, equal to conform_stops over all snapshots.
    """
    from pyspark.sql import functions as F

    from transitlake.operators.register import STOP, merge_latest, with_rank_columns
    from transitlake.session import run_folder

    snapshots = Layers(spark, folder).table("stop_snapshots")
    root = root or run_folder(spark, "upsert")
    as_text = F.col("ingested_at").cast("string").alias("t")  # a datetime would be read in the planning machine's zone
    times = [r["t"] for r in snapshots.select("ingested_at").distinct().orderBy("ingested_at").select(as_text).collect()]
    held = None
    for i, t in enumerate(times):
        batch = with_rank_columns(snapshots.where(F.col("ingested_at") == F.lit(t).cast(snapshots.schema["ingested_at"].dataType)), STOP)
        path = f"{root}/stops/version={i:06d}"
        merge_latest(held, batch, STOP).write.mode("overwrite").parquet(path)
        held = spark.read.parquet(path)
    if held is None:
        return Layers(spark, folder).stops.limit(0)
    return held.select(*STOP.names)
