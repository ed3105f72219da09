"""Latest version of each reference stop, maintained from a stream of snapshot rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.operators.register import STOP, SnapshotSpec


def _micros(c: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def rank_struct(spec: SnapshotSpec) -> Column:
    """One struct whose minimum is the preferred row of a key.

    Version, change time and ingestion time come first, each descending with
    NULLs last (a NULL flag, then the negated value); the output columns
    follow, ascending with NULLs last, to break the remaining ties.
    """
    fields = [
        F.col("_version").isNull().alias("v0"), (-F.col("_version")).alias("v1"),
        F.col("_changed").isNull().alias("c0"), (-_micros(F.col("_changed"))).alias("c1"),
        F.col("_ingested").isNull().alias("i0"), (-_micros(F.col("_ingested"))).alias("i1"),
    ]
    for i, name in enumerate(spec.names):
        fields += [F.col(name).isNull().alias(f"o{i}n"), F.col(name).alias(name)]
    return F.struct(*fields)


def start_latest_stops(rows: DataFrame, table_path: str, checkpoint: str, spec: SnapshotSpec = STOP, available_now: bool = True):
    """Keep one row per stop key in streaming state and upsert changed keys into the table.

    The state store holds the preferred row of every key seen so far; each
    micro-batch emits only keys whose preferred row changed, appended to the
    table under the batch id.  Reading the table takes each key's row from
    its latest batch, so replaying a batch after a restart is harmless.
    """
    best = spec.conformed(rows).groupBy("_key").agg(F.min(rank_struct(spec)).alias("_best"))
    updated = best.select(*[F.col(f"_best.{n}").alias(n) for n in spec.names])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    writer = updated.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_stops(spark: SparkSession, table_path: str, spec: SnapshotSpec = STOP) -> DataFrame:
    """The current table: each key's row from the latest batch that updated it."""
    rows = spark.read.parquet(table_path)
    w = Window.partitionBy("id").orderBy(F.col("_batch").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*spec.names)


def stream_register_latest(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Drain a stream of stop snapshot rows and return the maintained latest-version table."""
    path = f"{root}/latest_stops"
    start_latest_stops(rows, path, f"{root}/_checkpoints/latest_stops").awaitTermination()
    return read_latest_stops(spark, path)
