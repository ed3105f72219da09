"""Continuous load of feed rows into the raw feeds, exactly once across restarts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators.joins import broadcast_if_small
from transitlake.operators.manifest import accepted_files
from transitlake.sources.store import LedgerStore


def start_feed_loads(
    store: LedgerStore, streams: Mapping[str, DataFrame], landed: DataFrame, checkpoint: str, available_now: bool = True
) -> list:
    """Start one streaming query per feed that appends accepted rows with lineage to the raw feeds.

    Each micro-batch is staged and committed under a run id derived from the
    feed and the batch id, so a batch replayed after a restart rewrites the
    same run instead of adding rows twice; the checkpoint records which input
    files each batch consumed, so no file is skipped or read twice.
    """
    lookup = broadcast_if_small(accepted_files(landed))
    queries = []
    for feed, stream in streams.items():
        rows = stream.join(lookup, "file_id", "inner")

        def commit(batch: DataFrame, batch_id: int, feed: str = feed) -> None:
            stamp = dt.datetime.now(dt.timezone.utc).isoformat()
            run_id = f"{feed.lower()}-batch-{batch_id:012d}"
            staged = batch.select(
                *[F.col(c) if c == "file_id" else F.col(c).cast("string").alias(c) for c in batch.columns],
                F.lit(stamp).cast("timestamp").alias("ingested_at"),
            )
            store.stage(feed, staged, run_id)
            store.commit(store.staged_counts(feed, run_id), run_id)

        writer = rows.writeStream.foreachBatch(commit).option("checkpointLocation", f"{checkpoint}/{feed.lower()}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def loaded_rows(store: LedgerStore) -> DataFrame:
    """Committed raw rows per (feed, source_file)."""
    return store.current().where(F.col("run_path").isNotNull()).groupBy(
        F.col("table").alias("feed"), F.col("unit").alias("source_file")
    ).agg(F.sum("rows").cast("bigint").alias("rows"))


def stream_landed_files(spark: SparkSession, streams: Mapping[str, DataFrame], landed: DataFrame, root: str) -> DataFrame:
    """Drain the feed streams into the raw feeds under ``root`` and report rows per (feed, source_file)."""
    store = LedgerStore(spark, f"{root}/raw_feeds", unit_column="source_file").ensure()
    for q in start_feed_loads(store, streams, landed, f"{root}/_checkpoints/landed"):
        q.awaitTermination()
    return loaded_rows(store)
