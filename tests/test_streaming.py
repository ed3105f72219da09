"""Streaming jobs end where the batch jobs end, across micro-batches and restarts."""

from __future__ import annotations

import os
from collections import Counter
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from transitlake import values as V
from transitlake.plans import loads, register, streams
from transitlake.streaming import landed, sources
from transitlake.streaming import register as stream_register
from transitlake.streaming.sources import table_stream


def split_table(spark, folder, name, target, parts, order_by):
    """Write a table as several files so a stream reads it in several micro-batches."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    staged = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(*order_by)))
    paths = []
    for b in range(1, parts + 1):
        out_dir = f"{target}/{name}_{b:03d}"
        staged.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(out_dir)
        part = [f for f in os.listdir(out_dir) if f.endswith(".parquet")][0]
        path = f"{out_dir}.parquet"
        shutil.copy(os.path.join(out_dir, part), path)
        paths.append(path)
    return paths


def stage_folder(spark, folder, scratch, name, parts, order_by, keep):
    src = os.path.join(scratch, "src")
    os.makedirs(src, exist_ok=True)
    shutil.copy(f"{folder}/landed_files.parquet", f"{src}/landed_files.parquet")
    tmp = os.path.join(scratch, "tmp")
    os.makedirs(tmp, exist_ok=True)
    files = split_table(spark, folder, name, tmp, parts, order_by)
    for f in files[:keep]:
        shutil.copy(f, src)
    return src, files


def test_latest_stops_stream_equals_batch(spark, sf0001, scratch):
    src, files = stage_folder(spark, sf0001, scratch, "stop_snapshots", 3, [F.col("ingested_at").desc(), "arrid"], keep=3)
    out = stream_register.stream_register_latest(spark, table_stream(spark, src, "stop_snapshots", files_per_batch=1), scratch)
    batch = register.conform_stops(spark, sf0001)
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0


def test_small_files_share_a_batch(spark, scratch, monkeypatch):
    spark.range(60).repartition(6).write.parquet(f"{scratch}/counts.parquet")

    def batches(name):
        seen = []
        query = table_stream(spark, scratch, "counts").writeStream.foreachBatch(lambda batch, _: seen.append(batch.count()))
        query.option("checkpointLocation", f"{scratch}/{name}").trigger(availableNow=True).start().awaitTermination()
        return seen

    assert batches("together") == [60]
    monkeypatch.setattr(sources, "BYTES_PER_BATCH", 1)  # a larger file is a batch of its own
    assert len(one_each := batches("apart")) == 6 and sum(one_each) == 60


def test_register_stream_upserts_small_files_at_once(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/stop_snapshots.parquet").repartition(5).write.parquet(f"{scratch}/stop_snapshots.parquet")
    out = streams.stream_register_latest(spark, scratch, f"{scratch}/root")
    assert Counter(map(str, out.collect())) == Counter(map(str, register.conform_stops(spark, sf0001).collect()))
    assert os.listdir(f"{scratch}/root/latest_stops") == ["batch=0"]


def test_feed_stream_commits_small_files_at_once(spark, sf0001, scratch):
    for table in V.FEED_TABLES.values():
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    shutil.copy(f"{sf0001}/landed_files.parquet", scratch)
    out = streams.stream_landed_files(spark, scratch, f"{scratch}/root")
    assert Counter(out.collect()) == Counter(loads.ingest_landed_files(spark, sf0001).select(*out.columns).collect())
    assert [len(os.listdir(f"{scratch}/root/raw_feeds/{feed}")) for feed in V.FEEDS] == [1] * 4
