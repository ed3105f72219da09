"""Register history: validity ranges per key across snapshots, and snapshot-to-snapshot changes.

A snapshot is the set of rows of one table sharing one ingested_at.  Keys are
first reduced to one row per (key, snapshot); the snapshot list itself holds
one row per load, so it is checked for size and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.operators.joins import lookup_join

STOP_TRACKED = ("version", "name", "town", "mode", "fare_zone", "stop_area_id", "x_lambert93", "y_lambert93")
LINE_TRACKED = ("name", "status", "line_group_id", "operator_id", "mode")


def snapshot_index(per_snapshot: DataFrame) -> DataFrame:
    """(ingested_at, _snap) numbering the distinct snapshot times 1, 2, ... in time order."""
    snaps = per_snapshot.select("ingested_at").distinct()
    return snaps.withColumn("_snap", F.row_number().over(Window.orderBy("ingested_at")))


def _same(cols: Sequence[str], left: str, right: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def validity_ranges(per_snapshot: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Type 2 history: one row per unchanged run of a key's tracked values.

    A run opens when the key appears (first time or after an absence) or a
    tracked value changes (NULL equals NULL); it closes at the snapshot where
    the key changes or is missing.  effective_to is NULL while open.
    """
    snaps = snapshot_index(per_snapshot)
    rows = lookup_join(per_snapshot, snaps, "ingested_at", "inner")
    w = Window.partitionBy(key).orderBy("_snap")
    prev = rows.select(
        "*", F.lag("_snap").over(w).alias("_prev_snap"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked],
    )
    opens = F.col("_prev_snap").isNull() | (F.col("_prev_snap") != F.col("_snap") - 1) | ~_same(tracked, "", "_prev_")
    runs = prev.withColumn("_open", opens.cast("int")).withColumn(
        "_run", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    grouped = runs.groupBy(key, "_run").agg(
        F.min_by(F.struct(*tracked), F.col("_snap")).alias("_vals"),
        F.min("ingested_at").alias("effective_from"),
        F.max("_snap").alias("_last"),
    )
    closing = snaps.select((F.col("_snap") - 1).alias("_last"), F.col("ingested_at").alias("effective_to"))
    closed = lookup_join(grouped, closing, "_last", "left")
    return closed.select(
        key, *[F.col(f"_vals.{c}").alias(c) for c in tracked], "effective_from", "effective_to",
        F.col("effective_to").isNull().alias("is_current"),
    )


def snapshot_changes(per_snapshot: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Keys added, removed or changed between each snapshot and the one just before it."""
    snaps = snapshot_index(per_snapshot)
    rows = lookup_join(per_snapshot, snaps, "ingested_at", "inner")
    now = rows.select(F.col(key).alias("_k"), "_snap", *[F.col(c).alias(f"n_{c}") for c in tracked])
    before = rows.select(
        F.col(key).alias("_kb"), (F.col("_snap") + 1).alias("_snapb"), *[F.col(c).alias(f"p_{c}") for c in tracked]
    )
    joined = now.join(before, now["_k"].eqNullSafe(before["_kb"]) & (now["_snap"] == before["_snapb"]), "full_outer")
    change = (
        F.when(F.col("_snapb").isNull(), F.lit("added"))
        .when(F.col("_snap").isNull(), F.lit("removed"))
        .when(~_same(tracked, "n_", "p_"), F.lit("changed"))
    )
    staged = joined.select(
        F.coalesce("_snap", "_snapb").alias("_snap"),
        F.when(F.col("_snap").isNotNull(), F.col("_k")).otherwise(F.col("_kb")).alias(key),
        change.alias("change"),
        F.col("p_version").alias("previous_version"),
        F.col("n_version").alias("current_version"),
    ).where(F.col("change").isNotNull() & (F.col("_snap") > 1))
    # the inner join to the snapshot list drops the shifted copy of the last snapshot
    return lookup_join(staged, snaps, "_snap", "inner").select(
        "ingested_at", key, "change", "previous_version", "current_version"
    )
