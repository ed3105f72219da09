"""Join and ranking helpers that keep work distributed at any scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.session import run_folder

# Lookups at or below this many rows are broadcast; above it the join shuffles.
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, row_bound: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    ``row_bound`` is a known upper bound on its rows (for example the row count
    of the table it is filtered from, which Parquet answers from metadata);
    without it, or when that bound is too high to decide, the check reads at
    most ``max_rows + 1`` rows of ``df`` itself.  Beyond the bound
    the plan falls back to a shuffled join that adaptive execution may still
    convert at run time.
    """
    if row_bound is not None and row_bound <= max_rows:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_join(
    big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS,
    row_bound: int | None = None,
) -> DataFrame:
    """Join a large table to a lookup, broadcasting the lookup when its size allows."""
    return big.join(broadcast_if_small(small, max_rows, row_bound), on, how)


def dealt_by_value(df: DataFrame) -> DataFrame:
    """``df`` with equal rows in one task, ready for grouping over all columns.

    Where few rows repeat, combining them before the shuffle saves nothing, yet it
    would hold all rows of an input split in memory. After the shuffle a task
    holds its share only.
    """
    return df.repartition(*df.columns)


def asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in a total order without funnelling rows through one task.

    The rows are range-partitioned by the sort, each partition is numbered
    locally, and a running total of partition sizes (one row per partition)
    turns local numbers into global positions.  The partitioned rows are written
    to the shared folder first: sampling could place them differently when they
    are evaluated again, and positions would then repeat.
    """
    placed = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    path = run_folder(df.sparkSession, "positions")
    placed.write.parquet(path)
    sorted_df = df.sparkSession.read.schema(placed.schema).parquet(path)
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = Window.partitionBy("_part").orderBy(*order)
    return (
        sorted_df.withColumn("_local", F.row_number().over(local))
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_off")
    )
