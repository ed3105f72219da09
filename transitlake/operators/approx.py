"""Approximate aggregates: sketches that stay small whatever the number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake import values as V
from transitlake.functions import month_start
from transitlake.operators.kpis import total_validations


def _key():
    return F.when(F.col("network_mode") == F.lit(V.RAIL), F.col("point_id")).otherwise(F.col("line_group_id"))


def approx_distinct_keys_monthly(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active keys per month and mode (HyperLogLog++, ``rsd`` relative error)."""
    keyed = fact.select("day", "network_mode", _key().alias("key")).where(
        F.col("day").isNotNull() & F.col("key").isNotNull()
    )
    return keyed.groupBy(month_start("day").alias("month"), "network_mode").agg(
        F.approx_count_distinct("key", rsd).alias("approx_keys")
    )


def approx_daily_total_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily totals per key, by year and mode.

    Daily totals are exact (one aggregation); the quantiles come from a
    mergeable sketch whose rank error is at most n / ``accuracy``.
    """
    daily = (
        fact.select("day", "network_mode", _key().alias("key"), "validations")
        .where(F.col("day").isNotNull() & F.col("key").isNotNull())
        .groupBy("network_mode", "key", "day")
        .agg(total_validations("daily_total"))
    )
    q = F.percentile_approx("daily_total", [0.5, 0.9, 0.99], accuracy)
    out = daily.groupBy(F.year("day").alias("year"), "network_mode").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return out.select(
        "year", "network_mode", "n",
        F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_top_line_groups(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Line groups carrying more than ``min_share`` of a year's surface validations, with totals.

    Totals per (year, group) are combined on the map side, so even the group
    holding a tenth of the rows shuffles one partial sum per task; the
    returned totals are exact, well within the allowed error.
    """
    per_group = (
        fact.where(
            (F.col("network_mode") == F.lit(V.SURFACE)) & F.col("day").isNotNull() & F.col("line_group_id").isNotNull()
        )
        .groupBy(F.year("day").alias("year"), "line_group_id")
        .agg(total_validations("approx_total"))
    )
    year_total = F.sum("approx_total").over(Window.partitionBy("year"))
    return per_group.withColumn("_t", year_total).where(F.col("approx_total") > F.col("_t") * F.lit(min_share)).select(
        "year", "line_group_id", "approx_total"
    )
