"""Published ridership indicators over the facts.

All are grouped aggregates: Spark combines partial sums on the map side, so a
group holding a large share of the rows (a busy line group, the NULL day)
shuffles one partial row per map task, never its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake import values as V
from transitlake.functions import month_start
from transitlake.operators.joins import global_position, lookup_join




def total_validations(alias: str = "total_validations"):
    """Sum of validations with NULL (withheld or unreadable) as 0: a lower bound."""
    return F.sum(F.coalesce(F.col("validations"), F.lit(0))).cast("bigint").alias(alias)


def suppressed_rows(alias: str = "suppressed_rows"):
    return F.count_if(F.col("is_suppressed")).alias(alias)


def kpi_monthly_by_mode(fact: DataFrame) -> DataFrame:
    """Monthly validations per network mode, and the number of suppressed rows."""
    return fact.groupBy(month_start("day").alias("month"), "network_mode").agg(total_validations(), suppressed_rows())


def kpi_monthly_by_fare(fact: DataFrame) -> DataFrame:
    """Monthly validations per mode and fare category, with the category's share of the month."""
    grouped = fact.groupBy(month_start("day").alias("month"), "network_mode", "fare_category").agg(
        total_validations(), suppressed_rows(), F.count(F.lit(1)).alias("rows")
    )
    month_total = F.sum("total_validations").over(Window.partitionBy("month", "network_mode"))
    return grouped.withColumn(
        "share_of_month",
        F.when(month_total != 0, F.col("total_validations") / month_total).cast("double"),
    )


def rail_validations_with_stop(
    fact: DataFrame, points: DataFrame, match_granularity: bool = False, points_bound: int | None = None
) -> DataFrame:
    """Rail validations with the name and town of the stop or interchange their key names.

    Only keys tagged as stop or interchange are joined, on the id alone as the
    published ranking does: an id present at both granularities matches
    twice.  With ``match_granularity`` the key origin must also equal the
    granularity, so each row matches at most once.  The point dimension is
    bounded by the register, checked, and broadcast; ``points_bound`` (for
    example the raw snapshot row counts) settles the check without
    computing the dimension first.
    """
    rail = fact.where(
        (F.col("network_mode") == F.lit(V.RAIL))
        & F.col("key_origin").isin(V.ORIGIN_STOP, V.ORIGIN_INTERCHANGE)
    ).select("day", "point_id", "key_origin", "fare_category", "validations", "is_suppressed")
    dim = points.select(F.col("id").alias("point_id"), "granularity", "name", "town")
    if match_granularity:
        dim = dim.withColumn("key_origin", F.col("granularity"))
        joined = lookup_join(rail, dim, ["point_id", "key_origin"], "inner", row_bound=points_bound)
    else:
        joined = lookup_join(rail, dim, "point_id", "inner", row_bound=points_bound)
    return joined.select(
        "day", "point_id", "key_origin", "fare_category", "validations", "is_suppressed", "granularity", "name", "town"
    )


def kpi_rail_stop_totals(with_stop: DataFrame) -> DataFrame:
    """Total rail validations per (name, town, granularity); ids sharing all three merge."""
    return with_stop.groupBy("name", "town", "granularity").agg(total_validations())


def top_rail_stops(stop_totals: DataFrame, k: int | None = None) -> DataFrame:
    """Stops ranked by total validations, then name, town and granularity (NULLs last).

    With ``k`` only the first k rows are kept, via a distributed top-k.
    """
    order = [
        F.col("total_validations").desc(),
        F.col("name").asc_nulls_last(),
        F.col("town").asc_nulls_last(),
        F.col("granularity").asc_nulls_last(),
    ]
    cols = ["position", "name", "town", "granularity", "total_validations"]
    if k is not None:
        top = stop_totals.orderBy(*order).limit(k)
        ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
        return ranked.select(*cols).orderBy("position")
    return global_position(stop_totals, order).select(*cols).orderBy("position")


def kpi_hourly_profile(fact_profile: DataFrame) -> DataFrame:
    """Unweighted mean share per mode, day type and hour band over all points and periods."""
    return fact_profile.groupBy("network_mode", "day_type", "hour_band").agg(F.avg("share").alias("avg_share"))


def kpi_monthly_by_operator(rail_counts: DataFrame, surface_counts: DataFrame) -> DataFrame:
    """Monthly validations per trimmed operator code and mode, across both count feeds."""
    cols = ["day", "operator_id", "validations", "network_mode"]
    both = rail_counts.select(*cols).unionByName(surface_counts.select(*cols))
    return both.groupBy(
        month_start("day").alias("month"), F.trim("operator_id").alias("operator_id"), "network_mode"
    ).agg(total_validations(), F.count(F.lit(1)).alias("rows"))


def kpi_line_group_monthly(fact: DataFrame, line_groups: DataFrame) -> DataFrame:
    """Monthly surface validations per line group, labelled from the line-group dimension.

    Aggregation happens before the join, so only one row per month and group
    meets the dimension.
    """
    monthly = (
        fact.where(F.col("network_mode") == F.lit(V.SURFACE))
        .groupBy(month_start("day").alias("month"), "line_group_id")
        .agg(total_validations(), suppressed_rows())
    )
    labels = line_groups.select("line_group_id", "name", "mode", "operator_id")
    return lookup_join(monthly, labels, "line_group_id", "left").select(
        "month", "line_group_id", "total_validations", "suppressed_rows", "name", "mode", "operator_id"
    )


def suppressed_bounds_monthly(fact: DataFrame) -> DataFrame:
    """Lower and upper bounds of monthly validations given counts withheld below five."""
    unknown = F.col("validations").isNull() & ~F.coalesce(F.col("is_suppressed"), F.lit(False))
    out = fact.groupBy(month_start("day").alias("month"), "network_mode").agg(
        total_validations("lower_bound"), suppressed_rows(), F.count_if(unknown).alias("unknown_rows")
    )
    return out.select(
        "month", "network_mode", "lower_bound",
        (F.col("lower_bound") + F.lit(V.SUPPRESSED_MAX) * F.col("suppressed_rows")).cast("bigint").alias("upper_bound"),
        "suppressed_rows", "unknown_rows",
    )


def kpi_weekday_weekend(fact: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Average daily validations on weekdays and weekends, per year and mode.

    Facts are first reduced to one row per (day, mode); only those meet the
    calendar dimension.  Without a calendar, one is generated over the span of
    those days, from the same reduced rows (the shuffle is reused).
    """
    from transitlake.operators.dims import calendar_between

    daily = (
        fact.where(F.col("day").isNotNull())
        .groupBy("day", "network_mode")
        .agg(total_validations())
    )
    if calendar is None:
        calendar = calendar_between(daily.select("day"))
    tagged = daily.join(calendar.select("day", "year", "is_weekend"), "day", "inner")
    out = tagged.groupBy("year", "network_mode", "is_weekend").agg(
        F.sum("total_validations").cast("bigint").alias("total_validations"),
        F.count(F.lit(1)).alias("days"),
    )
    return out.withColumn("avg_per_day", (F.col("total_validations") / F.col("days")).cast("double"))


def kpi_yearly_change_by_stop(fact: DataFrame) -> DataFrame:
    """Year-over-year change of rail validations per stop key and origin."""
    yearly = (
        fact.where(
            (F.col("network_mode") == F.lit(V.RAIL)) & F.col("day").isNotNull() & F.col("point_id").isNotNull()
        )
        .groupBy("point_id", "key_origin", F.year("day").alias("year"))
        .agg(total_validations())
    )
    w = Window.partitionBy("point_id", "key_origin").orderBy("year")
    prev_year = F.lag("year").over(w)
    joined = yearly.withColumn(
        "previous_total",
        F.when(prev_year == F.col("year") - 1, F.lag("total_validations").over(w)).cast("bigint"),
    )
    ratio = F.when(
        F.col("previous_total").isNotNull() & (F.col("previous_total") != 0),
        (F.col("total_validations") - F.col("previous_total")) / F.col("previous_total"),
    ).cast("double")
    return joined.withColumn("change_ratio", ratio).select(
        "point_id", "key_origin", "year", "total_validations", "previous_total", "change_ratio"
    )
