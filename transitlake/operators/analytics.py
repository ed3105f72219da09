"""Ridership analytics over the conformed feeds and the register.

Raw rows are always reduced to one row per (key, day) or (key, period) by a
map-side-combined aggregation before any window runs, so windows see at most
one row per key and calendar day whatever the skew of the feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake import values as V
from transitlake.functions import month_start
from transitlake.operators.joins import lookup_join
from transitlake.operators.kpis import suppressed_rows, total_validations


def daily_totals(rail_counts: DataFrame) -> DataFrame:
    """Validations per (point_id, day) over rows with both set, NULL counted as 0."""
    return (
        rail_counts.where(F.col("day").isNotNull() & F.col("point_id").isNotNull())
        .groupBy("point_id", "day")
        .agg(total_validations("daily_total"))
    )


def rolling_7day_validations(rail_counts: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day totals per stop key; days without rows add nothing."""
    daily = daily_totals(rail_counts).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("point_id").orderBy("_d").rangeBetween(-6, 0)
    rolling = F.sum("daily_total").over(w).cast("bigint")
    return daily.select(
        "point_id", "day", "daily_total", rolling.alias("rolling_7d"), (rolling / F.lit(7.0)).alias("rolling_avg")
    )


def detect_ridership_anomalies(
    rail_counts: DataFrame, baseline_days: int = 28, min_days: int = 14, threshold: float = 3.0
) -> DataFrame:
    """Stop days whose total deviates from the previous four weeks by more than ``threshold`` sigma.

    The baseline is the population mean and deviation of the daily totals of
    the same point on days day-28 to day-1 that have rows.
    """
    daily = daily_totals(rail_counts).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("point_id").orderBy("_d").rangeBetween(-baseline_days, -1)
    stats = daily.select(
        "point_id", "day", F.col("daily_total").alias("total"),
        F.count("daily_total").over(w).cast("int").alias("baseline_days"),
        F.avg("daily_total").over(w).alias("mean"),
        F.stddev_pop("daily_total").over(w).alias("std"),
    )
    z = F.when((F.col("baseline_days") >= min_days) & (F.col("std") > 0), (F.col("total") - F.col("mean")) / F.col("std"))
    return stats.withColumn("z", z).where(F.abs(F.col("z")) > threshold)


def top_stops_per_month(rail_counts: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest stop keys of each month, ties broken by key.

    The per-month top-k is a rank filter, which Spark limits on both sides of
    the shuffle.
    """
    monthly = (
        rail_counts.where(F.col("day").isNotNull() & F.col("point_id").isNotNull())
        .groupBy(month_start("day").alias("month"), "point_id")
        .agg(total_validations())
    )
    w = Window.partitionBy("month").orderBy(F.col("total_validations").desc(), F.col("point_id").asc())
    return (
        monthly.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("month", "rank", "point_id", "total_validations")
    )


FARE_SHARE_COLUMNS = (
    ("navigo", "NAVIGO"), ("imagine_r", "IMAGINE R"), ("amethyste", "AMETHYSTE"), ("tst", "TST"),
    ("fgt", "FGT"), ("autre_titre", "AUTRE TITRE"), ("non_defini", "NON DEFINI"),
)


def fare_mix_by_stop(rail_counts: DataFrame) -> DataFrame:
    """Share of each fare category in the validations of every stop key (NULL when the total is 0)."""
    v = F.coalesce(F.col("validations"), F.lit(0))
    known = [label for _, label in FARE_SHARE_COLUMNS]
    sums = [F.sum(F.when(F.col("fare_category") == F.lit(label), v).otherwise(0)).alias(name) for name, label in FARE_SHARE_COLUMNS]
    other = F.sum(F.when(F.col("fare_category").isin(*known), 0).otherwise(v)).alias("other")
    agg = rail_counts.where(F.col("point_id").isNotNull()).groupBy("point_id").agg(
        F.sum(v).cast("bigint").alias("total"), *sums, other
    )
    names = [name for name, _ in FARE_SHARE_COLUMNS] + ["other"]
    return agg.select(
        "point_id", "total",
        *[F.when(F.col("total") != 0, F.col(n) / F.col("total")).cast("double").alias(n) for n in names],
    )


def stop_activity_span(rail_counts: DataFrame) -> DataFrame:
    """First and last day, active days, periods, validations and suppressed rows per stop key."""
    return (
        rail_counts.where(F.col("day").isNotNull() & F.col("point_id").isNotNull())
        .groupBy("point_id", "key_origin")
        .agg(
            F.min("day").alias("first_day"), F.max("day").alias("last_day"),
            F.countDistinct("day").alias("active_days"), F.countDistinct("period_label").alias("periods"),
            total_validations(), suppressed_rows(),
        )
    )


def estimated_hourly_validations(rail_counts: DataFrame, rail_profile: DataFrame) -> DataFrame:
    """Average daily validations of a stop and period spread over its mean hourly shares."""
    daily = (
        rail_counts.where(F.col("day").isNotNull() & F.col("point_id").isNotNull())
        .groupBy("point_id", "period_label")
        .agg((F.sum(F.coalesce("validations", F.lit(0))) / F.countDistinct("day")).alias("avg_daily"))
    )
    shares = (
        rail_profile.where(F.col("point_id").isNotNull() & F.col("share").isNotNull())
        .groupBy("point_id", "period_label", "day_type", "hour_band")
        .agg(F.avg("share").alias("mean_share"))
    )
    joined = shares.join(daily, ["point_id", "period_label"], "inner")
    return joined.select(
        "point_id", "period_label", "day_type", "hour_band", "avg_daily", "mean_share",
        (F.col("avg_daily") * F.col("mean_share") / F.lit(100.0)).alias("estimated_validations"),
    )


def peak_hour_band(rail_profile: DataFrame, surface_profile: DataFrame) -> DataFrame:
    """Busiest hour band per mode, key, period and day type, ties to the smallest band text."""
    cols = ["network_mode", "key", "period_label", "day_type", "hour_band", "share"]
    both = rail_profile.select(
        "network_mode", F.col("point_id").alias("key"), "period_label", "day_type", "hour_band", "share"
    ).unionByName(
        surface_profile.select(
            "network_mode", F.col("line_group_id").alias("key"), "period_label", "day_type", "hour_band", "share"
        )
    ).select(*cols)
    valid = both.where(
        F.col("key").isNotNull() & F.col("day_type").isNotNull() & F.col("hour_band").isNotNull() & F.col("share").isNotNull()
    )
    bands = valid.groupBy("network_mode", "key", "period_label", "day_type", "hour_band").agg(F.avg("share").alias("mean"))
    best = bands.groupBy("network_mode", "key", "period_label", "day_type").agg(
        F.min(F.struct((-F.col("mean")).alias("neg"), F.col("hour_band").alias("band"))).alias("_best"),
        F.count(F.lit(1)).alias("bands"),
    )
    return best.select(
        "network_mode", "key", "period_label", "day_type", F.col("_best.band").alias("peak_band"),
        (-F.col("_best.neg")).alias("peak_share"), "bands",
    )


def kpi_hierarchy_rollup(fact: DataFrame, stops: DataFrame, stop_areas: DataFrame) -> DataFrame:
    """Rail validations rolled up stop → stop area → interchange → grand total.

    Facts are reduced to one row per stop before meeting the register, and a
    single ROLLUP produces all four levels.
    """
    per_stop = (
        fact.where((F.col("network_mode") == F.lit(V.RAIL)) & (F.col("key_origin") == F.lit(V.ORIGIN_STOP)))
        .groupBy(F.col("point_id").alias("stop_id"))
        .agg(total_validations(), F.count(F.lit(1)).alias("rows"))
    )
    stop_parent = stops.select(F.col("id").alias("stop_id"), "stop_area_id")
    area_parent = stop_areas.select(F.col("id").alias("stop_area_id"), "interchange_id")
    located = lookup_join(per_stop, stop_parent, "stop_id", "inner")
    located = lookup_join(located, area_parent, "stop_area_id", "left")
    rolled = located.rollup("interchange_id", "stop_area_id", "stop_id").agg(
        F.sum("total_validations").cast("bigint").alias("total_validations"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, F.lit("stop")).when(F.col("_g") == 1, F.lit("area"))
        .when(F.col("_g") == 3, F.lit("interchange")).otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "interchange_id", "stop_area_id", "stop_id", "total_validations", "rows")


def orphan_keys_report(
    fact: DataFrame, stops: DataFrame, interchanges: DataFrame, line_groups: DataFrame
) -> DataFrame:
    """Ridership keys that match nothing in the register, with the rows and validations they carry.

    Facts are first reduced to one row per key; the key sets of the register
    are checked for size and broadcast for the anti-joins.
    """
    keyed = fact.select(
        "network_mode", "key_origin",
        F.when(F.col("network_mode") == F.lit(V.RAIL), F.col("point_id")).otherwise(F.col("line_group_id")).alias("key"),
        "validations",
    ).where(F.col("key").isNotNull())
    per_key = keyed.groupBy("network_mode", "key_origin", "key").agg(
        F.count(F.lit(1)).alias("rows"), total_validations()
    )
    stop_ids = stops.select(F.col("id").alias("key"), F.lit(True).alias("_in_stops")).distinct()
    ich_ids = interchanges.select(F.col("id").alias("key"), F.lit(True).alias("_in_ich")).distinct()
    group_ids = line_groups.select(F.col("line_group_id").alias("key"), F.lit(True).alias("_in_groups")).distinct()
    tagged = lookup_join(per_key, stop_ids, "key", "left")
    tagged = lookup_join(tagged, ich_ids, "key", "left")
    tagged = lookup_join(tagged, group_ids, "key", "left")
    in_stops = F.coalesce("_in_stops", F.lit(False))
    in_ich = F.coalesce("_in_ich", F.lit(False))
    in_groups = F.coalesce("_in_groups", F.lit(False))
    rail = F.col("network_mode") == F.lit(V.RAIL)
    origin = F.col("key_origin")
    orphan = (
        (rail & (origin == F.lit(V.ORIGIN_STOP)) & ~in_stops)
        | (rail & (origin == F.lit(V.ORIGIN_INTERCHANGE)) & ~in_ich)
        | (rail & (origin == F.lit(V.ORIGIN_UNKNOWN)) & ~in_stops & ~in_ich)
        | ((F.col("network_mode") == F.lit(V.SURFACE)) & ~in_groups)
    )
    return tagged.where(orphan).select("network_mode", "key_origin", "key", "rows", "total_validations")


def zdc_granularity_match(rail_counts: DataFrame, stops: DataFrame, interchanges: DataFrame) -> DataFrame:
    """Per period and key origin, how many rail rows match stops only, interchanges only, both or neither."""
    per_key = (
        rail_counts.where(F.col("point_id").isNotNull())
        .groupBy("period_label", "key_origin", "point_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    stop_ids = stops.select(F.col("id").alias("point_id"), F.lit(True).alias("_s")).distinct()
    ich_ids = interchanges.select(F.col("id").alias("point_id"), F.lit(True).alias("_i")).distinct()
    tagged = lookup_join(lookup_join(per_key, stop_ids, "point_id", "left"), ich_ids, "point_id", "left")
    s = F.coalesce("_s", F.lit(False))
    i = F.coalesce("_i", F.lit(False))
    n = F.col("_n")
    return tagged.groupBy("period_label", "key_origin").agg(
        F.sum(n).cast("bigint").alias("rows"),
        F.sum(F.when(s & ~i, n).otherwise(0)).cast("bigint").alias("as_stop_only"),
        F.sum(F.when(~s & i, n).otherwise(0)).cast("bigint").alias("as_interchange_only"),
        F.sum(F.when(s & i, n).otherwise(0)).cast("bigint").alias("as_both"),
        F.sum(F.when(~s & ~i, n).otherwise(0)).cast("bigint").alias("as_neither"),
    )


def kpi_stop_area_monthly(fact: DataFrame, stops: DataFrame, stop_areas: DataFrame) -> DataFrame:
    """Monthly rail validations per stop area (and its interchange), for stop-level keys.

    Facts are reduced to one row per (month, stop) before the register joins,
    so only stop-level partial sums meet the two small dimensions.
    """
    per_stop = (
        fact.where((F.col("network_mode") == F.lit(V.RAIL)) & (F.col("key_origin") == F.lit(V.ORIGIN_STOP)))
        .groupBy(month_start("day").alias("month"), F.col("point_id").alias("stop_id"))
        .agg(total_validations(), suppressed_rows())
    )
    located = lookup_join(per_stop, stops.select(F.col("id").alias("stop_id"), "stop_area_id"), "stop_id", "inner")
    areas = stop_areas.select(F.col("id").alias("stop_area_id"), F.col("name").alias("stop_area_name"), "interchange_id")
    located = lookup_join(located, areas, "stop_area_id", "left")
    return located.groupBy("month", "stop_area_id", "stop_area_name", "interchange_id").agg(
        F.sum("total_validations").cast("bigint").alias("total_validations"),
        F.sum("suppressed_rows").cast("bigint").alias("suppressed_rows"),
        F.count(F.lit(1)).alias("stops"),
    )


def suppression_rate_by_stop(rail_counts: DataFrame) -> DataFrame:
    """Share of count rows withheld below five per stop key and fare category.

    A high rate marks where published totals understate ridership most.
    """
    return (
        rail_counts.where(F.col("point_id").isNotNull())
        .groupBy("point_id", "fare_category")
        .agg(F.count(F.lit(1)).alias("rows"), suppressed_rows(), total_validations())
        .withColumn("suppressed_share", (F.col("suppressed_rows") / F.col("rows")).cast("double"))
    )


def kpi_interchange_monthly(fact: DataFrame, stops: DataFrame, stop_areas: DataFrame, interchanges: DataFrame) -> DataFrame:
    """Monthly rail validations per interchange, keeping the two key origins apart.

    from_stops rolls stop-level keys up through their stop area; from_interchange_keys
    counts keys tagged as interchanges that name an existing interchange.  The
    two are not merged into one figure, since whether a renamed key names a
    stop or an interchange is not settled.
    """
    rail = fact.where(F.col("network_mode") == F.lit(V.RAIL))
    per_stop = (
        rail.where(F.col("key_origin") == F.lit(V.ORIGIN_STOP))
        .groupBy(month_start("day").alias("month"), F.col("point_id").alias("stop_id"))
        .agg(total_validations("from_stops"))
    )
    located = lookup_join(per_stop, stops.select(F.col("id").alias("stop_id"), "stop_area_id"), "stop_id", "inner")
    located = lookup_join(located, stop_areas.select(F.col("id").alias("stop_area_id"), "interchange_id"), "stop_area_id", "inner")
    by_stops = located.where(F.col("interchange_id").isNotNull()).groupBy("month", "interchange_id").agg(
        F.sum("from_stops").cast("bigint").alias("from_stops")
    )
    known = interchanges.select(F.col("id").alias("interchange_id")).distinct()
    by_keys = lookup_join(
        rail.where(F.col("key_origin") == F.lit(V.ORIGIN_INTERCHANGE))
        .groupBy(month_start("day").alias("month"), F.col("point_id").alias("interchange_id"))
        .agg(total_validations("from_interchange_keys")),
        known, "interchange_id", "inner",
    )
    # rows without a day form one NULL month, so the month is matched NULL-safe
    s = by_stops.alias("s")
    k = by_keys.alias("k")
    cond = F.col("s.month").eqNullSafe(F.col("k.month")) & (F.col("s.interchange_id") == F.col("k.interchange_id"))
    out = s.join(k, cond, "full_outer")
    return out.select(
        F.coalesce(F.col("s.month"), F.col("k.month")).alias("month"),
        F.coalesce(F.col("s.interchange_id"), F.col("k.interchange_id")).alias("interchange_id"),
        F.coalesce(F.col("s.from_stops"), F.lit(0)).cast("bigint").alias("from_stops"),
        F.coalesce(F.col("k.from_interchange_keys"), F.lit(0)).cast("bigint").alias("from_interchange_keys"),
    )


WEEKS_A_YEAR = 52


def weekday_profile_by_stop(rail_counts: DataFrame, last_day: str | None = None) -> DataFrame:
    """Validations per rail stop key and weekday (1 is Sunday) over the 52 weeks that end with ``last_day``.

    The default is the latest day of the input.  Every key found in those weeks
    has seven rows; days without rows count as zero in the mean.
    """
    last = F.lit(last_day).cast("date") if last_day else rail_counts.agg(F.max("day")).scalar()
    year = rail_counts.where(F.col("point_id").isNotNull() & (F.col("day") <= last) & (F.col("day") > F.date_sub(last, 7 * WEEKS_A_YEAR)))
    daily = year.groupBy("point_id", "day").agg(
        F.sum(F.coalesce("validations", F.lit(0))).alias("total"), F.count_if("is_suppressed").alias("suppressed")
    )

    def on(weekday: int, value) -> Column:
        return F.coalesce(F.sum(F.when(F.dayofweek("day") == weekday, value)), F.lit(0)).cast("bigint")

    weekdays = F.array(*(
        F.struct(
            F.lit(k).alias("weekday"), on(k, F.col("total")).alias("total_validations"),
            on(k, F.col("suppressed")).alias("suppressed_rows"), on(k, F.lit(1)).alias("days"),
        )
        for k in range(1, 8)
    ))
    rows = daily.groupBy("point_id").agg(weekdays.alias("weekdays")).select("point_id", F.inline("weekdays"))
    return rows.withColumn("mean_validations", F.col("total_validations") / WEEKS_A_YEAR)


def town_yearly_report(rail_counts: DataFrame, points: DataFrame) -> DataFrame:
    """Rail validations per town and year, with change, share of the region and busiest point.

    A key matches a point of its own granularity only, so no row counts twice.
    Rows are summed per point and year before they meet the dimension.  Ties
    for the busiest point go to the smallest id.
    """
    yearly = rail_counts.where("day is not null").groupBy(
        F.col("point_id").alias("id"), F.col("key_origin").alias("granularity"), F.year("day").alias("year")
    ).agg(F.sum(F.coalesce("validations", F.lit(0))).cast("bigint").alias("total"))
    busiest = F.min_by(F.struct("id", "name", "total"), F.struct(-F.col("total"), "id", "granularity"))
    towns = yearly.join(points, ["id", "granularity"]).groupBy("town_code", "year").agg(
        F.min("town").alias("town"), F.count("*").alias("active_points"), F.sum("total").alias("total_validations"), busiest.alias("busiest")
    )
    before = F.sum("total_validations").over(Window.partitionBy("town_code").orderBy("year").rangeBetween(-1, -1))
    region = F.sum("total_validations").over(Window.partitionBy("year"))
    total = F.col("total_validations")
    return towns.select(
        "town_code", "year", "town", "active_points", "total_validations",
        F.when(before != 0, (total - before) / before).alias("change_ratio"), F.when(region != 0, total / region).alias("region_share"),
        F.col("busiest.id").alias("busiest_id"), F.col("busiest.name").alias("busiest_name"), F.col("busiest.total").alias("busiest_total"),
    )
