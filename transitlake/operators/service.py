"""Service offered against ridership, per bus or tram line and period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions import period_end, trim_spaces
from transitlake.operators.joins import lookup_join
from transitlake.operators.kpis import total_validations
from transitlake.operators.register import keep_first


def period_start(period_label):
    """First day of the half-year or quarter a label names."""
    p = F.col(period_label) if isinstance(period_label, str) else period_label
    return F.add_months(F.date_add(period_end(p), 1), F.when(F.substring(p, 5, 1) == F.lit("S"), -6).otherwise(-3))


def line_register_by_code(lines: DataFrame) -> DataFrame:
    """Latest register row per line code (the code surface feeds carry), with its validity range."""
    staged = lines.select(
        trim_spaces("privatecode").alias("line_code"), F.col("id_line").alias("line_id"),
        trim_spaces("name_line").alias("line_name"), F.col("valid_fromdate").alias("valid_from"),
        F.col("valid_todate").alias("valid_to"), F.col("ingested_at"),
    ).where(F.col("line_code").isNotNull())
    best = keep_first(staged, ["line_code"], [F.col("ingested_at").desc(), F.col("line_id").asc_nulls_last()])
    return best.drop("ingested_at")


def trips_run(scheduled_trips: DataFrame, day_types: DataFrame) -> DataFrame:
    """Trips that ran per line and period: each runs once on every day of its day type.

    ``day_types`` holds (period_label, day, day_type) for every day of the periods.
    """
    timetable = scheduled_trips.groupBy(
        trim_spaces("line_code").alias("line_code"), "period_label", F.upper(trim_spaces("day_type")).alias("day_type")
    ).agg(F.count("*").alias("daily"))
    days = day_types.groupBy("period_label", "day_type").agg(F.count("*").alias("days"))
    run = timetable.join(days, ["period_label", "day_type"])
    return run.groupBy("line_code", "period_label").agg(F.sum(F.col("daily") * F.col("days")).alias("trips"))


def days_of_periods(labels: DataFrame) -> DataFrame:
    """(period_label, day) for every day of the periods named in ``labels``."""
    days = F.sequence(period_start("period_label"), period_end(F.col("period_label")))
    return labels.select("period_label").distinct().select("period_label", F.explode(days).alias("day"))


def service_vs_ridership(surface_counts: DataFrame, lines: DataFrame, scheduled_trips: DataFrame | None = None) -> DataFrame:
    """Validations per line and period against the service the line offered.

    Service days are the days of the period inside the line's validity range
    in the register.  ``scheduled_trips`` (line_code, period_label, trips),
    when a timetable is supplied, adds trips and validations per trip.
    """
    per_line = (
        surface_counts.where(F.col("line_code").isNotNull())
        .groupBy("line_code", "period_label")
        .agg(total_validations(), F.countDistinct("day").alias("days_with_ridership"))
    )
    joined = lookup_join(per_line, line_register_by_code(lines), "line_code", "left")
    start = period_start("period_label")
    end = period_end("period_label")
    first = F.greatest(start, F.coalesce("valid_from", start))
    last = F.least(end, F.coalesce("valid_to", end))
    service_days = F.when(F.col("line_id").isNull(), F.lit(None)).otherwise(
        F.greatest(F.datediff(last, first) + 1, F.lit(0))
    )
    out = joined.withColumn("service_days", service_days.cast("int"))
    if scheduled_trips is not None:
        out = lookup_join(out, scheduled_trips.select("line_code", "period_label", "trips"), ["line_code", "period_label"], "left")
    else:
        out = out.withColumn("trips", F.lit(None).cast("bigint"))
    return out.select(
        "line_code", "line_id", "line_name", "period_label", "total_validations", "days_with_ridership",
        "service_days",
        F.when(F.col("service_days") > 0, F.col("total_validations") / F.col("service_days")).alias("validations_per_service_day"),
        F.col("trips").alias("scheduled_trips"),
        F.when(F.col("trips") > 0, F.col("total_validations") / F.col("trips")).alias("validations_per_trip"),
    )


def hourly_crowding_by_line(surface_counts: DataFrame, surface_profile: DataFrame, scheduled_trips: DataFrame, day_types: DataFrame) -> DataFrame:
    """Estimated validations per scheduled trip, per line, period, day type and hour band.

    The average day of a line is spread over the hours by its profile.  Hours
    without a trip keep their estimate, with 0 trips.  A departure past
    midnight (``25:10``) belongs to the hour it falls in.
    """
    key = ["line_code", "period_label", "day_type"]
    daily = (
        surface_counts.where("day is not null and line_code is not null")
        .groupBy("line_code", "period_label", "day").agg(total_validations("total"))
        .join(day_types.select("day", "day_type"), "day")
        .groupBy(*key).agg((F.sum("total") / F.count("*")).alias("avg_daily"))
    )
    shares = surface_profile.where("share is not null and hour_band is not null").groupBy(*key, "hour_band").agg(F.avg("share").alias("mean_share"))
    departure = F.when(F.col("departure").rlike(r"^[0-9]{1,2}:[0-9]{2}\z"), F.substring_index("departure", ":", 1).cast("int") % 24)
    trips = scheduled_trips.groupBy(
        trim_spaces("line_code").alias("line_code"), "period_label", F.upper(trim_spaces("day_type")).alias("day_type"), departure.alias("hour")
    ).agg(F.count("*").alias("trips"))
    hour = F.regexp_extract("hour_band", r"^([0-9]{1,2})H-", 1).try_cast("int")
    estimate = F.col("avg_daily") * F.col("mean_share") / 100
    return (
        daily.join(shares, key).withColumn("hour", hour).join(trips, [*key, "hour"], "left")
        .select(*key, "hour_band", "avg_daily", "mean_share", estimate.alias("estimated_validations"), F.coalesce("trips", F.lit(0)).alias("trips"))
        .withColumn("validations_per_trip", F.when(F.col("trips") > 0, F.col("estimated_validations") / F.col("trips")))
    )
