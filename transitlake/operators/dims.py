"""Dimensions of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake import values as V
from transitlake.functions import trim_spaces
from transitlake.operators.register import keep_first

DIM_LINE_GROUP_COLUMNS = (
    "line_group_id", "example_line_id", "name", "short_name", "mode", "submode", "operator_id",
    "network_name", "status",
)


def dim_stop_or_interchange(stops: DataFrame, interchanges: DataFrame) -> DataFrame:
    """Conformed stops and interchanges under one point dimension with a granularity tag.

    Both sets are kept whole, so an id may appear at both granularities;
    (id, granularity) is the key.
    """
    s = stops.select(
        "id", "name", "town", "town_code", "mode", "fare_zone", "x_lambert93", "y_lambert93",
        F.lit(V.GRANULARITY_STOP).alias("granularity"),
    )
    i = interchanges.select(
        "id", "name", "town", "town_code", F.col("dominant_mode").alias("mode"),
        F.lit(None).cast("string").alias("fare_zone"),
        F.col("x_centroid").alias("x_lambert93"), F.col("y_centroid").alias("y_lambert93"),
        F.lit(V.GRANULARITY_INTERCHANGE).alias("granularity"),
    )
    return s.unionByName(i)


def dim_line_group(lines: DataFrame) -> DataFrame:
    """One row per line group, described whole by its line with the smallest id."""
    grouped = lines.where(F.col("line_group_id").isNotNull())
    best = keep_first(grouped, ["line_group_id"], [F.col("id").asc_nulls_last()])
    return best.select(
        "line_group_id", F.col("id").alias("example_line_id"), "name", "short_name", "mode", "submode",
        "operator_id", "network_name", "status",
    )


def dim_calendar(spark: SparkSession, start: str = V.CALENDAR_START, end: str | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (default: today + 365 days).

    weekday is 1 for Sunday to 7 for Saturday; weekday_name is in English.
    """
    stop = F.lit(end).cast("date") if end else F.date_add(F.current_date(), 365)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), stop, F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    return calendar_attributes(days)


def calendar_attributes(days: DataFrame) -> DataFrame:
    """Year, month, weekday (1 is Sunday), weekday name and weekend flag of a ``day`` column."""
    weekday = F.dayofweek("day")
    return days.select(
        "day",
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        weekday.alias("weekday"),
        F.date_format("day", "EEEE").alias("weekday_name"),
        weekday.isin(1, 7).alias("is_weekend"),
    )


def calendar_between(days: DataFrame) -> DataFrame:
    """Calendar covering every day from the earliest to the latest ``day`` of the input.

    The bounds are one aggregate row; the days are generated from it, so no
    fact row travels to build the dimension.
    """
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    return calendar_attributes(
        bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    )


def dim_fare_category(spark: SparkSession) -> DataFrame:
    """The seven fare categories with their descriptions."""
    return spark.createDataFrame(list(V.FARE_DESCRIPTIONS), "fare_category string, description string")



# Fixed-date public holidays in France, as (month, day, name).
FIXED_HOLIDAYS = (
    (1, 1, "Jour de l'an"), (5, 1, "Fête du travail"), (5, 8, "Victoire 1945"), (7, 14, "Fête nationale"),
    (8, 15, "Assomption"), (11, 1, "Toussaint"), (11, 11, "Armistice 1918"), (12, 25, "Noël"),
)
# Public holidays set relative to Easter Sunday, as (days after Easter, name).
EASTER_HOLIDAYS = ((1, "Lundi de Pâques"), (39, "Ascension"), (50, "Lundi de Pentecôte"))


def easter_sunday(year):
    """Gregorian Easter Sunday of an integer year column (anonymous Gregorian algorithm)."""
    y = year
    a = y % 19
    b = F.floor(y / 100)
    c = y % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    month = F.floor((h + l_ - 7 * m + 114) / 31)
    day = ((h + l_ - 7 * m + 114) % 31) + 1
    return F.make_date(y.cast("int"), month.cast("int"), day.cast("int"))


def public_holidays(days: DataFrame) -> DataFrame:
    """(day, holiday_name) of the French public holidays among the years of ``days``."""
    years = days.select(F.year("day").alias("year")).distinct()
    fixed = years.select(
        F.explode(F.array(*[
            F.struct(F.make_date("year", F.lit(m), F.lit(d)).alias("day"), F.lit(name).alias("holiday_name"))
            for m, d, name in FIXED_HOLIDAYS
        ])).alias("h")
    )
    easter = years.select(easter_sunday(F.col("year")).alias("easter")).select(
        F.explode(F.array(*[
            F.struct(F.date_add("easter", offset).alias("day"), F.lit(name).alias("holiday_name"))
            for offset, name in EASTER_HOLIDAYS
        ])).alias("h")
    )
    named = fixed.unionByName(easter).select("h.day", "h.holiday_name")
    # two holidays may fall on one day
    return named.groupBy("day").agg(F.array_join(F.array_sort(F.collect_set("holiday_name")), " / ").alias("holiday_name"))


def holiday_periods(periods: DataFrame, kind: str, zone: str | None = None) -> DataFrame:
    """(start, end, name) of the calendar periods of one kind, in one school zone if given.

    Periods that end before they start cover no day and are left out.
    """
    chosen = periods.where((F.upper(trim_spaces("kind")) == F.lit(kind)) & (F.col("start_date") <= F.col("end_date")))
    if zone is not None:
        chosen = chosen.where(F.upper(trim_spaces("zone")) == F.lit(zone))
    return chosen.select(F.col("start_date").alias("start"), F.col("end_date").alias("end"), "name")


def days_off(periods: DataFrame) -> DataFrame:
    """(day, holiday_name) of the public holidays and bridge days in supplied calendar periods."""
    both = holiday_periods(periods, V.PUBLIC_HOLIDAY).unionByName(holiday_periods(periods, V.BRIDGE_DAY))
    named = both.select(F.explode(F.sequence("start", "end")).alias("day"), "name")
    return named.groupBy("day").agg(F.array_join(F.array_sort(F.collect_set("name")), " / ").alias("holiday_name"))


def day_type_calendar(days: DataFrame, school_holidays: DataFrame | None = None, holidays: DataFrame | None = None) -> DataFrame:
    """Tag each day with its ridership day type.

    JOHV working day outside school holidays, SAHV Saturday outside school
    holidays, JOVS and SAVS the same within school holidays, DIJFP Sundays
    and public holidays.  ``school_holidays`` holds (start, end) date ranges,
    both inclusive; without it no day is in school holidays.  ``holidays``
    (day, holiday_name) replaces the French public holidays.
    """
    cal = calendar_attributes(days.select("day").distinct())
    tagged = cal.join(public_holidays(cal) if holidays is None else holidays, "day", "left")
    if school_holidays is not None:
        vacation_days = school_holidays.select(F.explode(F.sequence("start", "end")).alias("day")).distinct()
        tagged = tagged.join(F.broadcast(vacation_days.withColumn("_school", F.lit(True))), "day", "left")
    else:
        tagged = tagged.withColumn("_school", F.lit(None).cast("boolean"))
    school = F.coalesce(F.col("_school"), F.lit(False))
    public = F.col("holiday_name").isNotNull()
    day_type = (
        F.when(public | (F.col("weekday") == 1), F.lit("DIJFP"))
        .when(F.col("weekday") == 7, F.when(school, F.lit("SAVS")).otherwise(F.lit("SAHV")))
        .otherwise(F.when(school, F.lit("JOVS")).otherwise(F.lit("JOHV")))
    )
    return tagged.select(
        "day", "year", "weekday", "weekday_name", day_type.alias("day_type"), public.alias("is_public_holiday"),
        "holiday_name", school.alias("is_school_holiday"),
    )
