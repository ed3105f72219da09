"""Daily validation forecasts for the next quarter, per rail stop key and line group.

The model is seasonal: the mean daily total of the same quarter one year
earlier, scaled by the year-over-year trend of the key, times a day-of-week
factor from the last year.  The trend compares days that both years cover, and
keys with few validations on them follow the trend of their network.  Keys without last year's quarter fall back to
their mean over the last 91 days.  All statistics are grouped aggregates over
daily totals; the forecast days are generated per key row, so no key's
history is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake import values as V
from transitlake.operators.kpis import total_validations

#: Validations a year earlier at which a key's own trend counts as much as its network's.
TREND_VALIDATIONS = 500


def daily_key_totals(fact: DataFrame) -> DataFrame:
    """(network_mode, key, day, total) over rows with a day and a key, NULL counts as 0."""
    key = F.when(F.col("network_mode") == F.lit(V.RAIL), F.col("point_id")).otherwise(F.col("line_group_id"))
    return (
        fact.select("network_mode", key.alias("key"), "day", "validations")
        .where(F.col("day").isNotNull() & F.col("key").isNotNull())
        .groupBy("network_mode", "key", "day")
        .agg(total_validations("total"))
    )


def next_quarter_start(fact: DataFrame):
    """First day of the quarter after the latest service day."""
    last = fact.agg(F.max("day")).first()[0]
    return None if last is None else F.add_months(F.trunc(F.lit(last), "quarter"), 3)


def yearly_trends(daily: DataFrame, start) -> DataFrame:
    """(network_mode, key, trend): the year before ``start`` against the days 52 weeks earlier, where both have a total."""
    earlier = daily.select("network_mode", "key", F.date_add("day", 364).alias("day"), F.col("total").alias("before"))
    both = daily.where(F.col("day") >= F.add_months(start, -12)).join(earlier, ["network_mode", "key", "day"])
    sums = both.groupBy("network_mode", "key").agg(F.sum("total").alias("now"), F.sum("before").alias("before"))
    network = sums.groupBy("network_mode").agg(
        F.coalesce(F.try_divide(F.sum("now"), F.sum("before")), F.lit(1.0)).alias("network_trend")
    )
    trend = (F.col("now") + TREND_VALIDATIONS * F.col("network_trend")) / (F.col("before") + TREND_VALIDATIONS)
    keys = daily.select("network_mode", "key").distinct().join(sums, ["network_mode", "key"], "left")
    return keys.join(network, "network_mode", "left").select(
        "network_mode", "key", F.coalesce(trend, "network_trend", F.lit(1.0)).alias("trend")
    )


def forecast_daily_validations(fact: DataFrame, horizon_start=None) -> DataFrame:
    """Forecast each key's daily validations over the quarter starting at ``horizon_start``.

    Only history before ``horizon_start`` is used, so the same job backtests
    on a past quarter.  Default horizon: the quarter after the latest day.
    """
    start = F.lit(horizon_start).cast("date") if horizon_start is not None else next_quarter_start(fact)
    if start is None:
        return fact.sparkSession.createDataFrame(
            [], "network_mode string, key string, day date, forecast_validations double, method string"
        )
    end = F.date_sub(F.add_months(start, 3), 1)
    daily = daily_key_totals(fact).where(F.col("day") < start)
    last_year = (F.col("day") >= F.add_months(start, -12)) & (F.col("day") < start)
    same_quarter = (F.col("day") >= F.add_months(start, -12)) & (F.col("day") < F.add_months(start, -9))
    recent = F.col("day") >= F.date_sub(start, 91)
    stats = daily.groupBy("network_mode", "key").agg(
        F.avg(F.when(same_quarter, F.col("total"))).alias("quarter_mean"),
        F.avg(F.when(last_year, F.col("total"))).alias("year_mean"),
        F.avg(F.when(recent, F.col("total"))).alias("recent_mean"),
        F.avg("total").alias("all_mean"),
    ).join(yearly_trends(daily, start), ["network_mode", "key"])
    weekday = (
        daily.where(last_year).groupBy("network_mode", "key", F.dayofweek("day").alias("weekday"))
        .agg(F.avg("total").alias("weekday_mean"))
    )
    base = (
        F.when(F.col("quarter_mean").isNotNull(), F.col("quarter_mean") * F.col("trend"))
        .when(F.col("recent_mean").isNotNull(), F.col("recent_mean"))
        .otherwise(F.col("all_mean"))
    )
    method = (
        F.when(F.col("quarter_mean").isNotNull(), F.lit("same_quarter_last_year_x_trend"))
        .when(F.col("recent_mean").isNotNull(), F.lit("last_91_days_mean"))
        .otherwise(F.lit("history_mean"))
    )
    keys = stats.select("network_mode", "key", base.alias("base"), "year_mean", method.alias("method"))
    days = keys.select("*", F.explode(F.sequence(start, end)).alias("day")).withColumn("weekday", F.dayofweek("day"))
    joined = days.join(weekday, ["network_mode", "key", "weekday"], "left")
    factor = F.when(
        F.col("weekday_mean").isNotNull() & (F.col("year_mean") > 0), F.col("weekday_mean") / F.col("year_mean")
    ).otherwise(F.lit(1.0))
    return joined.select(
        "network_mode", "key", "day", (F.col("base") * factor).cast("double").alias("forecast_validations"), "method"
    )
