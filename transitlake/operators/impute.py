"""Estimates of privacy-suppressed counts (true value 0 to 4) from similar rows.

Counts of one (key, fare category, day class) are modelled as Poisson with a
rate fitted by expectation-maximisation on the censored data: observed counts
enter as they are, a suppressed count as its expected value below five under
the current rate.  A group with too few observed counts borrows the rate of
the key and fare, then of the mode, fare and day class.  A row without a key,
fare or day borrows the rate of the broader groups whose fields it has, at
last that of its mode.  Every suppressed row gets the expected value below five under its group's rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake import values as V
from transitlake.session import run_folder

EM_ROUNDS = 30
FACT_COLUMNS = ("network_mode", "day", "point_id", "line_group_id", "fare_category", "validations", "is_suppressed")


def expected_below_five(rate: Column) -> Column:
    """E[X | X < 5] for X ~ Poisson(rate): sum x p(x) / sum p(x) over x = 0..4."""
    r = rate
    weights = [F.lit(1.0), r, r * r / 2, r * r * r / 6, r * r * r * r / 24]
    num = weights[1] + 2 * weights[2] + 3 * weights[3] + 4 * weights[4]
    den = weights[0] + weights[1] + weights[2] + weights[3] + weights[4]
    return num / den


def _fitted_rate(observed_sum: Column, observed_n: Column, suppressed_n: Column) -> Column:
    start = F.when(observed_n > 0, observed_sum / observed_n).otherwise(F.lit(2.0))

    def step(rate, _):
        return F.try_divide(observed_sum + suppressed_n * expected_below_five(rate), observed_n + suppressed_n)

    return F.aggregate(F.sequence(F.lit(1), F.lit(EM_ROUNDS)), start.cast("double"), step)


def stored_fact(fact: DataFrame) -> DataFrame:
    """All rows of the daily fact with the columns that estimates need, stored in the shared folder.

    Estimates pass over the fact more than once; a stored fact is conformed from the raw feeds only once.
    """
    path = run_folder(fact.sparkSession, "imputed-fact")
    narrow = fact.select(*FACT_COLUMNS)
    narrow.write.parquet(path)
    return fact.sparkSession.read.schema(narrow.schema).parquet(path)


def _keyed(fact: DataFrame) -> DataFrame:
    key = F.when(F.col("network_mode") == F.lit(V.RAIL), F.col("point_id")).otherwise(F.col("line_group_id"))
    day_class = F.when(F.dayofweek("day").isin(1, 7), F.lit("weekend")).when(F.col("day").isNotNull(), F.lit("weekday"))
    return fact.select("network_mode", "day", key.alias("key"), "fare_category", "validations", "is_suppressed",
                       day_class.alias("day_class"))


def _fine_stats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Observed sum, observed count and suppressed count per finest group (one pass over the rows)."""
    observed = F.col("validations").isNotNull()
    return rows.groupBy(*keys).agg(
        F.sum(F.when(observed, F.col("validations"))).cast("double").alias("_s"),
        F.count_if(observed).alias("_n"),
        F.count_if(F.col("is_suppressed")).alias("_k"),
    )


def _level(stats: DataFrame, keys: list[str], tag: str) -> DataFrame:
    """Fitted rate per group of ``keys`` without a NULL; sums and counts of finer groups add up exactly."""
    rolled = stats.dropna(subset=keys).groupBy(*keys).agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"), F.sum("_k").alias("_k"))
    return rolled.select(
        *keys, F.col("_n").alias(f"n_{tag}"),
        _fitted_rate(F.coalesce("_s", F.lit(0.0)), F.col("_n"), F.col("_k")).alias(f"rate_{tag}"),
    )


def impute_suppressed_counts(fact: DataFrame, min_observed: int = 5) -> DataFrame:
    """One row per suppressed count with its estimated value, the rate used and where it came from.

    The statistics of the finest groups are stored once, in the shared folder, and
    all broader levels add them up, so the fact is not aggregated again for each level.
    """
    rows = _keyed(fact)
    fine = ["network_mode", "key", "fare_category", "day_class"]
    mid = ["network_mode", "key", "fare_category"]
    broad = ["network_mode", "fare_category", "day_class"]
    stats = _fine_stats(rows, fine)
    path = run_folder(fact.sparkSession, "imputed-groups")
    stats.write.parquet(path)
    stats = fact.sparkSession.read.schema(stats.schema).parquet(path)
    groups = stats.where("_k > 0").select(*fine)
    # adaptive execution measures the levels at run time and broadcasts them when they are small
    levels = {"fine": fine, "mid": mid, "broad": broad, "fare": ["network_mode", "fare_category"],
              "day": ["network_mode", "day_class"], "mode": ["network_mode"]}
    for tag, keys in levels.items():
        groups = groups.join(_level(stats, keys, tag), keys, "left")

    def enough(tag: str) -> Column:
        return F.coalesce(F.col(f"n_{tag}"), F.lit(0)) >= min_observed

    def pick(fine_value: Column, mid_value: Column, *broader: tuple[str, Column]) -> Column:
        return F.when(enough("fine"), fine_value).when(enough("mid"), mid_value).otherwise(
            F.coalesce(*[F.when(F.col(f"rate_{tag}").isNotNull(), value) for tag, value in broader])
        )

    rate = pick(F.col("rate_fine"), F.col("rate_mid"), *[(tag, F.col(f"rate_{tag}")) for tag in ("broad", "fare", "day", "mode")])
    source = pick(F.lit("key_fare_dayclass"), F.lit("key_fare"), ("broad", F.lit("mode_fare_dayclass")),
                  ("fare", F.lit("mode_fare")), ("day", F.lit("mode_dayclass")), ("mode", F.lit("mode")))
    chosen = groups.select(*[F.col(c).alias(f"_{c}") for c in fine], rate.alias("rate"), source.alias("estimated_from"))
    suppressed = rows.where(F.col("is_suppressed"))
    same_group = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in fine]
    out = suppressed.join(chosen, same_group, "inner")
    return out.select(
        "network_mode", "day", "key", "fare_category", "day_class", "rate",
        expected_below_five(F.col("rate")).alias("estimated_validations"), "estimated_from",
    )


def imputed_monthly_by_mode(fact: DataFrame, estimates: DataFrame) -> DataFrame:
    """Monthly validations per mode with each withheld count replaced by its estimate.

    observed_total counts withheld values as 0 (the published lower bound);
    estimated_total adds the estimates of all suppressed rows.  Rows without a
    day make up a month of their own, NULL.
    """
    from transitlake.functions import month_start

    observed = fact.groupBy(month_start("day").alias("month"), "network_mode").agg(
        F.sum(F.coalesce(F.col("validations"), F.lit(0))).cast("bigint").alias("observed_total"),
        F.count_if(F.col("is_suppressed")).alias("suppressed_rows"),
    )
    imputed = estimates.groupBy(month_start("day").alias("_month"), F.col("network_mode").alias("_mode")).agg(
        F.sum("estimated_validations").alias("imputed_suppressed"), F.count(F.lit(1)).alias("estimated_rows")
    )
    same_month = F.col("month").eqNullSafe(F.col("_month")) & F.col("network_mode").eqNullSafe(F.col("_mode"))
    out = observed.join(imputed, same_month, "left")
    return out.select(
        "month", "network_mode", "observed_total", "suppressed_rows",
        F.coalesce("estimated_rows", F.lit(0)).cast("bigint").alias("estimated_rows"),
        F.coalesce("imputed_suppressed", F.lit(0.0)).alias("imputed_suppressed"),
        (F.col("observed_total") + F.coalesce("imputed_suppressed", F.lit(0.0))).alias("estimated_total"),
    )
