"""Data-quality reports over the landing, raw and conformed layers.

Each report is a single aggregation pass (plus, where needed, a join to a
checked, broadcast lookup), returned as a DataFrame instead of printed, so a
job can store it, alert on it or fail on it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake import values as V
from transitlake.functions import canonical_fare, is_blank, is_known_fare, period_end
from transitlake.operators.joins import dealt_by_value, lookup_join
from transitlake.operators.manifest import classify_landed_files


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def audit_freshness(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and latest ingestion time of each raw snapshot table, one row per table."""
    return _union_all([
        df.agg(F.count(F.lit(1)).alias("rows"), F.max("ingested_at").alias("latest_ingested_at"))
        .select(F.lit(name).alias("table_name"), "rows", "latest_ingested_at")
        for name, df in snapshots.items()
    ])


class NullKeysFound(RuntimeError):
    """Raised by :func:`audit_null_keys` when asked to fail on NULL keys."""


def audit_null_keys(conformed: Mapping[str, tuple[DataFrame, str]], fail: bool = False) -> DataFrame:
    """NULL join keys per conformed feed; a non-zero count reveals an alias the load does not know.

    ``conformed`` maps a table name to (DataFrame, key column).  Status is
    'OK' at zero, else 'A INVESTIGUER'.  The report does not fail the job
    unless ``fail`` is set, in which case it is evaluated and any NULL key raises.
    """
    frames = []
    for name, (df, key) in conformed.items():
        frames.append(
            df.agg(F.count_if(F.col(key).isNull()).alias("null_keys")).select(
                F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "null_keys",
                F.when(F.col("null_keys") == 0, F.lit(V.STATUS_OK)).otherwise(F.lit(V.STATUS_INVESTIGATE)).alias("status"),
            )
        )
    report = _union_all(frames)
    if fail:
        bad = [tuple(r) for r in report.where(F.col("null_keys") > 0).collect()]
        if bad:
            raise NullKeysFound(f"NULL join keys found: {bad}")
    return report


def audit_period_coverage(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Raw rows and files per feed and period label, sorted by feed then label as text.

    ``raw_feeds`` maps a feed name to its raw rows with lineage (period_label, file_id).
    """
    frames = [
        df.groupBy("period_label").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("file_id").alias("files"))
        .select(F.lit(feed).alias("feed"), "period_label", "rows", "files")
        for feed, df in raw_feeds.items()
    ]
    return _union_all(frames).orderBy("feed", "period_label")


REASON_ORDER = ("bad_day", "missing_count", "bad_count", "no_key", "unknown_fare")


def validate_count_rows(conformed_with_raw: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Count rows that fail validation, each with every reason, for a side table.

    ``conformed_with_raw`` maps a feed to (conformed counts carrying raw_jour,
    raw_nb_vald and raw_categorie_titre, key column).  Conformed tables keep
    these rows; this report lists them for review.
    """
    frames = []
    for feed, (df, key) in conformed_with_raw.items():
        checks: list[tuple[str, Column]] = [
            ("bad_day", F.col("day").isNull()),
            ("missing_count", F.col("raw_nb_vald").isNull()),
            ("bad_count", F.col("raw_nb_vald").isNotNull() & ~F.col("is_suppressed") & F.col("validations").isNull()),
            ("no_key", F.col(key).isNull()),
            ("unknown_fare", ~is_known_fare("fare_category")),
        ]
        reasons = F.filter(
            F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull()
        )
        frames.append(
            df.select(
                F.lit(feed).alias("feed"), "source_file", F.col("raw_jour").alias("jour"),
                F.col("raw_nb_vald").alias("nb_vald"), F.col("raw_categorie_titre").alias("categorie_titre"),
                F.col(key).alias("key"), reasons.alias("reasons"),
            ).where(F.size("reasons") > 0)
        )
    return _union_all(frames)


def schema_drift_report(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and filled rows of every source column per feed and period, in one pass per feed.

    A column is filled when it is neither NULL nor empty after trimming spaces;
    renamed keys, renamed shares and one-off columns show as columns filled in
    some periods only.
    """
    frames = []
    for feed, df in raw_feeds.items():
        columns = [c for c in df.columns if c not in ("file_id", "source_file", "period_label", "ingested_at")]
        agg = df.groupBy("period_label").agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(~is_blank(c)).alias(f"_f{i}") for i, c in enumerate(columns)],
        )
        long = agg.select(
            "period_label", "rows",
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_f{i}").alias("filled_rows"))
                for i, c in enumerate(columns)
            ])).alias("_c"),
        )
        frames.append(long.select(F.lit(feed).alias("feed"), "period_label", "_c.column_name", "rows", "_c.filled_rows"))
    return _union_all(frames)


def unknown_fare_labels(raw_counts: Mapping[str, DataFrame]) -> DataFrame:
    """Raw fare labels per feed with what they clean to, whether that is known, and row counts."""
    frames = []
    for feed, df in raw_counts.items():
        frames.append(
            df.groupBy(F.col("categorie_titre").alias("raw_label")).agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(feed).alias("feed"), "raw_label", canonical_fare("raw_label").alias("fare_category"),
                is_known_fare(canonical_fare("raw_label")).alias("known"), "rows",
            )
        )
    return _union_all(frames)


def duplicate_rows_report(raw_feeds: Mapping[str, DataFrame], landed: DataFrame) -> DataFrame:
    """Rows, distinct rows and same-name deliveries per accepted file of each raw feed.

    Distinct rows come from one grouping over all columns (NULLs equal).
    """
    accepted = (
        classify_landed_files(landed).where("accepted").select("file_id", F.col("file_name").alias("source_file"))
    )
    frames = []
    for feed, df in raw_feeds.items():
        distinct = dealt_by_value(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_file = distinct.groupBy("file_id").agg(
            F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        frames.append(
            lookup_join(per_file, accepted, "file_id", "inner").select(
                F.lit(feed).alias("feed"), "file_id", "source_file", "rows", "distinct_rows"
            )
        )
    out = _union_all(frames)
    same_name = F.count(F.lit(1)).over(Window.partitionBy("feed", "source_file"))
    return out.withColumn("same_name_files", same_name)


def reconcile_layer_totals(
    raw: Mapping[str, DataFrame], conformed: Mapping[str, DataFrame], fact: DataFrame
) -> DataFrame:
    """Rows and validations per network mode across the raw, conformed and fact layers.

    ``raw`` and ``conformed`` map a network mode to its raw rows of accepted
    files and its conformed counts.  Status is 'OK' when nothing was lost or invented.
    """
    total = F.sum(F.coalesce(F.col("validations"), F.lit(0))).cast("bigint")
    raw_rows = _union_all([
        df.agg(F.count(F.lit(1)).alias("raw_rows")).select(F.lit(mode).alias("network_mode"), "raw_rows")
        for mode, df in raw.items()
    ])
    conf = _union_all([
        df.agg(
            F.count(F.lit(1)).alias("conformed_rows"), total.alias("conformed_total"),
            F.count_if(F.col("is_suppressed")).alias("suppressed_rows"),
        ).select(F.lit(mode).alias("network_mode"), "conformed_rows", "conformed_total", "suppressed_rows")
        for mode, df in conformed.items()
    ])
    facts = fact.groupBy("network_mode").agg(F.count(F.lit(1)).alias("fact_rows"), total.alias("fact_total"))
    out = raw_rows.join(conf, "network_mode", "left").join(facts, "network_mode", "left")
    out = out.select(
        "network_mode", "raw_rows", F.coalesce("conformed_rows", F.lit(0)).alias("conformed_rows"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce("conformed_total", F.lit(0)).cast("bigint").alias("conformed_total"),
        F.coalesce("fact_total", F.lit(0)).cast("bigint").alias("fact_total"),
        F.coalesce("suppressed_rows", F.lit(0)).cast("bigint").alias("suppressed_rows"),
    )
    ok = (
        (F.col("raw_rows") == F.col("conformed_rows")) & (F.col("conformed_rows") == F.col("fact_rows"))
        & (F.col("conformed_total") == F.col("fact_total"))
    )
    return out.withColumn("status", F.when(ok, F.lit("OK")).otherwise(F.lit("MISMATCH")))


def late_delivery_report(landed: DataFrame, grace_days: int = 90) -> DataFrame:
    """Files, names, first and last delivery and late files per feed and period.

    A file is late when it landed at or after midnight of the period's last
    day plus ``grace_days + 1`` days.
    """
    files = classify_landed_files(landed).where("accepted").join(
        landed.select("file_id", "modified_at"), "file_id"
    )
    late_from = F.to_timestamp_ntz(F.date_add(period_end("period_label"), grace_days + 1).cast("string"))
    return files.groupBy("feed", "period_label").agg(
        F.count(F.lit(1)).alias("files"),
        F.countDistinct("file_name").alias("distinct_names"),
        F.min("modified_at").alias("first_delivery"),
        F.max("modified_at").alias("last_delivery"),
        F.count_if(F.col("modified_at") >= late_from).alias("late_files"),
    )


def grain_conflicts(fact: DataFrame) -> DataFrame:
    """Day, key and fare combinations reported more than once with different counts."""
    key = F.when(F.col("network_mode") == F.lit(V.RAIL), F.col("point_id")).otherwise(F.col("line_group_id"))
    keyed = fact.select("network_mode", "day", key.alias("key"), "fare_category", "validations", "is_suppressed").where(
        F.col("day").isNotNull() & F.col("key").isNotNull() & F.col("fare_category").isNotNull()
    )
    # first collapse repeats of the same value, then count values per combination
    values = keyed.groupBy("network_mode", "day", "key", "fare_category", "validations", "is_suppressed").agg(
        F.count(F.lit(1)).alias("_n")
    )
    out = values.groupBy("network_mode", "day", "key", "fare_category").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("validations").alias("min_validations"),
        F.max("validations").alias("max_validations"),
    )
    return out.where(F.col("distinct_values") > 1)
