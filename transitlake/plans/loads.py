"""Load jobs: landed files into raw feeds, register snapshots into raw tables, and the
two scheduled refreshes that rebuild the conformed layer and the star schema.

Jobs that write take an optional ``root``: the folder of the tables they keep
between runs.  Without it a new folder below the session's shared checkpoint
folder is used, which amounts to a first run on empty tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake import values as V
from transitlake.operators import dims, facts, feeds, register, reports
from transitlake.operators.joins import lookup_join
from transitlake.operators.manifest import accepted_files, classify_landed_files
from transitlake.plans.inputs import REGISTER_TABLES, Layers
from transitlake.plans.named import name_stored_tables
from transitlake.session import run_folder
from transitlake.sources.store import REPLACE, LedgerStore, Part, TableCatalog

RAW_FEEDS = "raw_feeds"
RAW_REGISTER = "raw_register"


def load_time() -> Column:
    """The present moment as a constant, the same for all rows of a load and in every time zone."""
    return F.lit(dt.datetime.now(dt.timezone.utc).isoformat()).cast("timestamp")


def feed_store(spark: SparkSession, root: str) -> LedgerStore:
    """Raw feed tables, one committed unit per source file name."""
    return LedgerStore(spark, f"{root}/{RAW_FEEDS}", unit_column="source_file").ensure()


def register_store(spark: SparkSession, root: str) -> LedgerStore:
    """Raw register tables, one committed unit per snapshot (ingestion time)."""
    return LedgerStore(spark, f"{root}/{RAW_REGISTER}", unit_column="ingested_at").ensure()


def _as_text(rows: DataFrame) -> DataFrame:
    keep = {"file_id", "ingested_at"}
    return rows.select(*[F.col(c) if c in keep else F.col(c).cast("string").alias(c) for c in rows.columns])


def _report(entries: DataFrame) -> DataFrame:
    return entries.select(F.col("table").alias("feed"), F.col("unit").alias("source_file"), "rows")


class RejectedFiles(RuntimeError):
    """Raised by a strict load when landed files cannot be loaded."""


def load_landed_files(
    store: LedgerStore, landed: DataFrame, feed_tables: Mapping[str, DataFrame], run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append rows of accepted files whose name is not loaded yet; returns rows per (feed, source_file).

    Files sharing a new name load together.  Every value stays text, and each
    row gains source_file, period_label and one ingested_at for the run.  All
    feeds commit together, so a run stopped partway leaves nothing visible and
    the next run loads every file whole.  A rerun with no new file returns no rows and
    changes nothing.  Files that cannot be loaded are skipped (see
    :func:`rejected_files`); with ``strict`` any such file stops the load
    before it writes anything.
    """
    spark = store.spark
    if strict:
        refused = [r.file_name for r in rejected_files(landed).select("file_name").collect()]
        if refused:
            raise RejectedFiles(f"files that cannot be loaded: {refused}")
    loaded = store.committed_units().select(F.col("unit").alias("source_file")).distinct()
    new_files = accepted_files(landed).join(loaded, "source_file", "left_anti")
    empty = spark.createDataFrame([], "feed string, source_file string, rows bigint")
    if new_files.isEmpty():
        return empty
    stamp = load_time()
    bound = landed.count()
    frames = {
        feed: _as_text(lookup_join(raw, new_files, "file_id", "inner", row_bound=bound).withColumn("ingested_at", stamp))
        for feed, raw in feed_tables.items()
    }
    return _report(store.run_entries(store.append(frames, run_id=run_id)))


def rejected_files(landed: DataFrame) -> DataFrame:
    """Landed files the load refuses (no period in the name, or not a text or Parquet file)."""
    return classify_landed_files(landed).where(~F.col("accepted")).select(
        "file_id", "file_name", "feed", "period_label", "file_kind",
        F.when(F.col("period_label").isNull(), F.lit("no period in file name")).otherwise(F.lit("not a data file")).alias("reason"),
    )


def ingest_landed_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load newly landed, accepted files of ``folder`` into the four raw feeds kept under ``root``."""
    layers = Layers(spark, folder)
    root = root or run_folder(spark, "ridership")
    return load_landed_files(feed_store(spark, root), layers.landed, {f: layers.raw(f) for f in V.FEEDS})


def current_deliveries(landed: DataFrame) -> DataFrame:
    """(source_file, file_id) of the newest accepted delivery of each file name (ties: largest id)."""
    files = classify_landed_files(landed).where("accepted").join(landed.select("file_id", "modified_at"), "file_id")
    w = Window.partitionBy("file_name").orderBy(F.col("modified_at").desc(), F.col("file_id").desc())
    return (
        files.withColumn("_r", F.row_number().over(w)).where("_r = 1")
        .select(F.col("file_name").alias("source_file"), "file_id", "period_label")
    )


def reload_current_deliveries(store: LedgerStore, landed: DataFrame, feed_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Replace the raw rows of every re-delivered (or not yet loaded) name by its newest delivery.

    Old rows and new rows change in one commit: the ledger entries of the
    reload supersede the older ones, including empty entries for feeds the
    newest delivery no longer fills.  Returns, per accepted name, the feed
    holding the current file's rows (NULL if none), its file_id and row count.
    """
    spark = store.spark
    current = current_deliveries(landed)
    deliveries = classify_landed_files(landed).where("accepted").groupBy(F.col("file_name").alias("source_file")).agg(
        F.count(F.lit(1)).alias("_deliveries")
    )
    loaded = store.committed_units().select(F.col("unit").alias("source_file")).distinct().withColumn("_loaded", F.lit(True))
    todo = (
        current.join(deliveries, "source_file").join(loaded, "source_file", "left")
        .where((F.col("_deliveries") > 1) | F.col("_loaded").isNull())
        .select("source_file", "file_id", "period_label")
    )
    if not todo.isEmpty():
        stamp = load_time()
        run_id = store.new_run_id()
        counts = []
        bound = landed.count()
        for feed, raw in feed_tables.items():
            rows = _as_text(lookup_join(raw, todo, "file_id", "inner", row_bound=bound).withColumn("ingested_at", stamp))
            store.stage(feed, rows, run_id)
            counts.append(store.staged_counts(feed, run_id))
        staged = counts[0]
        for c in counts[1:]:
            staged = staged.unionByName(c)
        names = todo.select(F.col("source_file").alias("unit"))
        previous = store.committed_units().join(names, "unit")
        tombstones = previous.join(staged.select("table", "unit"), ["table", "unit"], "left_anti").select(
            "table", "unit", F.lit(0).cast("bigint").alias("rows"), F.lit(None).cast("string").alias("run_path")
        )
        store.commit(staged.unionByName(tombstones), run_id, mode=REPLACE)
    per_file = None
    for feed, raw in feed_tables.items():
        c = raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("feed", F.lit(feed))
        per_file = c if per_file is None else per_file.unionByName(c)
    best = per_file.groupBy("file_id").agg(F.max_by(F.struct("feed", "rows"), "rows").alias("_b"))
    out = current.join(best, "file_id", "left")
    return out.select(
        "source_file", F.col("_b.feed").alias("feed"), "file_id",
        F.coalesce(F.col("_b.rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def reload_corrected_file(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the landed files, then replace each re-delivered name's rows by its newest delivery."""
    layers = Layers(spark, folder)
    root = root or run_folder(spark, "ridership")
    store = feed_store(spark, root)
    tables = {f: layers.raw(f) for f in V.FEEDS}
    load_landed_files(store, layers.landed, tables)
    return reload_current_deliveries(store, layers.landed, tables)


RAIL_COUNTS_PATH = "conformed/rail_counts"


def backfill_period(spark: SparkSession, folder: str, period_label: str | None = None, root: str | None = None) -> DataFrame:
    """Rebuild the stored conformed rail counts of one period, leaving every other period untouched.

    The table is the one :func:`refresh_ridership` keeps under ``root``; it is
    built first where it is missing.  The rebuilt period is written to a new
    folder and then put in force, so a stop leaves the old one. It becomes empty when
    the period has no rows any more.
    Without ``period_label`` the latest period is rebuilt.  An unknown period
    writes nothing.  Returns the period's rows.
    """
    layers = Layers(spark, folder)
    root = root or run_folder(spark, "backfill")
    catalog = TableCatalog(spark, root)
    if period_label is None:
        period_label = layers.rail_counts.agg(F.max("period_label")).first()[0]
    of_period, unit = F.col("period_label") == F.lit(period_label), f"period_label={period_label}"
    parts, rows = catalog.parts(RAIL_COUNTS_PATH), layers.rail_counts
    if not parts:
        catalog.publish(catalog.stage_parts(RAIL_COUNTS_PATH, rows, ["period_label"], period_units(layers.landed)))
    elif unit in parts or not rows.where(of_period).isEmpty():
        catalog.publish(catalog.stage_parts(RAIL_COUNTS_PATH, rows.where(of_period), ["period_label"], [unit]))
    stored = catalog.read(RAIL_COUNTS_PATH)
    return (rows if stored is None else stored).where(of_period).select(*feeds.RAIL_COUNT_COLUMNS)


def period_units(landed: DataFrame) -> list[str]:
    """The partition of every period that has accepted files."""
    return sorted(f"period_label={row[0]}" for row in accepted_files(landed).select("period_label").distinct().collect())


def changed_periods(store: LedgerStore, feed: str, landed: DataFrame, parts: Mapping[str, Part]) -> list[str]:
    """Partitions whose raw rows were committed after they were built, one for each period at most."""
    periods = accepted_files(landed).select(F.col("source_file").alias("unit"), "period_label").distinct()
    loaded = store.current().where(F.col("table") == feed).join(periods, "unit")
    latest = loaded.groupBy("period_label").agg(F.max("committed_at")).collect()
    units = {f"period_label={period}": at for period, at in latest}
    return sorted(unit for unit, at in units.items() if unit not in parts or parts[unit].committed_at < at)


def with_new_parts(catalog: TableCatalog, table: str, staged: list[tuple], columns: Sequence[str]) -> DataFrame | None:
    """A table partitioned by period as it will be once ``staged`` partitions are in force."""
    units = [unit for *_, unit in staged]
    held = catalog.read(table)
    frames = [] if held is None else [held.where(~F.concat(F.lit("period_label="), "period_label").isin(units)).select(*columns)]
    written = sorted(path for _, path, _, _ in staged if path)
    if written:
        base = written[0].rsplit("/", 1)[0]
        frames.append(catalog.spark.read.option("basePath", base).parquet(*written).select(*columns))
    return reduce(DataFrame.unionByName, frames) if frames else None


def load_register_snapshots(store: LedgerStore, snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Append every snapshot (rows sharing one ingested_at) not yet in its raw table.

    Rows are appended whole, types intact and repeats included.  The snapshot
    times of all tables come back in one small aggregate (one row per load);
    new snapshots are selected with a literal IN list, which reaches the scan.
    Returns one row per appended snapshot: table_name, ingested_at, rows.
    """
    spark = store.spark
    empty = spark.createDataFrame([], "table_name string, ingested_at timestamp_ntz, rows bigint")
    times = None
    for table, rows in snapshots.items():
        t = rows.select(F.lit(table).alias("table"), F.col("ingested_at").cast("string").alias("ingested_at")).distinct()
        times = t if times is None else times.unionByName(t)
    if times is None:
        return empty
    done = store.unit_keys()
    pending: dict[str, list] = {}
    for r in times.collect():
        if (r["table"], r["ingested_at"]) not in done:
            pending.setdefault(r["table"], []).append(r["ingested_at"])
    if not pending:
        return empty
    # the times travel as text, because a datetime literal would be read in the zone of the machine that plans the query
    frames = {
        table: snapshots[table].where(F.col("ingested_at").isin(*(F.lit(t).cast(snapshots[table].schema["ingested_at"].dataType) for t in stamps)))
        for table, stamps in pending.items()
    }
    run_id = store.append(frames)
    return store.run_entries(run_id).select(
        F.col("table").alias("table_name"), F.col("unit").cast("timestamp_ntz").alias("ingested_at"), "rows"
    )


def ingest_register_snapshots(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append the register snapshots of ``folder`` not yet loaded into the raw tables under ``root``."""
    layers = Layers(spark, folder)
    root = root or run_folder(spark, "register")
    return load_register_snapshots(register_store(spark, root), {t: layers.table(t) for t in REGISTER_TABLES})


REGISTER_OUTPUTS = (
    "operator_stops", "stops", "stop_areas", "interchanges", "lines", "operators",
    "dim_stop_or_interchange", "dim_line_group", "dim_operator", "dim_calendar", "dim_fare_category",
)


def refresh_register(spark: SparkSession, folder: str, root: str | None = None, database: str | None = None) -> DataFrame:
    """Daily register refresh: append new snapshots, then rebuild conformed tables and dimensions.

    Every table is replaced in full with its schema; the returned report has
    the rows written per table, and all of them can be read by name in
    ``database``.  A freshness report of the raw tables is stored beside them.  A second run on the same snapshots appends nothing
    and writes the same counts.
    """
    layers = Layers(spark, folder)
    root = root or run_folder(spark, "register")
    store = register_store(spark, root)
    load_register_snapshots(store, {t: layers.table(t) for t in REGISTER_TABLES})
    raw = {t: store.read(t) for t in REGISTER_TABLES}
    built: dict[str, DataFrame] = {
        "operator_stops": register.conform_operator_stops(raw["quay_snapshots"]),
        "stops": register.conform_stops(raw["stop_snapshots"]),
        "stop_areas": register.conform_stop_areas(raw["stop_area_snapshots"]),
        "interchanges": register.conform_interchanges(raw["interchange_snapshots"]),
        "lines": register.conform_lines(raw["line_snapshots"]),
        "operators": register.dim_operator(raw["operator_snapshots"]),
    }
    catalog = TableCatalog(spark, root)
    staged = {}
    for name, df in built.items():
        staged[name] = catalog.stage(f"conformed/{name}", df)
    stored = {name: spark.read.parquet(staged[name][1]) for name in built}
    dimensions = {
        "dim_stop_or_interchange": dims.dim_stop_or_interchange(stored["stops"], stored["interchanges"]),
        "dim_line_group": dims.dim_line_group(stored["lines"]),
        "dim_operator": stored["operators"],
        "dim_calendar": dims.dim_calendar(spark),
        "dim_fare_category": dims.dim_fare_category(spark),
    }
    for name, df in dimensions.items():
        staged[name] = catalog.stage(f"dims/{name}", df)
    freshness = catalog.stage("reports/audit_freshness", reports.audit_freshness(raw))
    # every table of the refresh comes into force together
    catalog.publish([*staged.values(), freshness])
    name_stored_tables(spark, root, database)
    counts = {name: rows for name, (_, _, rows) in staged.items()}
    return spark.createDataFrame([(n, counts[n]) for n in REGISTER_OUTPUTS], "table_name string, rows bigint")


RIDERSHIP_OUTPUTS = (
    "raw_nb_fer", "raw_nb_surface", "raw_profil_fer", "raw_profil_surface", "rail_counts", "surface_counts",
    "rail_profile", "surface_profile", "fact_daily_validations", "fact_hourly_profile",
)


def refresh_ridership(spark: SparkSession, folder: str, root: str | None = None, database: str | None = None) -> DataFrame:
    """Quarterly ridership refresh: new files to raw feeds, conformed feeds, facts and KPI views.

    Only new accepted files are loaded, and only the periods that they belong to are
    built again, in the conformed feeds and in both facts (partitioned by network mode,
    then period); the files of other periods stay as they are. The three KPIs are
    published as lasting views over the stored tables. The stop dimension comes
    from the register refresh under the same root, and is built from the snapshots where
    it is missing. Reports of NULL keys, period coverage and rejected files are stored
    beside the tables. Running it again on the same inputs loads no file twice, writes
    no period and changes no count.
    """
    layers = Layers(spark, folder)
    root = root or run_folder(spark, "refresh")
    store = feed_store(spark, root)
    load_landed_files(store, layers.landed, {f: layers.raw(f) for f in V.FEEDS})
    raw = {f: store.read(f) for f in V.FEEDS}
    catalog, staged, conformed = TableCatalog(spark, root), {}, {}
    for feed, name in zip(V.FEEDS, RIDERSHIP_OUTPUTS[4:8], strict=True):
        table = f"conformed/{name}"
        changed = changed_periods(store, feed, layers.landed, catalog.parts(table))
        rows = feeds.CONFORMERS[feed](layers.raw_with_lineage(feed).limit(0) if raw[feed] is None else raw[feed])
        built = rows.where(F.concat(F.lit("period_label="), "period_label").isin(changed))
        staged[table] = catalog.stage_parts(table, built, ["period_label"], changed) if changed else []
        whole = with_new_parts(catalog, table, staged[table], rows.columns)
        conformed[name] = rows.limit(0) if whole is None else whole
    for name, build, sources in (
        ("fact_daily_validations", facts.fact_daily_validations, ("rail_counts", "surface_counts")),
        ("fact_hourly_profile", facts.fact_hourly_profile, ("rail_profile", "surface_profile")),
    ):
        table, changed = f"facts/{name}", []
        held = catalog.parts(table)
        for mode, source in zip((V.RAIL, V.SURFACE), sources, strict=True):
            new = {unit for *_, unit in staged[f"conformed/{source}"]}
            for unit, part in catalog.parts(f"conformed/{source}").items():
                of_fact = held.get(f"network_mode={mode}/{unit}")
                if of_fact is None or of_fact.committed_at < part.committed_at:
                    new.add(unit)
            changed += [f"network_mode={mode}/{unit}" for unit in sorted(new)]
        if changed:
            rows = build(*(conformed[source] for source in sources), keep=["period_label"])
            unit = F.concat(F.lit("network_mode="), "network_mode", F.lit("/period_label="), "period_label")
            staged[table] = catalog.stage_parts(table, rows.where(unit.isin(changed)), ["network_mode", "period_label"], changed)
    extra = []
    if catalog.path("dims/dim_stop_or_interchange") is None:
        extra.append(catalog.stage("dims/dim_stop_or_interchange", dims.dim_stop_or_interchange(layers.stops, layers.interchanges)))
    extra.append(catalog.stage("reports/audit_null_keys", reports.audit_null_keys({
        "rail_counts": (conformed["rail_counts"], "point_id"),
        "surface_counts": (conformed["surface_counts"], "line_group_id"),
        "rail_profile": (conformed["rail_profile"], "point_id"),
        "surface_profile": (conformed["surface_profile"], "line_group_id"),
    })))
    extra.append(catalog.stage("reports/audit_period_coverage",
                               reports.audit_period_coverage({f: raw[f] for f in V.FEEDS if raw[f] is not None})))
    extra.append(catalog.stage("reports/rejected_files", rejected_files(layers.landed)))
    # every table of the refresh comes into force together, then the names and views follow
    catalog.publish([*(part for parts in staged.values() for part in parts), *extra])
    name_stored_tables(spark, root, database)
    counts = {name: store.committed_rows(feed) for feed, name in zip(V.FEEDS, RIDERSHIP_OUTPUTS[:4], strict=True)}
    for layer, names in (("conformed", RIDERSHIP_OUTPUTS[4:8]), ("facts", RIDERSHIP_OUTPUTS[8:])):
        counts |= {name: sum(part.rows for part in catalog.parts(f"{layer}/{name}").values()) for name in names}
    return spark.createDataFrame([(n, counts[n]) for n in RIDERSHIP_OUTPUTS], "table_name string, rows bigint")
