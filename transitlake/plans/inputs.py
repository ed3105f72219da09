"""Lazily built layers of one data folder, shared by the jobs and reports.

Nothing here runs a Spark job: each property is a DataFrame plan, and a
job composes the layers it needs so Catalyst sees the whole query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from transitlake import values as V
from transitlake.operators import dims, facts, feeds, kpis, manifest, register
from transitlake.sources import read_table

REGISTER_TABLES = (
    "quay_snapshots", "stop_snapshots", "stop_area_snapshots", "interchange_snapshots",
    "line_snapshots", "operator_snapshots",
)


class Layers:
    """Raw, conformed and star-schema layers computed from the landing tables of ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    # landing catalogue
    @cached_property
    def landed(self) -> DataFrame:
        return self.table("landed_files")

    @cached_property
    def landed_rows(self) -> int:
        """Rows of the landed-file catalogue, answered from Parquet metadata."""
        return self.landed.count()

    @cached_property
    def classified(self) -> DataFrame:
        return manifest.classify_landed_files(self.landed)

    def raw(self, feed: str) -> DataFrame:
        """Raw rows of a feed as loaded from the landing tables (every value text)."""
        return self.table(V.FEED_TABLES[feed])

    def raw_with_lineage(self, feed: str) -> DataFrame:
        """Raw rows of accepted files with their source file and period label."""
        return feeds.with_file_lineage(self.raw(feed), self.landed, self.landed_rows)

    # conformed feeds
    @cached_property
    def rail_counts(self) -> DataFrame:
        return feeds.conform_rail_counts(self.raw_with_lineage(V.NB_FER))

    @cached_property
    def surface_counts(self) -> DataFrame:
        return feeds.conform_surface_counts(self.raw_with_lineage(V.NB_SURFACE))

    @cached_property
    def rail_profile(self) -> DataFrame:
        return feeds.conform_rail_profile(self.raw_with_lineage(V.PROFIL_FER))

    @cached_property
    def surface_profile(self) -> DataFrame:
        return feeds.conform_surface_profile(self.raw_with_lineage(V.PROFIL_SURFACE))

    # facts
    @cached_property
    def fact_daily(self) -> DataFrame:
        return facts.fact_daily_validations(self.rail_counts, self.surface_counts)

    @cached_property
    def fact_profile(self) -> DataFrame:
        return facts.fact_hourly_profile(self.rail_profile, self.surface_profile)

    # register
    @cached_property
    def operator_stops(self) -> DataFrame:
        return register.conform_operator_stops(self.table("quay_snapshots"))

    @cached_property
    def stops(self) -> DataFrame:
        return register.conform_stops(self.table("stop_snapshots"))

    @cached_property
    def stop_areas(self) -> DataFrame:
        return register.conform_stop_areas(self.table("stop_area_snapshots"))

    @cached_property
    def interchanges(self) -> DataFrame:
        return register.conform_interchanges(self.table("interchange_snapshots"))

    @cached_property
    def lines(self) -> DataFrame:
        return register.conform_lines(self.table("line_snapshots"))

    @cached_property
    def operators(self) -> DataFrame:
        return register.dim_operator(self.table("operator_snapshots"))

    # dimensions
    @cached_property
    def points(self) -> DataFrame:
        return dims.dim_stop_or_interchange(self.stops, self.interchanges)

    @cached_property
    def line_groups(self) -> DataFrame:
        return dims.dim_line_group(self.lines)

    @cached_property
    def points_bound(self) -> int:
        """Upper bound on the point dimension: raw stop and interchange rows, from Parquet metadata."""
        return self.table("stop_snapshots").count() + self.table("interchange_snapshots").count()

    @cached_property
    def rail_with_stop(self) -> DataFrame:
        return kpis.rail_validations_with_stop(self.fact_daily, self.points, points_bound=self.points_bound)
