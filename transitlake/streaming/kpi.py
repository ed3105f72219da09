"""Monthly validations per network mode, kept up to date as count rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.operators import facts, feeds, kpis
from transitlake.sources.store import TableCatalog


def start_monthly_kpi(
    rail_raw: DataFrame, surface_raw: DataFrame, landed: DataFrame, catalog: TableCatalog, checkpoint: str,
    name: str = "kpi_monthly_by_mode", available_now: bool = True,
):
    """Start the streaming aggregation of monthly validations per mode.

    No watermark is set, so a row of any day, however late, updates its
    month.  The state holds one partial sum per (month, mode); after every
    micro-batch the whole (small) result becomes the new version of the table.
    """
    rail = feeds.conform_rail_counts(feeds.with_file_lineage(rail_raw, landed))
    surface = feeds.conform_surface_counts(feeds.with_file_lineage(surface_raw, landed))
    monthly = kpis.kpi_monthly_by_mode(facts.fact_daily_validations(rail, surface))

    def publish(batch: DataFrame, batch_id: int) -> None:
        catalog.replace(name, batch)

    writer = (
        monthly.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_monthly_kpi(
    spark: SparkSession, rail_raw: DataFrame, surface_raw: DataFrame, landed: DataFrame, root: str
) -> DataFrame:
    """Drain both count streams and return the monthly table they maintain."""
    catalog = TableCatalog(spark, root)
    start_monthly_kpi(rail_raw, surface_raw, landed, catalog, f"{root}/_checkpoints/monthly_kpi").awaitTermination()
    return catalog.read("kpi_monthly_by_mode").select("month", "network_mode", "total_validations", "suppressed_rows")
