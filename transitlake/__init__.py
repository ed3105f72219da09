"""Ridership analytics on Apache Spark.

Loads public-transport fare-validation feeds whose file layouts drift over the
years, reconciles renamed columns, cleans dates and privacy-suppressed counts,
reduces register snapshots to their latest version, builds a star schema and
computes ridership indicators and data-quality reports.  Every operator is a
function from DataFrames to a DataFrame, so Catalyst plans the whole job.
"""

__all__ = ["values"]
