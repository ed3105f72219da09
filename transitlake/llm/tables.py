"""Intermediate tables of a job in the cluster's shared folder, and joins that broadcast only what is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.session import run_folder

#: Most rows of a few narrow columns that a join may send to every executor (about 30 MB).
BROADCAST_ROWS = 500_000


class Workspace:
    """A new folder for one run of a job, below the folder in ``spark.checkpoint.dir``.

    Stages written here survive the loss of an executor. The folder stays after
    the run, because the returned DataFrame may still read from it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.count = spark, run_folder(spark, job), 0

    def path(self, name: str) -> str:
        self.count += 1
        return f"{self.folder}/{self.count:03d}-{name}"

    def store(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` as Parquet and return the written table."""
        path = self.path(name)
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)


def small_enough(stored: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``stored`` marked for broadcast if its row count, read from Parquet metadata, is within ``rows``; else unchanged."""
    return F.broadcast(stored) if stored.count() <= rows else stored


def join_groups(rows: DataFrame, groups: DataFrame, key: str, most: int = BROADCAST_ROWS) -> DataFrame:
    """``rows`` joined to stored ``groups``, which have one row for each key and the number of its rows in ``n``.

    A key may hold any share of the rows. If there are more than ``most`` groups, those
    above the ``most``-th part of all rows, which cannot be more than ``most``, are
    broadcast, so that their rows stay where they are, and only the others are shuffled.
    """
    if groups.count() <= most:
        return rows.join(F.broadcast(groups), key)
    limit = groups.agg(F.sum("n")).first()[0] // most
    large = F.broadcast(groups.where(F.col("n") > limit))
    others = rows.join(large.select(key), key, "left_anti").join(groups.where(F.col("n") <= limit), key)
    return rows.join(large, key).unionByName(others)
