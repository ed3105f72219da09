"""K-means clustering of working-day hourly profiles.

Each vector is one row holding a 24-element array.  A round assigns every
vector to its nearest centroid with higher-order array functions (the k
centroids travel as one JSON text literal, at most k x 24 numbers, so the
generated code is identical from round to round) and recomputes centroids
with one grouped average.  Only the centroids and an assignment checksum
reach the driver per round.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from transitlake import values as V

DIMENSIONS = len(V.HOUR_BANDS)


def profile_vectors(rail_profile: DataFrame, surface_profile: DataFrame, day_type: str = V.WORKING_DAY) -> DataFrame:
    """One row per (network_mode, key) with ``vector``: the mean share of each hour band, 0 if absent."""
    rows = rail_profile.select("network_mode", F.col("point_id").alias("key"), "day_type", "hour_band", "share").unionByName(
        surface_profile.select("network_mode", F.col("line_group_id").alias("key"), "day_type", "hour_band", "share")
    ).where((F.col("day_type") == F.lit(day_type)) & F.col("key").isNotNull() & F.col("hour_band").isin(*V.HOUR_BANDS))
    wide = rows.groupBy("network_mode", "key").pivot("hour_band", list(V.HOUR_BANDS)).agg(F.avg("share"))
    vector = F.array(*[F.coalesce(F.col(band), F.lit(0.0)).cast("double") for band in V.HOUR_BANDS])
    return wide.select("network_mode", "key", vector.alias("vector"))


def _distances(centroids: list[list[float]]) -> Column:
    """Euclidean distance of ``vector`` to each centroid, as an array in centroid order."""
    lit = F.from_json(F.lit(json.dumps(centroids)), ArrayType(ArrayType(DoubleType())))
    return F.transform(
        lit,
        lambda c: F.sqrt(
            F.aggregate(F.zip_with(F.col("vector"), c, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, d: acc + d)
        ),
    )


def _assign(vectors: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the nearest centroid (ties to the lowest number) and the distance to it."""
    staged = vectors.withColumn("_dist", _distances(centroids))
    best = F.array_min("_dist")
    return staged.select(
        "*", (F.array_position("_dist", best) - 1).cast("int").alias("cluster"), best.alias("distance")
    ).drop("_dist")


def kmeans(vectors: DataFrame, k_max: int = 8, max_rounds: int = 100) -> DataFrame:
    """Lloyd's k-means with k = min(k_max, vectors), seeded by the first k vectors in key order.

    An empty cluster keeps its centroid; iteration stops when assignments
    repeat or after ``max_rounds``.  Returns network_mode, key, cluster and
    the distance to the cluster's final centroid.
    """
    data = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    seeds = data.orderBy("network_mode", "key").limit(k_max).collect()
    if not seeds:
        data.unpersist()
        return vectors.select(
            "network_mode", "key", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance")
        )
    centroids = [[float(x) for x in r["vector"]] for r in seeds]
    previous = None
    used = centroids
    for _ in range(max_rounds):
        used = [list(c) for c in centroids]
        stats = _assign(data, used).groupBy("cluster").agg(
            *[F.avg(F.col("vector")[i]).alias(f"m{i}") for i in range(DIMENSIONS)],
            F.count(F.lit(1)).alias("_n"),
            F.bit_xor(F.xxhash64("network_mode", "key", "cluster")).alias("_h"),
        ).collect()
        signature = sorted((r["cluster"], r["_n"], r["_h"]) for r in stats)
        if signature == previous:
            break
        previous = signature
        for r in stats:
            centroids[r["cluster"]] = [float(r[f"m{i}"]) for i in range(DIMENSIONS)]
    final = _assign(vectors, used).drop("distance")
    own = F.element_at(_distances(centroids), F.col("cluster") + 1)
    result = final.select("network_mode", "key", "cluster", own.alias("distance"))
    data.unpersist()
    return result
