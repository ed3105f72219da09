"""Nearest neighbours on the map, found in a grid whose cells widen around remote points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.operators.joins import broadcast_if_small
from transitlake.session import run_folder

#: Width in metres of the first grid's cells, how much each next grid is wider, and parts of a cell's side.
FIRST_WIDTH, WIDER, PARTS = 500.0, 4, 8
#: Allowance for rounding when a distance is compared with a bound.
ROUNDING = 1 + 1e-9


def distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Length of the straight line between two points on a plane."""
    return F.sqrt((x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2))


def square(width: float, x: str = "x", y: str = "y") -> Column:
    """The grid square of a position."""
    return F.struct(F.floor(F.col(x) / width).alias("i"), F.floor(F.col(y) / width).alias("j"))


def _bounds() -> tuple[Column, Column]:
    """Least and greatest distance from a position to the points inside a box."""
    gap = lambda v, low, high: F.greatest(F.col(low) - F.col(v), F.col(v) - F.col(high), F.lit(0.0))
    reach = lambda v, low, high: F.greatest(F.abs(F.col(v) - F.col(low)), F.abs(F.col(v) - F.col(high)))
    zero = F.lit(0.0)
    return (distance(gap("x", "left", "right"), gap("y", "bottom", "top"), zero, zero),
            distance(reach("x", "left", "right"), reach("y", "bottom", "top"), zero, zero))


def nearest_points(places: DataFrame, points: DataFrame) -> DataFrame:
    """The nearest of ``points`` (id, x, y) for each distinct position in ``places`` (x, y): x, y, nearest_id, nearest_distance.

    However far it is; ties go to the smallest id. A position looks at its own and the
    eight adjacent squares, whose points are summed up in at most 64 boxes a square. If a
    box lies wholly within a square's width, no point outside can be nearer, and
    only boxes that reach into that distance are searched. Other positions try again
    on a wider grid, so each meets a few boxes and points and never all of them.
    """
    spark = places.sparkSession
    folder, width, rounds, found = run_folder(spark, "nearest"), FIRST_WIDTH, 0, None

    def store(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}-{rounds}")
        return spark.read.parquet(f"{folder}/{name}-{rounds}")

    points = store(points.where("id is not null and x is not null and y is not null"), "points")
    open_places = store(places.where("x is not null and y is not null").select("x", "y").distinct(), "open")
    while not points.isEmpty() and not open_places.isEmpty():
        box = square(width / PARTS).alias("box")
        boxes = points.groupBy(box).agg(F.min("x").alias("left"), F.max("x").alias("right"), F.min("y").alias("bottom"), F.max("y").alias("top"))
        of_square = F.struct(*[F.floor(F.col(f"box.{k}") / PARTS).alias(k) for k in "ij"])
        around = F.explode(F.array(*[F.struct((F.floor(F.col("x") / width) + i).alias("i"), (F.floor(F.col("y") / width) + j).alias("j"))
                                     for i in (-1, 0, 1) for j in (-1, 0, 1)]))
        least, greatest = _bounds()
        met = open_places.withColumn("square", around).join(broadcast_if_small(store(boxes.withColumn("square", of_square), "boxes")), "square")
        met = met.select("x", "y", "box", least.alias("least"), greatest.alias("greatest"))
        near = F.array_agg(F.struct("least", "box")).alias("boxes")  # at most nine squares of boxes
        reached = met.groupBy("x", "y").agg(F.min("greatest").alias("bound"), near).where(F.col("bound") * ROUNDING <= width)
        reached = store(reached.select("x", "y", F.explode(F.filter("boxes", lambda b: b["least"] <= F.col("bound") * ROUNDING)["box"]).alias("box")), "reached")
        candidates = reached.join(points.select(F.col("id"), F.col("x").alias("px"), F.col("y").alias("py"), square(width / PARTS).alias("box")), "box")
        best = F.min(F.struct(distance(F.col("x"), F.col("y"), F.col("px"), F.col("py")).alias("d"), "id")).alias("best")
        settled = candidates.groupBy("x", "y").agg(best).select("x", "y", F.col("best.id").alias("nearest_id"), F.col("best.d").alias("nearest_distance"))
        found = settled if found is None else found.unionByName(settled)
        rounds, width = rounds + 1, width * WIDER
        open_places = store(open_places.join(reached.select("x", "y").distinct(), ["x", "y"], "left_anti"), "open")
    nothing = places.select("x", "y", F.lit(None).cast("string").alias("nearest_id"), F.lit(None).cast("double").alias("nearest_distance")).limit(0)
    return nothing if found is None else found


def nearest_interchange_audit(stops: DataFrame, stop_areas: DataFrame, interchanges: DataFrame) -> DataFrame:
    """Each located stop's interchange in the register beside the nearest one on the map.

    A stop whose own interchange is missing or unknown counts as not nearest.
    """
    located = stops.where("id is not null and x_lambert93 is not null and y_lambert93 is not null").select(
        F.col("id").alias("stop_id"), "stop_area_id", F.col("x_lambert93").alias("x"), F.col("y_lambert93").alias("y"))
    parents = stop_areas.select(F.col("id").alias("stop_area_id"), F.col("interchange_id").alias("own_interchange_id"))
    centres = interchanges.where("id is not null").select("id", F.col("x_centroid").alias("x"), F.col("y_centroid").alias("y"))
    own = parents.join(centres.select(F.col("id").alias("own_interchange_id"), F.col("x").alias("own_x"), F.col("y").alias("own_y")), "own_interchange_id")
    audited = located.join(own, "stop_area_id", "left").join(nearest_points(located, centres), ["x", "y"], "left")
    return audited.select(
        "stop_id", "own_interchange_id", distance(F.col("x"), F.col("y"), F.col("own_x"), F.col("own_y")).alias("own_distance_m"),
        F.col("nearest_id").alias("nearest_interchange_id"), F.col("nearest_distance").alias("nearest_distance_m"),
        F.coalesce(F.col("own_interchange_id") == F.col("nearest_id"), F.lit(False)).alias("is_nearest"),
    )
