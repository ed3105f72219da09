"""Every layer of the warehouse by name, for SQL users and dashboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake import values as V
from transitlake.plans import loads
from transitlake.plans.inputs import REGISTER_TABLES, Layers
from transitlake.plans.named import LAYER_OF, STORED, VIEWS
from transitlake.session import run_folder
from transitlake.sources.named import NamedTables


def publish_named_layers(spark: SparkSession, folder: str, root: str | None = None, database: str | None = None) -> DataFrame:
    """Refresh the register and the ridership, and name all their tables and views for SQL users.

    Raw tables read the loads where they are, with the load as a last column. Returns one
    row for each object: layer, object_name, object_type and its rows, counted by name.
    """
    root = root or run_folder(spark, "named")
    layers = Layers(spark, folder)
    loads.refresh_register(spark, folder, root, database)
    loads.refresh_ridership(spark, folder, root, database)
    names = NamedTables(spark, database)
    feed_store, register_store = loads.feed_store(spark, root), loads.register_store(spark, root)
    objects = []
    for feed, name in zip(V.FEEDS, loads.RIDERSHIP_OUTPUTS[:4], strict=True):
        names.point_at_loads(name, feed_store, feed, layers.raw(feed))
        objects.append(("raw", name, "TABLE"))
    for name in REGISTER_TABLES:
        names.point_at_loads(name, register_store, name, layers.table(name))
        objects.append(("raw", name, "TABLE"))
    objects += [(LAYER_OF[layer], name, "TABLE") for layer, tables in STORED.items() for name in tables]
    objects += [("kpi", name, "VIEW") for name in VIEWS]
    counted = [
        names.read(name).agg(F.count("*").alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("object_name"), F.lit(kind).alias("object_type"), "rows")
        for layer, name, kind in objects
    ]
    return reduce(DataFrame.unionAll, counted)
