"""The register hierarchy: quay → stop → stop area → interchange, held as parent keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from transitlake import values as V
from transitlake.operators.joins import lookup_join


def _ids(df: DataFrame, name: str, flag: str) -> DataFrame:
    return df.select(F.col("id").alias(name), F.lit(True).alias(flag)).distinct()


def hierarchy_resolution(quays: DataFrame, stops: DataFrame, stop_areas: DataFrame, interchanges: DataFrame) -> DataFrame:
    """Each quay resolved to its stop, stop area and interchange, with how many links resolve.

    A link resolves when its parent key is set and a row with that id exists;
    depth counts resolved links from the quay upward without a gap.
    """
    out = quays.select(F.col("id").alias("quay_id"), "stop_id")
    stop_parent = stops.select(F.col("id").alias("stop_id"), "stop_area_id", F.lit(True).alias("_stop"))
    area_parent = stop_areas.select(F.col("id").alias("stop_area_id"), "interchange_id", F.lit(True).alias("_area"))
    ich = _ids(interchanges, "interchange_id", "_ich")
    out = lookup_join(out, stop_parent, "stop_id", "left")
    out = lookup_join(out, area_parent, "stop_area_id", "left")
    out = lookup_join(out, ich, "interchange_id", "left")
    s = F.coalesce("_stop", F.lit(False))
    a = s & F.coalesce("_area", F.lit(False))
    i = a & F.coalesce("_ich", F.lit(False))
    depth = s.cast("int") + a.cast("int") + i.cast("int")
    return out.select("quay_id", "stop_id", "stop_area_id", "interchange_id", depth.alias("depth"))


def hierarchy_integrity(quays: DataFrame, stops: DataFrame, stop_areas: DataFrame, interchanges: DataFrame) -> DataFrame:
    """Register rows whose parent key is NULL or names no existing parent row."""
    links = [
        ("quay_to_stop", quays, "stop_id", stops),
        ("stop_to_stop_area", stops, "stop_area_id", stop_areas),
        ("stop_area_to_interchange", stop_areas, "interchange_id", interchanges),
    ]
    frames = []
    for relation, child, parent_key, parent in links:
        rows = child.select(F.col("id").alias("child_id"), F.col(parent_key).alias("parent_id"))
        known = _ids(parent, "parent_id", "_known")
        tagged = lookup_join(rows, known, "parent_id", "left")
        problem = (
            F.when(F.col("parent_id").isNull(), F.lit("missing_parent_key"))
            .when(F.col("_known").isNull(), F.lit("unknown_parent"))
        )
        frames.append(
            tagged.select(F.lit(relation).alias("relation"), "child_id", "parent_id", problem.alias("problem"))
            .where(F.col("problem").isNotNull())
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


@pandas_udf(StringType())
def normal_form(texts: pd.Series) -> pd.Series:
    """Compatibility decomposition, combining marks removed, lower case, white space collapsed."""

    def one(text):
        if text is None:
            return None
        decomposed = unicodedata.normalize("NFKD", text)
        stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
        return " ".join(stripped.lower().split())

    return texts.map(one)


def label_mismatch_report(rail_counts: DataFrame, points: DataFrame) -> DataFrame:
    """Stop labels of ridership rows against the register name of the matched stop or interchange.

    Rows are first counted per (point, granularity, label), so the text
    normalisation runs once per distinct label pair, not once per row.
    """
    rail = rail_counts.where(F.col("key_origin").isin(V.ORIGIN_STOP, V.ORIGIN_INTERCHANGE)).groupBy(
        "point_id", "stop_label"
    ).agg(F.count(F.lit(1)).alias("rows"))
    dim = points.select(F.col("id").alias("point_id"), "granularity", "name")
    matched = lookup_join(rail, dim, "point_id", "inner")
    return matched.select(
        "point_id", "granularity", "stop_label", "name", "rows",
        normal_form("stop_label").eqNullSafe(normal_form("name")).alias("same_name"),
    )


def orphan_key_candidates(rail_counts: DataFrame, orphans: DataFrame, points: DataFrame) -> DataFrame:
    """Register points that bear a name used for a rail key which the register lacks.

    ``orphans`` are the unknown keys (key_origin, key). Names compare by their normal
    form; missing and empty ones match nothing. One row for each key and candidate, or
    one without a candidate. Labels are counted per key first, so each distinct label
    is normalised once and rows of a busy key are never joined.
    """
    labels = rail_counts.groupBy("key_origin", F.col("point_id").alias("key"), "stop_label").agg(F.count("*").alias("rows"))
    labels = labels.join(orphans.select("key_origin", "key"), ["key_origin", "key"], "left_semi").withColumn("form", normal_form("stop_label"))
    totals = labels.groupBy("key_origin", "key").agg(F.sum("rows").alias("orphan_rows"))
    named = points.where("id is not null").select("granularity", F.col("id").alias("candidate_id"), "name", "town", normal_form("name").alias("form"))
    matches = labels.groupBy("key_origin", "key", "form").agg(F.sum("rows").alias("matching_rows")).join(named.where("form <> ''"), "form")
    counts = matches.groupBy("key_origin", "key").agg(F.count("*").alias("candidates"))
    return totals.join(counts, ["key_origin", "key"], "left").join(matches, ["key_origin", "key"], "left").select(
        "key_origin", "key", "granularity", "candidate_id", "name", "town",
        F.coalesce("matching_rows", F.lit(0)).alias("matching_rows"), "orphan_rows",
        (F.col("candidate_id") == F.col("key")).alias("same_id"), F.coalesce("candidates", F.lit(0)).alias("candidates"),
    )
