"""Conformed register tables: repeated snapshots reduced to one row per key.

Every reduction is a top-1-per-key window.  Spark evaluates it with a partial
group limit before the shuffle, so each map task sends at most one row per key
and a key holding a large share of the rows cannot overload one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake import values as V
from transitlake.functions import lenient_int, trim_spaces, upper_trimmed


def keep_first(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order`` (NULL keys form one group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _tie_break(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


@dataclass(frozen=True)
class SnapshotSpec:
    """How a register table names its key, version and change time, and its output columns."""

    key: str
    version: str
    changed: str
    outputs: tuple[tuple[str, Callable[[], Column]], ...]

    def conformed(self, df: DataFrame) -> DataFrame:
        """Project raw snapshot rows onto conformed columns plus ranking helpers."""
        cols = [make().alias(name) for name, make in self.outputs]
        return df.select(
            F.col(self.key).alias("_key"),
            lenient_int(self.version).alias("_version"),
            F.col(self.version).alias("_version_text"),
            F.col(self.changed).alias("_changed"),
            F.col("ingested_at").alias("_ingested"),
            *cols,
        )

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.outputs]

    def order(self, version_as_text: bool = False) -> list[Column]:
        """Version, change time, ingestion time (descending, NULLs last), then the outputs.

        ``version_as_text`` ranks the raw version text instead of its integer
        value, where '9' beats '10'; it exists to reproduce loads ranked that way.
        """
        first = F.col("_version_text").desc_nulls_last() if version_as_text else F.col("_version").desc_nulls_last()
        return [
            first,
            F.col("_changed").desc_nulls_last(),
            F.col("_ingested").desc_nulls_last(),
            *_tie_break(self.names),
        ]


def _double(name: str) -> Column:
    return F.col(name).try_cast("double")


QUAY = SnapshotSpec(
    key="artid", version="artversion", changed="artchanged",
    outputs=(
        ("id", lambda: F.col("artid")),
        ("version", lambda: lenient_int("artversion")),
        ("name", lambda: trim_spaces("artname")),
        ("x_lambert93", lambda: _double("artxepsg2154")),
        ("y_lambert93", lambda: _double("artyepsg2154")),
        ("town", lambda: trim_spaces("arttown")),
        ("town_code", lambda: F.col("artpostalregion")),
        ("mode", lambda: trim_spaces("arttype")),
        ("fare_zone", lambda: F.col("artfarezone")),
        ("stop_id", lambda: F.col("arrid")),
        ("geopoint", lambda: F.col("artgeopoint")),
        ("last_changed", lambda: F.col("artchanged")),
    ),
)

STOP = SnapshotSpec(
    key="arrid", version="arrversion", changed="arrchanged",
    outputs=(
        ("id", lambda: F.col("arrid")),
        ("version", lambda: lenient_int("arrversion")),
        ("name", lambda: trim_spaces("arrname")),
        ("x_lambert93", lambda: _double("arrxepsg2154")),
        ("y_lambert93", lambda: _double("arryepsg2154")),
        ("town", lambda: trim_spaces("arrtown")),
        ("town_code", lambda: F.col("arrpostalregion")),
        ("mode", lambda: trim_spaces("arrtype")),
        ("fare_zone", lambda: F.col("arrfarezone")),
        ("stop_area_id", lambda: F.col("zdaid")),
        ("geopoint", lambda: F.col("arrgeopoint")),
        ("last_changed", lambda: F.col("arrchanged")),
    ),
)

STOP_AREA = SnapshotSpec(
    key="zdaid", version="zdaversion", changed="zdachanged",
    outputs=(
        ("id", lambda: F.col("zdaid")),
        ("version", lambda: lenient_int("zdaversion")),
        ("name", lambda: trim_spaces("zdaname")),
        ("x_centroid", lambda: _double("zdaxepsg2154")),
        ("y_centroid", lambda: _double("zdayepsg2154")),
        ("town", lambda: trim_spaces("zdatown")),
        ("town_code", lambda: F.col("zdapostalregion")),
        ("mode", lambda: trim_spaces("zdatype")),
        ("interchange_id", lambda: F.col("zdcid")),
        ("last_changed", lambda: F.col("zdachanged")),
    ),
)

INTERCHANGE = SnapshotSpec(
    key="zdcid", version="zdcversion", changed="zdcchanged",
    outputs=(
        ("id", lambda: F.col("zdcid")),
        ("version", lambda: lenient_int("zdcversion")),
        ("name", lambda: trim_spaces("zdcname")),
        ("x_centroid", lambda: _double("zdcxepsg2154")),
        ("y_centroid", lambda: _double("zdcyepsg2154")),
        ("town", lambda: trim_spaces("zdctown")),
        ("town_code", lambda: F.col("zdcpostalregion")),
        ("dominant_mode", lambda: trim_spaces("zdctype")),
        ("last_changed", lambda: F.col("zdcchanged")),
    ),
)


def latest_version(
    snapshots: DataFrame, spec: SnapshotSpec, per_snapshot: bool = False, version_as_text: bool = False
) -> DataFrame:
    """Type 1 slowly changing dimension: the latest version of each key.

    Ranked by version read as an integer, then change time, then ingestion
    time, all descending with NULLs last; remaining ties take the row whose
    output is smallest column by column.  Keys missing from later snapshots
    keep their last row.  With ``per_snapshot`` the reduction is done within
    each snapshot instead (one row per key and ingestion time), and the
    snapshot time is kept as ``ingested_at``.
    """
    staged = spec.conformed(snapshots)
    keys = ["_key", "_ingested"] if per_snapshot else ["_key"]
    best = keep_first(staged, keys, spec.order(version_as_text))
    if per_snapshot:
        return best.select(*spec.names, F.col("_ingested").alias("ingested_at"))
    return best.select(*spec.names)


def conform_operator_stops(quays: DataFrame) -> DataFrame:
    """Latest version of each operator stop (quay)."""
    return latest_version(quays, QUAY)


def conform_stops(stops: DataFrame) -> DataFrame:
    """Latest version of each reference stop."""
    return latest_version(stops, STOP)


def conform_stop_areas(areas: DataFrame) -> DataFrame:
    """Latest version of each stop area."""
    return latest_version(areas, STOP_AREA)


def conform_interchanges(interchanges: DataFrame) -> DataFrame:
    """Latest version of each interchange."""
    return latest_version(interchanges, INTERCHANGE)


LINE_OUTPUTS = (
    ("id", lambda: F.col("id_line")),
    ("name", lambda: trim_spaces("name_line")),
    ("short_name", lambda: trim_spaces("shortname_line")),
    ("mode", lambda: trim_spaces("transportmode")),
    ("submode", lambda: trim_spaces("transportsubmode")),
    ("operator_id", lambda: trim_spaces("operatorref")),
    ("operator_name", lambda: trim_spaces("operatorname")),
    ("network_name", lambda: trim_spaces("networkname")),
    ("line_group_id", lambda: F.col("id_groupoflines")),
    ("valid_from", lambda: F.col("valid_fromdate")),
    ("valid_to", lambda: F.col("valid_todate")),
    ("status", lambda: upper_trimmed("status")),
)


def conform_lines(lines: DataFrame, per_snapshot: bool = False) -> DataFrame:
    """One row per commercial line: an active status first, then the latest snapshot.

    The status test upper-cases the raw text without trimming, so an older
    'active' row beats a newer 'Active ' row.
    """
    names = [n for n, _ in LINE_OUTPUTS]
    staged = lines.select(
        F.col("id_line").alias("_key"),
        F.when(F.upper("status") == F.lit(V.ACTIVE_STATUS), 0).otherwise(1).alias("_inactive"),
        F.col("ingested_at").alias("_ingested"),
        *[make().alias(n) for n, make in LINE_OUTPUTS],
    )
    order = [F.col("_inactive").asc(), F.col("_ingested").desc_nulls_last(), *_tie_break(names)]
    keys = ["_key", "_ingested"] if per_snapshot else ["_key"]
    best = keep_first(staged, keys, order)
    if per_snapshot:
        return best.select(*names, F.col("_ingested").alias("ingested_at"))
    return best.select(*names)


OPERATOR_OUTPUTS = (
    ("id", lambda: trim_spaces("operatorref")),
    ("name", lambda: trim_spaces("operatorname")),
    ("town", lambda: trim_spaces("town")),
    ("phone", lambda: trim_spaces("phone")),
    ("url", lambda: trim_spaces("url")),
    ("email", lambda: trim_spaces("email")),
)


def dim_operator(operators: DataFrame) -> DataFrame:
    """One row per trimmed operator id, taken whole from its latest snapshot row.

    Padded and unpadded spellings of an id are the same operator.
    """
    names = [n for n, _ in OPERATOR_OUTPUTS]
    staged = operators.select(F.col("ingested_at").alias("_ingested"), *[make().alias(n) for n, make in OPERATOR_OUTPUTS])
    order = [F.col("_ingested").desc_nulls_last(), *_tie_break(names)]
    return keep_first(staged, ["id"], order).select(*names)


def with_rank_columns(snapshots: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Conformed rows that keep the ingestion time they need to be ranked again later."""
    return spec.conformed(snapshots).select(*spec.names, F.col("_ingested").alias("ingested_at"))


def merge_latest(held: DataFrame | None, incoming: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Merge conformed rows (with ingested_at) into a held latest-version table.

    For each key, the incoming rows and the held row compete under the same
    rule as :func:`latest_version`: a winning incoming row updates the key in
    place, a new key is inserted, and keys absent from the input keep their
    row.  Merging is idempotent, so replaying a batch changes nothing.
    """
    rows = incoming if held is None else held.unionByName(incoming)
    order = [
        F.col("version").desc_nulls_last(),
        F.col("last_changed").desc_nulls_last(),
        F.col("ingested_at").desc_nulls_last(),
        *_tie_break(spec.names),
    ]
    return keep_first(rows, ["id"], order)
