"""Landed-file catalogue: feed routing, period labels and text-layout sniffing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from transitlake.functions.files import feed_of, kind_of, period_of


def classify_landed_files(landed: DataFrame) -> DataFrame:
    """Route each landed file to a feed and period from its name alone.

    A file is accepted when its name yields a period and its extension is text
    or Parquet; everything else (junk, lock files, unnamed periods) is marked
    rather than failing the load.
    """
    period = period_of("file_name")
    kind = kind_of("file_name")
    return landed.select(
        "file_id",
        "file_name",
        feed_of("file_name").alias("feed"),
        period.alias("period_label"),
        kind.alias("file_kind"),
        (period.isNotNull() & (kind != F.lit("other"))).alias("accepted"),
    )


def accepted_files(landed: DataFrame) -> DataFrame:
    """(file_id, source_file, period_label) of accepted files: the lineage lookup of raw rows."""
    return (
        classify_landed_files(landed)
        .where(F.col("accepted"))
        .select("file_id", F.col("file_name").alias("source_file"), "period_label")
    )


@pandas_udf(StringType())
def _header_line(head: pd.Series, encoding: pd.Series, mark: pd.Series) -> pd.Series:
    """Decode the first line of a file head, replacing invalid sequences by U+FFFD."""
    out = []
    for raw, enc, skip in zip(head, encoding, mark):
        body = bytes(raw)[int(skip):]
        if enc.startswith("UTF-16") and len(body) % 2:
            body = body[:-1]
        text = body.decode(enc.lower().replace("utf-16", "utf-16-"), errors="replace")
        cut = [i for i in (text.find("\r"), text.find("\n")) if i >= 0]
        out.append(text[: min(cut)] if cut else text)
    return pd.Series(out, dtype="object")


def sniff_file_layout(landed: DataFrame) -> DataFrame:
    """Encoding, byte-order mark, delimiter and header columns of each landed text file.

    Only the stored head bytes are read.  A semicolon delimiter needs strictly
    more semicolons than tabs in the header line; equal counts give a tab.
    """
    text = landed.where(
        F.lower("file_name").endswith(".csv") | F.lower("file_name").endswith(".txt")
    )
    prefix2 = F.hex(F.substring("head", 1, 2))
    prefix3 = F.hex(F.substring("head", 1, 3))
    encoding = (
        F.when(prefix2 == F.lit("FFFE"), F.lit("UTF-16LE"))
        .when(prefix2 == F.lit("FEFF"), F.lit("UTF-16BE"))
        .otherwise(F.lit("UTF-8"))
    )
    mark_len = (
        F.when(prefix2.isin("FFFE", "FEFF"), F.lit(2)).when(prefix3 == F.lit("EFBBBF"), F.lit(3)).otherwise(F.lit(0))
    )
    staged = text.select("file_id", "head", encoding.alias("encoding"), mark_len.alias("_mark"))
    line = _header_line("head", "encoding", "_mark")
    staged = staged.select("file_id", "encoding", (F.col("_mark") > 0).alias("has_bom"), line.alias("_line"))
    semis = F.regexp_count("_line", F.lit(";"))
    tabs = F.regexp_count("_line", F.lit("\t"))
    delimiter = F.when(semis > tabs, F.lit(";")).otherwise(F.lit("\t"))
    return staged.select(
        "file_id",
        "encoding",
        "has_bom",
        delimiter.alias("delimiter"),
        F.transform(F.split("_line", F.when(semis > tabs, F.lit(";")).otherwise(F.lit("\t")), -1), F.lower)
        .alias("header_columns"),
    )
