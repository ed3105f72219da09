"""Cleaning rules on small rows built here, including the odd cases the feeds carry.

File names, labels, keys and counts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transitlake.functions import (
    canonical_fare, clean_count, clean_day, clean_numeric_id, clean_share, feed_of, kind_of, lenient_int, period_end,
    period_of,
)
from transitlake.functions.keys import coalesce_aliases
from transitlake.operators.feeds import conform_rail_counts, conform_rail_profile
from transitlake.operators.manifest import classify_landed_files, sniff_file_layout


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_day_formats(spark):
    got = one_column(spark, ["03/02/2024", "03/02/24", "2024-02-03", " 03/02/2024 ", "31/02/2024", "3/2/2024", "", None,
                             "03/02/99"], clean_day)
    d = dt.date(2024, 2, 3)
    assert got == [d, d, d, d, None, None, None, None, dt.date(2099, 2, 3)]


def test_clean_count(spark):
    values = ["2 093", "71324.0", "12.9", "Moins de 5", "moins de 5 ", None, "ND", "2\u00a0093", "2\u202f093", "", "-3.7"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    v, s = clean_count(F.col("v"))
    got = [tuple(r) for r in df.select(v, s).collect()]
    assert got == [(2093, False), (71324, False), (12, False), (None, True), (None, True), (None, None),
                   (None, False), (2093, False), (2093, False), (None, False), (-3, False)]


def test_canonical_fare(spark):
    got = one_column(spark, ["Autres titres", "Amethyste", " navigo ", "Non défini", "?", None, "IMAGINE  R"], canonical_fare)
    assert got == ["AUTRE TITRE", "AMETHYSTE", "NAVIGO", "NON DÉFINI", "?", None, "IMAGINE  R"]


def test_clean_share(spark):
    got = one_column(spark, ["12,34", "12.34", "12,3,4", " 7 ", "x", None], clean_share)
    assert got == [12.34, 12.34, None, 7.0, None, None]


def test_numeric_ids(spark):
    got = one_column(spark, ["71517.0", "1.6777217E7", "100468.0", " 42 ", "abc", None], clean_numeric_id)
    assert got == ["71517", "16777217", "100468", "42", None, None]


def test_lenient_int_versions(spark):
    assert one_column(spark, ["9", "10", "x", "3.0", "", None, " 7 "], lenient_int) == [9, 10, None, None, None, None, 7]


@pytest.mark.parametrize("name, feed, period, kind", [
    ("2015S1_NB_FER.csv", "NB_FER", "2015S1", "text"),
    ("2024_T3_NB_FER.txt", "NB_FER", "2024T3", "text"),
    ("2018_T1_NB_SURFACE.txt", "NB_SURFACE", "2018T1", "text"),
    ("2023_S1_NB_FER .txt", "NB_FER", "2023S1", "text"),
    ("validations-reseau-ferre-nombre-validations-par-jour-1er-trimestre-2025.parquet", "NB_FER", "2025T1", "parquet"),
    ("validations-reseau-ferre-profils-horaires-par-jour-type-1er-trimestre.parquet", "PROFIL_FER", "2025T1", "parquet"),
    ("validations-reseau-surface-profils-horaires-par-jour-type-3eme-trimestre-2024.PARQUET", "PROFIL_SURFACE", "2024T3", "parquet"),
    ("notes.txt", "NB_SURFACE", None, "text"),
    (".~lock.2018_T2_NB_SURFACE.txt#", "NB_SURFACE", "2018T2", "other"),
    ("2022_S1_PROFIL_FER.Csv", "PROFIL_FER", "2022S1", "text"),
])
def test_file_names(spark, name, feed, period, kind):
    row = spark.createDataFrame([(name,)], "n string").select(feed_of("n"), period_of("n"), kind_of("n")).first()
    assert tuple(row) == (feed, period, kind)


def test_classification_acceptance(spark):
    landed = spark.createDataFrame(
        [(1, "2015S1_NB_FER.csv"), (2, "notes.txt"), (3, "Thumbs.db"), (4, "2015S1_NB_FER.csv")],
        "file_id long, file_name string",
    )
    got = {r.file_id: r.accepted for r in classify_landed_files(landed).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True}


def test_period_end(spark):
    got = one_column(spark, ["2015S1", "2015S2", "2024T3", "2024T4"], period_end)
    assert got == [dt.date(2015, 6, 30), dt.date(2015, 12, 31), dt.date(2024, 9, 30), dt.date(2024, 12, 31)]


def test_sniff_heads(spark):
    header = "JOUR;CODE_STIF_TRNS\tX;NB_VALD\r\nrest"
    heads = [
        (1, "a.csv", b"\xff\xfe" + header.encode("utf-16-le")),
        (2, "b.txt", b"\xfe\xff" + header.encode("utf-16-be") + b"\x00"),
        (3, "c.TXT", b"\xef\xbb\xbf" + "A\tB\tC".encode()),
        (4, "d.csv", "A;B\tC".encode()),
        (5, "e.parquet", b"PAR1xxxx"),
        (6, "f.csv", b"A;B\xff;C\n"),
    ]
    df = spark.createDataFrame(heads, "file_id long, file_name string, head binary")
    got = {r.file_id: (r.encoding, r.has_bom, r.delimiter, r.header_columns) for r in sniff_file_layout(df).collect()}
    assert got[1] == ("UTF-16LE", True, ";", ["jour", "code_stif_trns\tx", "nb_vald"])
    assert got[2] == ("UTF-16BE", True, ";", ["jour", "code_stif_trns\tx", "nb_vald"])
    assert got[3] == ("UTF-8", True, "\t", ["a", "b", "c"])
    assert got[4] == ("UTF-8", False, "\t", ["a;b", "c"])
    assert 5 not in got
    assert got[6] == ("UTF-8", False, ";", ["a", "b\ufffd", "c"])


def test_key_aliases_and_origin(spark):
    rows = [
        ("1", None, None, "10"), (None, " 2 ", None, "10"), (None, None, "1.6777217E7", "10"), (None, None, None, "10"),
    ]
    raw = spark.createDataFrame(rows, "id_refa_lda string, id_zdc string, ida string, nb_vald string").select(
        "*", F.lit("03/02/2024").alias("jour"), F.lit("f").alias("source_file"), F.lit("2024S1").alias("period_label")
    )
    got = [(r.point_id, r.key_origin) for r in conform_rail_counts(raw).collect()]
    assert got == [("1", "ARRET"), ("2", "ZDC_A_CONFIRMER"), ("16777217", "INCONNU_2025"), (None, None)]


def test_only_newest_alias_present(spark):
    raw = spark.createDataFrame([("100468.0",)], "ida string").select(
        "*", F.lit("x").alias("source_file"), F.lit("2025T1").alias("period_label")
    )
    assert [tuple(r)[5:7] for r in conform_rail_counts(raw).collect()] == [("100468", "INCONNU_2025")]


def test_no_alias_raises(spark):
    raw = spark.createDataFrame([("a",)], "other string")
    with pytest.raises(ValueError):
        raw.select(coalesce_aliases(raw, ["id_refa_lda", "id_zdc"]))


def test_profile_share_aliases(spark):
    raw = spark.createDataFrame(
        [(None, "12,5", " johv ", "7H-8H "), ("3.5", None, "SAHV", "8H-9H")],
        "pourc_validations string, pourcentage_validations string, cat_jour string, trnc_horr_60 string",
    ).select("*", F.lit("9").alias("lda"), F.lit("f").alias("source_file"), F.lit("2024T3").alias("period_label"))
    got = [(r.day_type, r.hour_band, r.share, r.key_origin) for r in conform_rail_profile(raw).collect()]
    assert got == [("JOHV", "7H-8H", 12.5, "ARRET"), ("SAHV", "8H-9H", 3.5, "ARRET")]
