"""Jobs that sort or group whole rows deal them into tasks of a bounded size first.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import glob

from transitlake import values as V
from transitlake.operators import reports
from transitlake.plans.reports import deduplicate_repeated_rows


def first_steps(df, capsys):
    """The first grouping or shuffle after each scan of a feed table."""
    df.explain()
    lines, steps = capsys.readouterr().out.splitlines(), []
    for i, line in enumerate(lines):
        if "FileScan" in line and "jour#" in line:
            above = (name for text in reversed(lines[:i]) for name in ("HashAggregate", "SortAggregate", "Exchange") if name in text)
            steps.append(next(above))
    return steps


def write_feed(spark, scratch):
    rows = [(1, "01/02/2020", "7", "5")] * 2 + [(1, "02/02/2020", "7", None), (2, "01/02/2020", "7", "5")]
    spark.createDataFrame(rows, "file_id long, jour string, id_zdc string, nb_vald string").write.parquet(f"{scratch}/rail_day_counts.parquet")
    files = [(1, "2020_S1_NB_FER.txt"), (2, "2020_S2_NB_FER.txt")]
    spark.createDataFrame(files, "file_id long, file_name string").write.parquet(f"{scratch}/landed_files.parquet")


def test_repeated_rows_meet_before_they_are_dropped(spark, scratch, capsys):
    write_feed(spark, scratch)
    out = deduplicate_repeated_rows(spark, scratch)
    assert first_steps(out, capsys) == ["Exchange"]
    assert sorted((r.file_id, r.validations or 0) for r in out.collect()) == [(1, 0), (1, 5), (2, 5)]


def test_repeated_rows_meet_before_they_are_counted(spark, scratch, capsys):
    write_feed(spark, scratch)
    feed = spark.read.parquet(f"{scratch}/rail_day_counts.parquet")
    out = reports.duplicate_rows_report({V.NB_FER: feed}, spark.read.parquet(f"{scratch}/landed_files.parquet"))
    assert first_steps(out, capsys) == ["Exchange"]
    assert sorted((r.file_id, r.rows, r.distinct_rows) for r in out.collect()) == [(1, 3, 2), (2, 1, 1)]
