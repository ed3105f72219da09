"""Running a function over the texts of a table, batch by batch, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_ROWS = 512


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def column(batch: pa.RecordBatch, name: str) -> list:
    """A column by its exact name as Python values; the first one if the name repeats."""
    return batch.column(batch.schema.names.index(name)).to_pylist()


def map_texts(
    docs: DataFrame, id_col: str, text_col: str, make: Callable[[], Callable[[str], tuple]], columns: str,
) -> DataFrame:
    """One output row per row of ``docs``: its id, then what the function returns for its text.

    ``make`` is called once per task and returns that function, so a task can
    load a model or keep a cache. A null text is passed on as the empty text.
    ``columns`` are the added columns as a DDL string.
    """
    narrow = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = narrow.schema["id"].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, {columns}"
    names = [part.split()[0] for part in columns.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = make()
        for batch in slices(batches):
            rows = [of_text(text or "") for text in column(batch, "text")]
            made = [pa.array(values) for values in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=[id_col, *names])

    return narrow.mapInArrow(run, schema)


def filter_texts(docs: DataFrame, text_col: str, make: Callable[[], Callable[[str], bool]]) -> DataFrame:
    """The rows of ``docs``, with all their columns, for whose text the function is true."""
    position = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keeps = make()
        for batch in slices(batches):
            yield batch.filter(pa.array([keeps(text or "") for text in batch.column(position).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
