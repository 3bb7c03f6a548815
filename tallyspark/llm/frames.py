"""Running a function of whole texts over a DataFrame, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_key(column: Column) -> Column:
    """The column as text that is never null and sorts null first, for grouping and joining."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit("-"))


def per_text(df: DataFrame, id_col: str, text_col: str, columns: str, work: Callable[[pa.Array], dict]) -> DataFrame:
    """One row per row of ``df``: its id and what ``work`` returns for its text.

    ``work`` takes an array of texts (null included) and returns an array for each name in
    ``columns``, a DDL string. No other column of ``df`` is read, so none can clash.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, {columns}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = work(batch.column(1))
                yield pa.RecordBatch.from_arrays([batch.column(0), *(v if isinstance(v, pa.Array) else pa.array(v) for v in found.values())], [id_col, *found])

    return rows.mapInArrow(run, schema)


def keep_texts(df: DataFrame, text_col: str, wanted: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``df``, all columns unchanged, for whose text ``wanted`` says true."""
    k = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(wanted(batch.column(k))))

    return df.mapInArrow(run, df.schema)
