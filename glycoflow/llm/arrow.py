"""Adding columns to a DataFrame with functions over Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Text worked on at once; bounds a Python worker's memory whatever the batch size.
SLICE_BYTES = 8 << 20

Kernel = Callable[[pa.RecordBatch], Sequence[pa.Array]]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut an array of strings into ranges of rows holding about ``limit`` bytes each (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def sliced(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``limit`` bytes of ``column`` each."""
    for batch in batches:
        for start, stop in text_slices(batch.column(column), limit):
            yield batch.slice(start, stop - start)


def add_columns(
    df: DataFrame,
    setup: Callable[[], Kernel],
    types: str,
    text: str | None = "text",
    drop: Sequence[str] = (),
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """``df`` with the columns of ``types`` (a DDL string) computed batch by batch in Python workers.

    ``setup`` runs once per task and returns the function from a batch to the new
    columns. Batches hold about ``limit`` bytes of the string column ``text``;
    without one they come as Spark makes them. Input columns that bear one of the
    new names can be read and are replaced; those in ``drop`` are read but not
    returned.
    """
    added = StructType.fromDDL(types)
    gone = {c.lower() for c in (*drop, *added.names)}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = setup()
        for batch in sliced(batches, text, limit) if text else batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *kernel(batch)], names=[*names, *added.names])

    return df.mapInArrow(run, StructType([*kept, *added.fields]))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` of every i, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    kind = np.int32 if max(total, int(starts.max(initial=0)) + total) < 1 << 31 else np.int64
    return np.arange(total, dtype=kind) + np.repeat((starts - (ends - lengths)).astype(kind), lengths)
