"""Run a function over the texts of a DataFrame in Arrow slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 8_000_000
"""Text handed to a function at once; a longer single text still comes whole."""

Columns = Sequence[pa.Array]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text, at least one row each."""
    first, size = 0, 0
    for row, n in enumerate(pc.binary_length(texts).to_pylist()):
        if size and size + (n or 0) > limit:
            yield first, row
            first, size = row, 0
        size += n or 0
    if first < len(texts):
        yield first, len(texts)


def map_texts(df: DataFrame, keep: Sequence[str], text: str, outputs: str,
              start: Callable[[], Callable[[list[str]], Columns]], slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``keep`` columns of ``df`` and, per row, what a function finds in its text.

    ``start`` runs once in each task and returns the function from a list of
    texts (NULL comes as an empty text) to one Arrow array per column of the
    DDL string ``outputs``, which names them one by one. Other columns of ``df`` are not read.
    """
    kept = df.select(*[F.col(c) for c in keep], F.col(text).cast("string").alias("__text"))
    schema = ", ".join(f"`{c}` {kept.schema[c].dataType.simpleString()}" for c in keep) + ", " + outputs
    names = [part.split()[0].strip("`") for part in outputs.split(", ")]
    width = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for first, end in slices(batch.column(width), slice_bytes):
                part = batch.slice(first, end - first)
                found = work([t or "" for t in part.column(width).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns[:width], *found], [*keep, *names])

    return kept.mapInArrow(run, schema)
