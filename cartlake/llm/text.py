"""Apply a Python text function to a table of documents, one bounded piece at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: UTF-8 bytes of text that one call of a text function gets; a longer text comes alone.
PIECE_BYTES = 1 << 23


def pieces(batch: pa.RecordBatch, text: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of the batch with at most about `most` bytes of text each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes.astype(np.int64)) // most
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8; null gives an empty text."""
    return pc.fill_null(column.cast(pa.large_binary()), b"").to_pylist()


def map_texts(docs: DataFrame, compute: Callable[[list[bytes]], Sequence], fields: str,
              text: str = "text", keep_text: bool = False) -> DataFrame:
    """Put the columns `fields` (DDL) in the place of the text column, and of columns with their names; others stay.

    `compute` gets a list of UTF-8 texts and returns a sequence of values per
    field.  With `keep_text` the text stays too.
    """
    added = StructType.fromDDL(fields)
    kept = [f for f in docs.schema.fields if f.name not in added.names and (keep_text or f.name != text)]
    names = [f.name for f in [*kept, *added.fields]]
    types = [to_arrow_type(f.dataType) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                values = compute(utf8(piece.column(text)))
                columns = [piece.column(f.name) for f in kept]
                columns += [pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(run, StructType([*kept, *added.fields]))
