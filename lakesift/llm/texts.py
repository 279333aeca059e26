"""Helpers shared by the operations that look at texts inside Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of text that a worker turns into Python objects at a time.
RUN_BYTES = 1 << 20
# Derived tables are broadcast up to this size, written as text, and shuffled beyond.
BROADCAST_BYTES = 64 << 20


def text_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[list[str]]:
    """Cut a column of texts into consecutive runs of about ``run_bytes``; NULL becomes ``''``.

    A text longer than that is never cut, so memory is bounded by the longest text.
    """
    if len(texts) == 0:
        return
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    block = (np.cumsum(sizes, dtype=np.int64) - sizes) // run_bytes
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    for start, stop in zip(cuts, cuts[1:]):
        yield pc.fill_null(texts.slice(start, stop - start), "").to_pylist()


def held_out(id_column: Column | str) -> Column:
    """True for the fifth of the documents kept aside for measuring a trained model.

    Decided by the CRC-32 of the id's text, so it never changes with the data's layout. A
    document without an id is not held out.
    """
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.coalesce(F.crc32(column.cast("string")) % 5 == 0, F.lit(False))


def broadcast_small(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcasting if it is small enough."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df
