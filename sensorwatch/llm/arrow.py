"""Arrow batches in slices of bounded text size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """The batch's rows in order, some at a time.

    The texts, binary values or lists in ``column`` of a slice have about
    ``size`` characters, bytes or items together; a larger one is taken alone.
    """
    values = batch.column(column)
    measure = pc.utf8_length if pa.types.is_string(values.type) else pc.binary_length if pa.types.is_binary(values.type) else pc.list_value_length
    lengths = measure(values)
    ends = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(batch):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(first, last - first)
        first = last


def lists(values: list[np.ndarray], item_type: pa.DataType) -> pa.ListArray:
    """A list column with one array per row."""
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat).cast(item_type))
