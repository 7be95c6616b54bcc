"""Comparing vectors by 8-bit products whose rounding errors are bounded."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """The vector is not NULL or zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """List column of equally long vectors as doubles."""
    flat = vectors.combine_chunks()
    flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


class Quantised:
    """Rows as 8-bit integers times a scale, with each row's rounding error.

    For any rows x and y with the roundings x' and y', x.y lies within
    |x'| err(y) + err(x) |y| of x'.y'.  Integer products are exact in single
    precision for up to 1,040 components, so they are summed in pieces of
    1,024.
    """

    def __init__(self, rows: np.ndarray) -> None:
        self.scale = np.abs(rows).max(axis=1) / 127
        self.codes = np.rint(rows / self.scale[:, None]).astype(np.int8)
        rounded = self.codes * self.scale[:, None]
        self.norm = np.sqrt(np.square(rows).sum(axis=1))
        self.rounded_norm = np.sqrt(np.square(rounded).sum(axis=1))
        self.error = np.sqrt(np.square(rows - rounded).sum(axis=1))

    def products(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Inner products of all rows with all of ``other``, and their error bounds."""
        total = 0.0
        for k in range(0, self.codes.shape[1], 1024):
            part = slice(k, k + 1024)
            total = total + self.codes[:, part].astype(np.float32) @ other.codes[:, part].T.astype(np.float32)
        bound = np.outer(self.rounded_norm, other.error) + np.outer(self.error, other.norm)
        # the slack covers the double-precision sums themselves
        return total * np.outer(self.scale, other.scale), bound + 1e-12 * np.outer(self.norm, other.norm)
