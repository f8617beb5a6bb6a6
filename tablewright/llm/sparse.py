"""Sparse feature matrices for linear models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import row_sums, run_offsets
from tablewright.llm.batches import nest, numbers, unnest

SPARSE_ROW_TYPE = "array<struct<feature: int, value: float>>"


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, flat_indices: np.ndarray, num_rows: int, num_features: int
    ) -> "SparseRows":
        """Build a count matrix from occurrences encoded as ``row * num_features + feature``."""
        flat_indices = np.sort(flat_indices)
        runs = run_offsets(flat_indices)
        flat_indices = flat_indices[runs[:-1]].astype(np.int64)
        row_starts = np.arange(num_rows + 1) * num_features
        offsets = np.searchsorted(flat_indices, row_starts)
        return cls(
            offsets,
            flat_indices - np.repeat(row_starts[:-1], np.diff(offsets)),
            np.diff(runs),
        )

    @classmethod
    def from_arrow(cls, rows: pa.Array) -> "SparseRows":
        """Build from an Arrow column of type ``SPARSE_ROW_TYPE``."""
        entries, offsets = unnest(rows)
        return cls(
            offsets, numbers(entries.field("feature")), numbers(entries.field("value"))
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow column of type ``SPARSE_ROW_TYPE``."""
        return nest(self.offsets, feature=self.features, value=self.values)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a vector with one weight per feature."""
        return row_sums(weights[self.features] * self.values, self.offsets, np.float64)

    def weighted_sum(self, weights: np.ndarray, num_features: int) -> np.ndarray:
        """Return the weighted sum of the rows."""
        terms = np.repeat(weights, np.diff(self.offsets)) * self.values
        return np.bincount(self.features, terms, minlength=num_features).astype(
            np.float64
        )
