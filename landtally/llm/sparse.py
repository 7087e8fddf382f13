"""Sparse feature matrices, with the matrix-vector products needed for training and scoring."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landtally.llm.arrays import sizes_to_offsets

ROW_TYPE = "array<struct<column: int, value: float>>"


@dataclass(frozen=True)
class SparseRows:
    """A ``height`` by ``width`` sparse matrix in coordinate (COO) format."""

    height: int
    width: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_hashes(
        cls, chunks: Iterable[tuple[np.ndarray, np.ndarray]], height: int, width: int
    ) -> "SparseRows":
        """Build hashed features as the square root of each bucket's relative frequency in its row.

        Every non-empty row has unit L2 norm. ``chunks`` must contain at least one
        ``(hashes, row_indices)`` pair.
        """
        index_chunks = (
            row_indices * width + (hashes % width).astype(np.int64)
            for hashes, row_indices in chunks
        )
        flat_indices, counts = map(
            np.concatenate, zip(*map(np.unique_counts, index_chunks))
        )
        flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
        counts, (rows, columns) = np.bincount(inverse, counts), np.divmod(
            flat_indices, width
        )
        return cls(
            height,
            width,
            rows,
            columns,
            np.sqrt(counts / np.bincount(rows, counts)[rows]),
        )

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> "SparseRows":
        """Build a sparse matrix from the non-zero entries of a dense one."""
        rows, columns = np.nonzero(matrix)
        return cls(*matrix.shape, rows, columns, matrix[rows, columns])

    @classmethod
    def side_by_side(cls, *blocks: "SparseRows") -> "SparseRows":
        """Stack matrices of equal height horizontally."""
        offsets = sizes_to_offsets([block.width for block in blocks])
        return cls(
            blocks[0].height,
            int(offsets[-1]),
            np.concatenate([block.rows for block in blocks]),
            np.concatenate(
                [block.columns + offset for block, offset in zip(blocks, offsets)]
            ),
            np.concatenate([block.values for block in blocks]),
        )

    @classmethod
    def from_arrow(cls, list_array: pa.Array, width: int) -> "SparseRows":
        """Build a sparse matrix from an Arrow array of ``ROW_TYPE``."""
        columns, values = (field.to_numpy() for field in list_array.flatten().flatten())
        rows = pc.list_parent_indices(list_array).to_numpy()
        return cls(
            len(list_array),
            width,
            rows,
            columns.astype(np.int64),
            values.astype(np.float64),
        )

    def to_arrow(self) -> pa.Array:
        """Convert the rows to an Arrow array of ``ROW_TYPE``."""
        order = np.argsort(self.rows, kind="stable")
        fields = [
            self.columns[order].astype(np.int32),
            self.values[order].astype(np.float32),
        ]
        offsets = sizes_to_offsets(np.bincount(self.rows, minlength=self.height))
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["column", "value"])
        )

    def squared(self) -> "SparseRows":
        """Return the element-wise square of the matrix."""
        return replace(self, values=self.values**2)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``, given one weight per column."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ weights``, given one weight per row."""
        return np.bincount(self.columns, self.values * weights[self.rows], self.width)
