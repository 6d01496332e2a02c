"""Iterative proportional fitting (Deming and Stephan, 1940) of one small contingency table per row."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def fit_to_margins(
    cells: Column, row_totals: Column, column_totals: Column, iterations: int
) -> Column:
    """Scale a table's rows and then its columns to their marginal totals, repeating `iterations` times.

    `cells` and the result are arrays in row-major order. All tables must have the same shape and contain no
    nulls. Rows and columns that sum to zero stay zero.

    Spark interprets array loops element by element, so this is vectorized with NumPy over each batch of tables.
    """

    @arrow_udf("array<double>")
    def fit(*arrays: pa.Array) -> pa.Array:
        batch_size = len(arrays[0])
        flat_cells, row_margins, col_margins = (
            array.flatten().to_numpy().reshape(batch_size, -1) for array in arrays
        )
        tables = flat_cells.reshape(
            batch_size, row_margins.shape[1], col_margins.shape[1]
        ).astype(float)
        for _ in range(iterations):
            for margins, axis in (
                (row_margins[:, :, None], 2),
                (col_margins[:, None, :], 1),
            ):
                sums = tables.sum(axis, keepdims=True)
                tables = tables * margins / np.where(sums > 0, sums, 1)
        return pa.ListArray.from_arrays(
            np.arange(batch_size + 1) * flat_cells.shape[1], tables.ravel()
        )

    return fit(cells, row_totals, column_totals)
