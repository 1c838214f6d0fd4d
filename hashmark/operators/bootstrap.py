"""Bootstrap confidence intervals for a ratio of sums, where each row holds one small sample."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

NUM_RESAMPLES = 2_000
_ROWS_PER_BATCH = 512


def bootstrap_ratio_interval(
    numerators: Column, denominators: Column, confidence_level: float = 0.9
) -> Column:
    """Return ``low`` and ``high`` bounds for sum(numerators) / sum(denominators), resampling pairs with replacement.

    Both columns must be arrays of equal length, with positive denominators. Resampling depends only on that
    length, so results are deterministic across partitions and retries. It runs as a matrix product within the
    task, because exploding the draws would multiply the row count by tens of thousands.
    """
    tail_probability = (1 - confidence_level) / 2

    @pandas_udf("low double, high double")
    def interval(
        numerator_arrays: pd.Series, denominator_arrays: pd.Series
    ) -> pd.DataFrame:
        bounds = np.empty((len(numerator_arrays), 2))
        sizes = numerator_arrays.map(len).to_numpy()
        for size in np.unique(sizes):
            row_indices = np.flatnonzero(sizes == size)
            counts = _resample_counts(int(size))
            for batch in np.array_split(
                row_indices, len(row_indices) // _ROWS_PER_BATCH + 1
            ):
                ratios = (np.stack(numerator_arrays.values[batch]) @ counts) / (
                    np.stack(denominator_arrays.values[batch]) @ counts
                )
                bounds[batch] = np.quantile(
                    ratios,
                    [tail_probability, 1 - tail_probability],
                    axis=1,
                    method="inverted_cdf",
                ).T
        return pd.DataFrame(bounds, columns=["low", "high"])

    return interval(numerators, denominators)


def _resample_counts(size: int) -> np.ndarray:
    """Return draw counts per element (row) and resample (column), enumerating all resamples for small sizes."""
    if size**size <= 2 * NUM_RESAMPLES:
        draws = np.indices((size,) * size).reshape(size, -1)
        return np.stack(
            [(draws == element).sum(axis=0) for element in range(size)]
        ).astype(float)
    return (
        np.random.default_rng(size)
        .multinomial(size, np.full(size, 1 / size), NUM_RESAMPLES)
        .T.astype(float)
    )
