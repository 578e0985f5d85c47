"""Shared training utilities: deterministic bounded sampling and a small optimiser."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across reruns and retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def collect_sample(
    df: DataFrame, key: str, max_rows: int, rate: Column | float | None = None
) -> pa.Table:
    """Collect roughly a ``rate`` fraction of the rows, up to ``max_rows``, sampled and ordered by a hash of ``key``.

    If ``rate`` is omitted, it is derived from a row count to target ``max_rows``. Unsampled rows are filtered
    out before any data is shuffled or collected.
    """
    rate = max_rows / max(df.count(), 1) if rate is None else rate
    scaled_hash = uniform_hash(key, F.lit("sample")) / rate
    return df.filter(scaled_hash < 1).orderBy(scaled_hash).limit(max_rows).toArrow()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise_with_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    n_steps: int,
    rate: float,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015), decaying the learning rate linearly from ``rate`` towards zero."""
    weights = initial_weights
    moment1 = 0.0
    moment2 = 0.0
    for step in range(1, n_steps + 1):
        grad = grad_fn(weights)
        moment1 = 0.8 * moment1 + 0.2 * grad
        moment2 = 0.95 * moment2 + 0.05 * grad**2
        direction = (
            moment1 / (1 - 0.8**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
        )
        weights = weights - rate * (1 - (step - 1) / n_steps) * direction
    return weights
