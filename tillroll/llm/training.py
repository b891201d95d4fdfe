"""Bounded samples of labelled rows for training the small classifiers."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 1 << 62


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest hashes, so the sample is independent of partitioning."""
    row_hash = pmod(xxhash64(*df.columns), lit(_HASH_RANGE))
    # Pre-filter, or every partition would send its own top rows to the single task that applies the limit.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash < fraction * _HASH_RANGE).orderBy(row_hash).limit(max_rows)
    )


def collect_training_arrays(
    sample: DataFrame, features: Sequence[str], label: str
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded sample as a feature matrix and boolean labels, sorted so training is reproducible."""
    rows = sorted(sample.select(*features, label).collect())
    matrix = np.array(rows, float).reshape(len(rows), len(features) + 1)
    return matrix[:, :-1], matrix[:, -1] > 0
