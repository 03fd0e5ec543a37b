"""Extract the common factors in the daily returns of all currencies."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame

from ratehouse.operators.profiles import Profiles
from ratehouse.sources.scratch import create_local_df

_FACTORS_SCHEMA = "factor int, rate_date date, weight double, explained_share double"


def compute_common_factors(profiles: Profiles, n_factors: int = 3) -> DataFrame:
    """Return the top principal components as a ``weight`` per date, with their explained variance ratios.

    The executors aggregate a date-by-date Gram matrix in one pass. Its size doesn't depend on the
    number of currencies, and its eigenvectors are exact even when the eigenvalues are close.
    """
    spark = profiles.rows.sparkSession
    if profiles.count < n_factors:
        return create_local_df(spark, [], _FACTORS_SCHEMA)

    vectors = profiles.rows.select(array_to_vector("profile").alias("profile"))
    gram = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors)).computeGramianMatrix()
    eigenvalues, eigenvectors = np.linalg.eigh(gram.toArray() / profiles.count)

    rows = []
    for factor in range(1, n_factors + 1):
        weights = eigenvectors[:, -factor]
        # An eigenvector's sign is arbitrary; fixing it makes runs comparable.
        weights = weights * np.sign(weights[np.abs(weights).argmax()])
        explained_share = max(eigenvalues[-factor], 0.0)
        rows += [
            (factor, day, weight, explained_share)
            for day, weight in zip(profiles.dates, weights)
        ]
    return create_local_df(spark, rows, _FACTORS_SCHEMA)
