"""Linear regression that estimates token counts from word counts."""

from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneprep.schemas import LENGTH_COLUMNS

COEFFICIENTS = (
    "intercept",
    "per_instruction_word",
    "per_input_word",
    "per_output_word",
)


def fit_token_estimator(counts_df: DataFrame) -> DataFrame:
    """Fit ``n_tokens`` by least squares on the train split.

    Returns one row with the coefficients and ``test_rmse``, or nulls if there is no unique
    solution. Both the fit and its error are derived from cross-product sums, so the records are
    tokenized and scanned once. Exact arithmetic detects a singular system without a tolerance.
    """
    moments = _compute_moments_by_split(
        counts_df.filter(F.col("split").isin("train", "test"))
    )
    result = dict.fromkeys([*COEFFICIENTS, "test_rmse"])
    solution = (
        _solve_normal_equations(moments["train"][:-1]) if "train" in moments else None
    )
    if solution is not None:
        result.update(zip(COEFFICIENTS, map(float, solution), strict=True))
        if "test" in moments:
            residual_coefs = np.append(solution, -1)
            test_moments = moments["test"]
            result["test_rmse"] = (
                float(
                    residual_coefs @ test_moments @ residual_coefs / test_moments[0, 0]
                )
                ** 0.5
            )
    result_cols = (
        F.lit(value).cast("double").alias(name) for name, value in result.items()
    )
    return counts_df.sparkSession.range(1, numPartitions=1).select(*result_cols)


def _compute_moments_by_split(counts_df: DataFrame) -> dict[str, np.ndarray]:
    """Compute each split's Gram matrix over the intercept, word counts and token count."""
    terms = [
        F.lit(1),
        *(F.col(name).cast("bigint") for name in (*LENGTH_COLUMNS, "n_tokens")),
    ]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = F.array(
        *(F.sum((terms[i] * terms[j]).cast("decimal(38, 0)")) for i, j in index_pairs)
    )
    moments = {}
    for split, values in counts_df.groupBy("split").agg(sums).collect():
        matrix = moments[split] = np.empty((len(terms), len(terms)), object)
        for (i, j), value in zip(index_pairs, values, strict=True):
            matrix[i, j] = matrix[j, i] = Fraction(value)
    return moments


def _solve_normal_equations(augmented: np.ndarray) -> np.ndarray | None:
    """Solve the normal equations ``[A | b]`` by Gauss-Jordan elimination.

    Returns None on a zero pivot, which for normal equations implies that A is singular.
    """
    for index in range(len(augmented)):
        if augmented[index, index] == 0:
            return None
        pivot_row = augmented[index] / augmented[index, index]
        augmented = augmented - np.outer(augmented[:, index], pivot_row)
        augmented[index] = pivot_row
    return augmented[:, -1]
