"""Multivariate models of the eight pollutants, based on their log-scale means and covariances.

A single aggregation over the readings produces an 8x8 covariance matrix. Coefficients are solved on the driver and
embedded in Spark column expressions as literals.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smogline.functions.expressions import (
    select_with_pushdown_barrier,
    sql_list,
    aliased_columns,
    number,
    array_literal,
    text,
    weighted_sum,
)
from smogline.operators.soundness import is_concentration
from smogline.schema import POLLUTANTS

# A correlation matrix with an eigenvalue below this is numerically singular, given double-precision summation error.
_SINGULARITY_TOLERANCE = 1e-11


def _log_transform(readings: DataFrame, centre: np.ndarray, *keep: str) -> DataFrame:
    log_exprs = {
        name: f"log1p({name}) - {number(offset)}"
        for name, offset in zip(POLLUTANTS, centre)
    }
    return readings.select(*keep, *aliased_columns(**log_exprs))


@dataclass(frozen=True)
class LogMoments:
    """The mean and population covariance of ln(1 + value) over the pollutants, in column order."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, valid_readings: DataFrame) -> LogMoments:
        """Compute the moments of the readings.

        Values are shifted by one sample reading for numerical stability, so constant columns have exactly zero variance.
        """
        num_pollutants = len(POLLUTANTS)
        sample = valid_readings.selectExpr(
            *(f"log1p({name})" for name in POLLUTANTS)
        ).first()
        if sample is None:
            return cls(
                np.zeros(num_pollutants), np.zeros((num_pollutants, num_pollutants))
            )
        pairs = combinations_with_replacement(POLLUTANTS, 2)
        count, sums, product_sums = (
            _log_transform(valid_readings, np.array(sample))
            .selectExpr(
                "count(*)",
                f"array({sql_list(f'sum({name})' for name in POLLUTANTS)})",
                f"array({sql_list(f'sum({a} * {b})' for a, b in pairs)})",
            )
            .first()
        )
        shifted_mean = np.array(sums) / count
        second_moments = np.zeros((num_pollutants, num_pollutants))
        upper_indices = np.triu_indices(num_pollutants)
        second_moments[upper_indices] = second_moments.T[upper_indices] = (
            np.array(product_sums) / count
        )
        return cls(
            np.array(sample) + shifted_mean,
            second_moments - np.outer(shifted_mean, shifted_mean),
        )

    def correlation(
        self, indices: list[int] | slice = slice(None)
    ) -> np.ndarray | None:
        """Return the correlation matrix of the selected pollutants, or None if any of them is constant."""
        covariance = self.covariance[indices][:, indices]
        variances = np.diag(covariance)
        return (
            covariance / np.sqrt(np.outer(variances, variances))
            if variances.min() > 0
            else None
        )

    def independent(self, indices: list[int] | slice = slice(None)) -> bool:
        """Return whether the selected pollutants are linearly independent."""
        correlation = self.correlation(indices)
        return (
            correlation is not None
            and np.linalg.eigvalsh(correlation)[0] > _SINGULARITY_TOLERANCE
        )


def pollutant_components(
    valid_readings: DataFrame, num_components: int = 3
) -> DataFrame:
    """Return the top principal components of the correlation matrix, each signed so its largest loading is positive."""
    correlation = LogMoments.of(valid_readings).correlation()
    schema = pa.schema(
        {
            "component": pa.int32(),
            "pollutant": pa.string(),
            "loading": pa.float64(),
            "variance_share": pa.float64(),
        }
    )
    rows = []
    if correlation is not None:
        eigenvalues, eigenvectors = np.linalg.eigh(correlation)
        for component in range(1, num_components + 1):
            eigenvector = eigenvectors[:, -component]
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            variance_share = eigenvalues[-component] / len(POLLUTANTS)
            rows += [
                dict(zip(schema.names, (component, *entry, variance_share)))
                for entry in zip(POLLUTANTS, loadings)
            ]
    return valid_readings.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, schema)
    )


def unusual_pollutant_mixes(
    valid_readings: DataFrame, threshold: float = 40
) -> DataFrame:
    """Return outlier readings whose squared Mahalanobis distance from the mean exceeds `threshold`.

    The result is empty if the covariance matrix is singular, as the distance is then undefined.
    """
    moments = LogMoments.of(valid_readings)
    keep = ["message_id", "city", "date", "time", "aqi"]
    if not moments.independent():
        return valid_readings.limit(0).selectExpr(*keep, "0D AS score")
    whitening = np.linalg.inv(np.linalg.cholesky(moments.covariance))
    score = " + ".join(f"pow({weighted_sum(row, POLLUTANTS)}, 2)" for row in whitening)
    return select_with_pushdown_barrier(
        _log_transform(valid_readings, moments.mean, *keep), keep, score=score
    ).where(f"score > {number(threshold)}")


def _least_squares_weights(moments: LogMoments, target: int) -> str:
    """Build a SQL array of the intercept and each pollutant's slope, with 0 for the target.

    The expression is NULL if there is no unique solution.
    """
    predictors = [index for index in range(len(POLLUTANTS)) if index != target]
    if not moments.independent(predictors):
        return "CAST(NULL AS ARRAY<DOUBLE>)"
    slopes = np.linalg.solve(
        moments.covariance[np.ix_(predictors, predictors)],
        moments.covariance[predictors, target],
    )
    return array_literal(
        [
            moments.mean[target] - slopes @ moments.mean[predictors],
            *np.insert(slopes, target, 0),
        ]
    )


def impute_missing_pollutants(decoded: DataFrame, moments: LogMoments) -> DataFrame:
    """For each decodable reading missing exactly one pollutant, impute it from the other seven by least squares."""
    weights = f"array({sql_list(_least_squares_weights(moments, target) for target in range(len(POLLUTANTS)))})"
    features = (
        f"array(1D, {sql_list(f'log1p(coalesce({name}, 0))' for name in POLLUTANTS)})"
    )
    log_estimate = f"aggregate(zip_with(element_at({weights}, missing), {features}, (w, x) -> w * x), 0D, (a, b) -> a + b)"
    missing_position = f"int(array_position(array({sql_list(f'{name} IS NULL' for name in POLLUTANTS)}), true))"
    valid_count = f"size(filter(array({sql_list(POLLUTANTS)}), level -> {is_concentration('level')}))"
    output_columns = aliased_columns(
        pollutant=f"element_at(array({sql_list(map(text, POLLUTANTS))}), missing)",
        estimate=f"if({log_estimate} < 0, 0D, expm1({log_estimate}))",
    )
    return (
        decoded.where("reason = 'null_value'")
        .select("*", *aliased_columns(missing=missing_position))
        .where(f"missing > 0 AND {valid_count} = {len(POLLUTANTS) - 1}")
        .select("message_offset", "message_id", *output_columns)
    )
