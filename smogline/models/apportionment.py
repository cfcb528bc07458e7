"""Source apportionment by non-negative matrix factorisation.

Each city's daily pollution is modelled as a sum of a few sources, each emitting pollutants in fixed proportions.
These source profiles are fitted by alternating least squares. Executors solve for the source contributions of their
own rows and return two small matrices of sums, which the driver uses to update the profiles.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smogline.functions.expressions import identifier, sql_list, aliased_columns
from smogline.models.saved import SavedModel
from smogline.schema import POLLUTANTS

# Marker pollutants for each source. They initialise the fit, which ties each learned factor to a source name.
SOURCE_MARKERS = {
    "traffic": ("carbon_monoxide", "nitrogen_monoxide", "nitrogen_dioxide"),
    "burning": ("carbon_monoxide", "fine_particles2_5"),
    "industry": ("sulphur_dioxide",),
    "dust": ("coarse_particles10",),
    "photochemistry": ("ozone",),
    "farming": ("ammonia",),
}
_SWEEPS = 40


def city_daily_means(valid_readings: DataFrame) -> DataFrame:
    """Return the mean of each pollutant per city and date, the input to the factorisation."""
    return valid_readings.groupBy("city", "date").agg(
        *aliased_columns(**{name: f"avg({name})" for name in POLLUTANTS})
    )


def _non_negative_solve(
    gram: np.ndarray, targets: np.ndarray, start: np.ndarray | None = None
) -> np.ndarray:
    """Solve the normal equations gram @ x = targets for each column by coordinate descent, subject to x >= 0."""
    solution = np.zeros_like(targets) if start is None else start.copy()
    for _ in range(_SWEEPS):
        for row in np.flatnonzero(np.diag(gram)):
            solution[row] = np.maximum(
                0,
                solution[row] + (targets[row] - gram[row] @ solution) / gram[row, row],
            )
    return solution


def _normalise_to_fractions(columns: np.ndarray) -> np.ndarray:
    totals = columns.sum(axis=0)
    return np.divide(columns, totals, out=np.zeros_like(columns), where=totals > 0)


@dataclass(frozen=True)
class SourceProfiles(SavedModel):
    """`profiles` holds each source's composition in pollutant order, with each pollutant divided by its `scale`.

    The scale is the pollutant's overall mean. Without scaling, carbon monoxide would dominate the fit.
    """

    scale: list[float]
    profiles: dict[str, list[float]]

    @classmethod
    def fit(
        cls,
        daily_means: DataFrame,
        markers: Mapping[str, Sequence[str]] = SOURCE_MARKERS,
        max_iterations: int = 20,
        tolerance: float = 1e-4,
    ) -> Self:
        """Fit on `city_daily_means` output, stopping once relative squared error improves by less than `tolerance`."""
        means = daily_means.selectExpr(*(f"avg({name})" for name in POLLUTANTS)).first()
        initial = np.array(
            [
                [1.0 if name in tracers else 0.05 for name in POLLUTANTS]
                for tracers in markers.values()
            ]
        )
        model = cls(
            [mean or 1.0 for mean in means],
            dict(zip(markers, _normalise_to_fractions(initial.T).T.tolist())),
        )
        previous_error = np.inf
        for _ in range(max_iterations):
            updated_model, error = model._improve(daily_means)
            if previous_error - error < tolerance:
                break
            model, previous_error = updated_model, error
        return model

    def _decompose(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return pollutant compositions and source contributions, with one column per input row.

        Each composition sums to 1 so that all rows have equal weight.
        """
        compositions = _normalise_to_fractions(
            np.array(
                [
                    batch[name].to_numpy() / scale
                    for name, scale in zip(POLLUTANTS, self.scale)
                ]
            )
        )
        profiles = np.array(list(self.profiles.values()))
        return compositions, _non_negative_solve(
            profiles @ profiles.T, profiles @ compositions
        )

    def _products(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stacked = np.vstack(self._decompose(batch))
            sums = (stacked @ stacked.T).ravel()
            yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    def _improve(self, daily_means: DataFrame) -> tuple[Self, float]:
        """Run one ALS iteration and return the updated model and the current model's relative squared error."""
        size = len(POLLUTANTS)
        partial_sums = daily_means.select(*POLLUTANTS).mapInArrow(
            self._products, "cell BIGINT, value DOUBLE"
        )
        sums = np.zeros((size + len(self.profiles),) * 2)
        for cell, value in partial_sums.groupBy("cell").sum("value").collect():
            sums.flat[cell] = value
        total = np.trace(sums[:size, :size])
        cross = sums[size:, :size]
        gram = sums[size:, size:]
        current = np.array(list(self.profiles.values()))
        error = (
            total - 2 * np.sum(current * cross) + np.sum(gram * (current @ current.T))
        )
        updated = _normalise_to_fractions(
            _non_negative_solve(gram, cross, start=current).T
        ).T
        return type(self)(
            self.scale, dict(zip(self.profiles, updated.tolist()))
        ), error / (total or 1)

    def _shares(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles = np.array(list(self.profiles.values()))
        for batch in batches:
            compositions, contributions = self._decompose(batch)
            residuals = np.abs(compositions - profiles.T @ contributions).sum(axis=0)
            shares = dict(zip(self.profiles, _normalise_to_fractions(contributions)))
            yield pa.record_batch(
                {
                    "city": batch["city"],
                    "date": batch["date"],
                    "unexplained": residuals,
                    **shares,
                }
            )

    def apportion(self, daily_means: DataFrame) -> DataFrame:
        """Return one row per city, date and source. Shares sum to 1, or are all 0 on a day with no pollution.

        `unexplained` is the absolute reconstruction error as a fraction of that day's pollutant composition.
        """
        sources = list(map(identifier, self.profiles))
        schema = f"city STRING, date STRING, unexplained DOUBLE, {sql_list(f'{name} DOUBLE' for name in sources)}"
        wide = daily_means.mapInArrow(self._shares, schema)
        return wide.unpivot(
            ["city", "date", "unexplained"], sources, "source", "share"
        ).select("city", "date", "source", "share", "unexplained")
