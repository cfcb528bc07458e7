"""Estimate the service's air quality index (AQI) from pollutant concentrations."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from smogline.functions.expressions import (
    sql_list,
    aliased_columns,
    number,
    array_literal,
)
from smogline.models.saved import SavedModel
from smogline.operators.readings import DECODABLE
from smogline.operators.soundness import NUMBER_RULES, is_concentration
from smogline.schema import AQI_LEVELS, POLLUTANTS

# Candidate quantiles for each AQI level's upper bounds. Lower quantiles tolerate more label noise.
_COVERAGES = (1.0, 0.999, 0.995, 0.99, 0.98, 0.95, 0.9)
_SKETCH_SIZE = 4000


@dataclass(frozen=True)
class AqiBandModel(SavedModel):
    """Learned AQI breakpoints. An AQI assigns each pollutant to a band and reports the worst band.

    `edges` has one row for each of `levels` except the last, holding each pollutant's maximum concentration.
    """

    levels: list[int]
    edges: list[list[float]]

    @classmethod
    def fit(cls, valid_readings: DataFrame) -> Self:
        """Fit in two passes: compute candidate edges from each level's upper quantiles, then pick the most accurate."""
        quantile_exprs = sql_list(
            f"kll_sketch_get_quantile_double(kll_sketch_agg_double({name}, {_SKETCH_SIZE}), {array_literal(_COVERAGES)})"
            for name in POLLUTANTS
        )
        level_quantiles = sorted(
            valid_readings.groupBy("aqi")
            .agg(*aliased_columns(upper=f"array({quantile_exprs})"))
            .collect()
        )
        levels = [row.aqi for row in level_quantiles] or [AQI_LEVELS[0]]
        if len(levels) == 1:
            return cls(levels, [])
        monotonic_edges = np.maximum.accumulate(
            [row.upper for row in level_quantiles[:-1]]
        )
        candidates = [
            cls(levels, edges) for edges in np.moveaxis(monotonic_edges, 2, 0).tolist()
        ]
        correct_counts = valid_readings.selectExpr(
            *(f"sum(int(aqi = {model.index()}))" for model in candidates)
        ).first()
        return candidates[correct_counts.index(max(correct_counts))]

    def index(self) -> str:
        """Return a SQL expression that estimates the AQI from the pollutant columns."""
        conditions = (
            " AND ".join(
                f"{name} <= {number(edge)}" for name, edge in zip(POLLUTANTS, row)
            )
            for row in self.edges
        )
        cases = (
            f"WHEN {condition} THEN {level}"
            for condition, level in zip([*conditions, "true"], self.levels)
        )
        return f"CASE {' '.join(cases)} END"


def estimate_missing_aqi(
    decoded: DataFrame, stored: DataFrame, model: AqiBandModel
) -> DataFrame:
    """Estimate the AQI of each message with valid pollutant concentrations, including those rejected for a null AQI.

    `held_out` flags messages suitable for model evaluation: those that report a valid AQI and are not in `stored`.
    """
    has_valid_pollutants = " AND ".join(map(is_concentration, POLLUTANTS))
    messages = decoded.where(
        f"({DECODABLE} OR reason = 'null_aqi') AND {has_valid_pollutants}"
    )
    evaluation_cols = aliased_columns(
        reported_aqi="aqi",
        held_out=f"({NUMBER_RULES['aqi']} AND stored IS NULL) IS TRUE",
    )
    return (
        messages.select(
            "message_offset",
            "message_id",
            "aqi",
            *aliased_columns(estimated_aqi=model.index()),
        )
        .join(stored.selectExpr("message_id", "true AS stored"), "message_id", "left")
        .select("message_offset", *evaluation_cols, "estimated_aqi")
    )
