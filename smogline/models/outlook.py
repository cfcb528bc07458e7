"""Six-hour forecasts per site: PM2.5 concentration and the probability of high-AQI onset.

Both models are linear in features that use only data up to the current hour. They are fitted with MLlib and
scored as column expressions. They have no site-specific parameters, so they also apply to unseen sites.
"""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from smogline.analytics.timelines import hourly_range_window, site_hours
from smogline.functions import clock
from smogline.functions.expressions import aliased_columns, number, text, weighted_sum
from smogline.models.saved import SavedModel
from smogline.schema import IS_HIGH, POLLUTANTS, SITE_COLUMNS

HORIZON_HOURS = 6

_LOG_PM25 = "log_fine_particles2_5"
_LEVEL_FEATURES = {f"log_{name}": f"log1p(avg({name}))" for name in POLLUTANTS} | {
    "aqi": "max(aqi)"
}
_CONTEXT_FEATURES = {
    **{
        f"pm25_{span}h": f"avg({_LOG_PM25}) {hourly_range_window(1 - span, 0)}"
        for span in (3, 24)
    },
    "pm25_day_before_target": f"""coalesce(
        avg({_LOG_PM25}) {hourly_range_window(HORIZON_HOURS - 25, HORIZON_HOURS - 23)},
        avg({_LOG_PM25}) {hourly_range_window(-23, 0)})""",
    "pm25_so_far": f"avg({_LOG_PM25}) {hourly_range_window(None, 0)}",
    "high_share_24h": f"avg(int({IS_HIGH})) {hourly_range_window(-23, 0)}",
    "high_share_so_far": f"avg(int({IS_HIGH})) {hourly_range_window(None, 0)}",
    "aqi_so_far": f"avg(aqi) {hourly_range_window(None, 0)}",
    **{
        f"{trig_fn}_{period}h": f"{trig_fn}(pmod(hour, {period}) * {number(2 * math.pi / period)})"
        for trig_fn in ("sin", "cos")
        for period in (24, 12)
    },
}
FEATURES = (*_LEVEL_FEATURES, *_CONTEXT_FEATURES)

# The logarithm of the largest concentration that the readings table can hold.
_MAX_LOG_VALUE = 88.7


def build_hourly_features(valid_readings: DataFrame) -> DataFrame:
    """Build the features and the labels `actual_pm25` and `turned_high` for each site and hour with readings."""
    labels = aliased_columns(
        actual_pm25=f"max(current_pm25) {hourly_range_window(HORIZON_HOURS, HORIZON_HOURS)}",
        turned_high=f"bool_or({IS_HIGH}) {hourly_range_window(1, HORIZON_HOURS)}",
    )
    hourly_aggregates = site_hours(
        valid_readings, current_pm25="avg(fine_particles2_5)", **_LEVEL_FEATURES
    )
    return hourly_aggregates.select("*", *aliased_columns(**_CONTEXT_FEATURES), *labels)


def split_train_test(
    features: DataFrame, first_test_day: str
) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets at `first_test_day` (yyyy-MM-dd).

    To avoid leakage, training uses only rows whose labels were fully known before that day.
    """
    cutoff_hour = f"unix_date(DATE{text(first_test_day)}) * 24L"
    return features.where(f"hour < {cutoff_hour} - {HORIZON_HOURS}"), features.where(
        f"hour >= {cutoff_hour}"
    )


@dataclass(frozen=True)
class OutlookModel(SavedModel, ABC):
    """Base class for linear forecast models, with a weight per feature and an intercept."""

    weights: dict[str, float]
    intercept: float

    @classmethod
    @abstractmethod
    def fit(cls, features: DataFrame) -> Self:
        """Fit the model on the labelled rows from `build_hourly_features`."""

    @abstractmethod
    def predict(self, features: DataFrame) -> DataFrame:
        """Return the prediction for each site and hour, along with the label where available."""

    @classmethod
    def _fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        training_data: DataFrame,
        label: str,
    ) -> Self:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        model = estimator.fit(
            assembler.transform(training_data).select(
                "features", *aliased_columns(label=label)
            )
        )
        return cls(
            dict(zip(FEATURES, model.coefficients.toArray().tolist())), model.intercept
        )

    def _score(self) -> str:
        return f"({number(self.intercept)} + {weighted_sum(self.weights.values(), self.weights)})"


class FineParticleForecast(OutlookModel):
    """Linear regression on log PM2.5. The log scale targets the median, which minimises absolute error."""

    @classmethod
    def fit(cls, features: DataFrame) -> Self:
        """Fit the regression, falling back to a persistence (no-change) forecast if there are no labelled rows."""
        training_data = features.where("actual_pm25 IS NOT NULL")
        if training_data.isEmpty():
            return cls({_LOG_PM25: 1.0}, 0.0)
        return cls._fit(
            LinearRegression(solver="normal", regParam=1e-3),
            training_data,
            "log1p(actual_pm25)",
        )

    def predict(self, features: DataFrame) -> DataFrame:
        forecast = aliased_columns(
            forecast_pm25=f"expm1(greatest(0D, least({self._score()}, {number(_MAX_LOG_VALUE)})))"
        )
        hour_start = aliased_columns(hour_start=clock.hour_start("hour"))
        return features.select(
            *SITE_COLUMNS, *hour_start, "current_pm25", "actual_pm25", *forecast
        )


class OnsetClassifier(OutlookModel):
    """Logistic regression for high-AQI onset, over the hours in which a site's AQI is not already high."""

    @classmethod
    def fit(cls, features: DataFrame) -> Self:
        """Fit the classifier, falling back to a constant smoothed base rate unless both classes are present."""
        training_data = features.where(f"NOT {IS_HIGH} AND turned_high IS NOT NULL")
        positives, negatives = training_data.selectExpr(
            "count_if(turned_high)", "count_if(NOT turned_high)"
        ).first()
        if not (positives and negatives):
            return cls({"aqi": 0.0}, math.log((positives + 1) / (negatives + 1)))
        return cls._fit(
            LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4),
            training_data,
            "double(turned_high)",
        )

    def predict(self, features: DataFrame) -> DataFrame:
        current_columns = aliased_columns(
            hour_start=clock.hour_start("hour"), current_aqi="aqi"
        )
        probability = aliased_columns(probability=f"1 / (1 + exp(-{self._score()}))")
        return features.where(f"NOT {IS_HIGH}").select(
            *SITE_COLUMNS, *current_columns, "turned_high", *probability
        )
