"""Plans for sketches and models. Each is persisted first, and results are computed from the saved artifact."""

from pyspark.sql import DataFrame, SparkSession

from smogline.analytics.sketches import QuantileSketches, SiteSketches
from smogline.models import apportionment, city_kinds, index_bands, mixtures, outlook
from smogline.models.saved import SavedModel
from smogline.operators.readings import STORABLE, decode_readings
from smogline.sinks.id_filter import StoredIdFilter
from smogline.sources.dataset import Dataset
from smogline.storage import materialize, materialized, scratch_folder

FIRST_TEST_DAY = "2024-03-01"


def _save_and_reload[Model: SavedModel](spark: SparkSession, model: Model) -> Model:
    path = scratch_folder(spark, "model")
    model.save(spark, path)
    return model.load(spark, path)


def approx_pollutant_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate network-wide pollutant percentiles per day and overall from daily sketches."""
    sketches = QuantileSketches(spark, scratch_folder(spark, "sketches"))
    sketches.update(Dataset(spark, folder).sound_readings())
    return sketches.percentiles()


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of reporting and alerting sites per day and trailing week from daily sketches."""
    sketches = SiteSketches(spark, scratch_folder(spark, "sketches"))
    sketches.update(Dataset(spark, folder).sound_readings())
    return sketches.counts()


def approx_already_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Flag storable messages that may already be stored, using an approximate membership filter of stored ids."""
    dataset = Dataset(spark, folder)
    id_filter = StoredIdFilter(spark, scratch_folder(spark, "filter"))
    id_filter.build(dataset.stored_readings())
    storable = decode_readings(dataset.reading_messages()).where(STORABLE)
    return id_filter.screen(storable.select("message_offset", "message_id"))


def _backtest(
    kind: type[outlook.OutlookModel], dataset: Dataset, first_test_day: str
) -> DataFrame:
    with materialized(
        outlook.build_hourly_features(dataset.sound_readings())
    ) as features:
        training_data, test_data = outlook.split_train_test(features, first_test_day)
        return materialize(
            _save_and_reload(dataset.spark, kind.fit(training_data)).predict(test_data)
        )


def forecast_fine_particles(
    spark: SparkSession, folder: str, first_test_day: str = FIRST_TEST_DAY
) -> DataFrame:
    """Backtest six-hour PM2.5 forecasts from `first_test_day` onward, training on earlier days."""
    return _backtest(
        outlook.FineParticleForecast, Dataset(spark, folder), first_test_day
    )


def predict_alert_onset(
    spark: SparkSession, folder: str, first_test_day: str = FIRST_TEST_DAY
) -> DataFrame:
    """Backtest six-hour high-AQI onset probabilities from `first_test_day` onward, training on earlier days."""
    return _backtest(outlook.OnsetClassifier, Dataset(spark, folder), first_test_day)


def estimate_missing_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each topic message's AQI from its pollutants, using a model fitted on the stored readings."""
    dataset = Dataset(spark, folder)
    model = _save_and_reload(
        spark, index_bands.AqiBandModel.fit(dataset.sound_readings())
    )
    return index_bands.estimate_missing_aqi(
        decode_readings(dataset.reading_messages()), dataset.stored_readings(), model
    )


def impute_missing_pollutants(spark: SparkSession, folder: str) -> DataFrame:
    """For each message missing exactly one pollutant, impute it from the other seven."""
    dataset = Dataset(spark, folder)
    moments = mixtures.LogMoments.of(dataset.sound_readings())
    return mixtures.impute_missing_pollutants(
        decode_readings(dataset.reading_messages()), moments
    )


def pollutant_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three principal components of the pollutants."""
    return mixtures.pollutant_components(Dataset(spark, folder).sound_readings())


def unusual_pollutant_mixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings whose pollutant concentrations are multivariate outliers."""
    return mixtures.unusual_pollutant_mixes(Dataset(spark, folder).sound_readings())


def cluster_city_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Group cities into five clusters by pollutant profile."""
    return city_kinds.cluster_city_profiles(Dataset(spark, folder).sound_readings())


def source_apportionment(spark: SparkSession, folder: str) -> DataFrame:
    """Apportion each city's daily pollution among source profiles fitted on the readings."""
    daily_means = materialize(
        apportionment.city_daily_means(Dataset(spark, folder).sound_readings())
    )
    return _save_and_reload(
        spark, apportionment.SourceProfiles.fit(daily_means)
    ).apportion(daily_means)
