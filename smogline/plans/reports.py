"""Air-quality reports over the readings and locations tables."""

from pyspark.sql import DataFrame, SparkSession

from smogline.analytics import poll_choice, spatial, statistics, summaries, timelines
from smogline.sources.dataset import Dataset
from smogline.storage import scratch_folder


def city_day_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate air quality by city and day, with subtotals."""
    return summaries.city_day_rollup(Dataset(spark, folder).sound_readings())


def worst_cities_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten cities with the highest PM2.5 for each day."""
    return summaries.worst_cities_daily(Dataset(spark, folder).sound_readings())


def alert_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alerts that each threshold would have raised per day."""
    return summaries.alert_threshold_sweep(Dataset(spark, folder).stored_readings())


def daily_limit_exceedances(spark: SparkSession, folder: str) -> DataFrame:
    """Report the days on which each city exceeded each daily limit."""
    return summaries.daily_limit_exceedances(Dataset(spark, folder).sound_readings())


def dominant_pollutant(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's AQI level and the pollutant that determines it."""
    return summaries.dominant_pollutant(Dataset(spark, folder).sound_readings())


def daily_rhythm(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each city's air quality by hour of day, separately for weekdays and weekends."""
    return summaries.daily_rhythm(Dataset(spark, folder).sound_readings())


def grid_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate readings by day and grid cell at three zoom levels."""
    return summaries.grid_heatmap(Dataset(spark, folder).sound_readings())


def city_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact percentiles for each pollutant and city."""
    return statistics.city_percentiles(Dataset(spark, folder).stored_readings())


def pollutant_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlations between pollutants in each city."""
    return statistics.pollutant_correlations(Dataset(spark, folder).sound_readings())


def pollutant_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect pollutant outliers far above their site's baseline."""
    return statistics.pollutant_spikes(Dataset(spark, folder).stored_readings())


def city_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the PM2.5 trend for each city."""
    return statistics.city_trends(Dataset(spark, folder).sound_readings())


def rolling_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's rolling 24-hour PM2.5 mean and 8-hour ozone mean."""
    return timelines.rolling_exposure(Dataset(spark, folder).sound_readings())


def hourly_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each site's PM2.5 to hourly intervals and fill short gaps."""
    return timelines.hourly_gap_fill(Dataset(spark, folder).sound_readings())


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the intervals in which a site has no readings."""
    return timelines.coverage_gaps(Dataset(spark, folder).sound_readings())


def time_in_aqi_level(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minutes that each site spent at each AQI level per day."""
    return timelines.time_in_aqi_level(Dataset(spark, folder).sound_readings())


def aqi_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute transition probabilities between AQI levels after 1, 6 and 24 hours."""
    return timelines.aqi_transitions(Dataset(spark, folder).sound_readings())


def pollution_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each city's episodes of at least three hours of high AQI."""
    return timelines.pollution_episodes(Dataset(spark, folder).sound_readings())


def collapse_unchanged_readings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run-length encode the stored readings into a new Parquet table at `output`, and return the table."""
    output = output or f"{scratch_folder(spark, 'runs')}/table"
    runs = timelines.collapse_unchanged_readings(
        Dataset(spark, folder).stored_readings()
    )
    runs.write.parquet(output)
    return spark.read.schema(runs.schema).parquet(output)


def match_sites_to_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Match each site in the readings table to its listed location."""
    dataset = Dataset(spark, folder)
    return spatial.match_sites_to_locations(
        dataset.stored_readings(), dataset.locations()
    )


def neighbour_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each site's PM2.5 with that of its neighbours over the same hours."""
    return spatial.neighbour_comparison(Dataset(spark, folder).sound_readings())


def location_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily PM2.5 at every listed location from nearby sites."""
    dataset = Dataset(spark, folder)
    return spatial.location_estimates(dataset.sound_readings(), dataset.locations())


def hotspot_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster neighbouring sites with high readings into regions for each day."""
    return spatial.hotspot_regions(Dataset(spark, folder).sound_readings())


def alert_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Report how high pollution propagates between sites."""
    return spatial.alert_spread(Dataset(spark, folder).sound_readings())


def merge_nearby_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Group nearby locations that can share one API call."""
    return spatial.merge_nearby_locations(Dataset(spark, folder).locations())


def choose_poll_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Select the ten poll locations that cover the most listed locations."""
    return poll_choice.choose_poll_locations(Dataset(spark, folder).locations())
