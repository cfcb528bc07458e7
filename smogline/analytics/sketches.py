"""Sketches for approximate queries without scanning history. `valid_readings` is the output of `sound_readings`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from smogline.functions.expressions import sql_list, aliased_columns, number
from smogline.schema import IS_HIGH, POLLUTANTS
from smogline.sinks.versioned import VersionedTable


class _DailySketches:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.table = VersionedTable(
            spark, path, f"date STRING, readings BIGINT, {schema}"
        )

    def _replace_days(self, sketches: DataFrame) -> None:
        if self.table.exists():
            unchanged_sketches = self.table.read().join(
                sketches.select("date"), "date", "anti"
            )
            sketches = unchanged_sketches.unionByName(sketches)
        self.table.replace(sketches)


class QuantileSketches(_DailySketches):
    """One KLL sketch per day and pollutant. The default `size` gives a rank error of at most about 0.1 percent."""

    def __init__(self, spark: SparkSession, path: str, size: int = 2500):
        super().__init__(spark, path, "pollutant STRING, sketch BINARY")
        self.size = size

    def update(self, valid_readings: DataFrame) -> None:
        """Build sketches for the dates in `valid_readings`, overwriting any existing sketches for those dates."""
        sketch_aggs = aliased_columns(
            **{
                name: f"kll_sketch_agg_double({name}, {self.size:d})"
                for name in POLLUTANTS
            }
        )
        daily_sketches = valid_readings.groupBy("date").agg(
            *aliased_columns(readings="count(*)"), *sketch_aggs
        )
        self._replace_days(
            daily_sketches.unpivot(
                ["date", "readings"], list(POLLUTANTS), "pollutant", "sketch"
            )
        )

    def percentiles(self, percents: Sequence[int] = (50, 90, 99)) -> DataFrame:
        """Return approximate percentiles for each day, and for the period 'all' by merging the daily sketches."""
        daily_sketches = self.table.read().withColumnRenamed("date", "period")
        merge_aggs = aliased_columns(
            period="'all'",
            readings="sum(readings)",
            sketch=f"kll_merge_agg_double(sketch, {self.size:d})",
        )
        stack_args = sql_list(
            f"{percent:d}, kll_sketch_get_quantile_double(sketch, {number(percent / 100)})"
            for percent in percents
        )
        return (
            daily_sketches.unionByName(
                daily_sketches.groupBy("pollutant").agg(*merge_aggs)
            )
            .selectExpr(
                "*", f"stack({len(percents)}, {stack_args}) AS (percent, estimate)"
            )
            .select("period", "pollutant", "percent", "readings", "estimate")
        )


class SiteSketches(_DailySketches):
    """Daily HyperLogLog sketches of all sites and high-AQI sites. Standard error is 0.6 percent at default `bits`."""

    def __init__(self, spark: SparkSession, path: str, bits: int = 15):
        super().__init__(spark, path, "sites BINARY, high_sites BINARY")
        self.bits = bits

    def update(self, valid_readings: DataFrame) -> None:
        """Build sketches for the dates in `valid_readings`, overwriting any existing sketches for those dates."""
        sketch_aggs = aliased_columns(
            readings="count(*)",
            sites=f"hll_sketch_agg(site, {self.bits:d})",
            high_sites=f"hll_sketch_agg(if({IS_HIGH}, site, NULL), {self.bits:d})",
        )
        self._replace_days(
            valid_readings.select(
                "*", *aliased_columns(site="xxhash64(city, lat, lon)")
            )
            .groupBy("date")
            .agg(*sketch_aggs)
        )

    def counts(self, trailing_days: int = 7) -> DataFrame:
        """Return approximate distinct site counts for each day and for the `trailing_days` window ending on it."""

        def approx_distinct_expr(sketch: str) -> str:
            return f"hll_sketch_estimate(hll_union_agg({sketch}))"

        metrics = aliased_columns(
            readings="sum(if(age = 0, readings, NULL))",
            **{
                name: approx_distinct_expr(f"if(age = 0, {name}, NULL)")
                for name in ("sites", "high_sites")
            },
            **{
                f"{name}_{trailing_days}d": approx_distinct_expr(name)
                for name in ("sites", "high_sites")
            },
        )
        return (
            self.table.read()
            .select(
                "*",
                *aliased_columns(age=f"explode(sequence(0, {trailing_days - 1:d}))"),
            )
            .groupBy(*aliased_columns(date="string(date_add(date(date), age))"))
            .agg(*metrics)
            .where("readings IS NOT NULL")
        )
