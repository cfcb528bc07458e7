"""Edge case tests for reports and models, using minimal datasets."""

from random import Random

import pytest

from smogline.models.outlook import (
    FEATURES,
    FineParticleForecast,
    build_hourly_features,
)
from smogline.operators.readings import decode_readings
from smogline.plans.catalog import PLANS
from smogline.session import ALLOW_DUPLICATE_KEYS_CONF, configured
from smogline.sources.dataset import Dataset
from tests.support.records import READING, topic_records
from tests.support.tables import write_tables


def write_stored_readings(folder, overrides):
    rows = [
        READING | {"message_id": str(i)} | override
        for i, override in enumerate(overrides)
    ]
    return write_tables(folder, stored_readings=rows).folder


def test_correlation_is_undefined_for_pollutant_constant_across_files(spark, tmp_path):
    rand = Random(1).random
    folder = write_stored_readings(
        tmp_path,
        (
            {"ammonia": 1.0, "carbon_monoxide": rand(), "ozone": rand()}
            for _ in range(98)
        ),
    )
    correlations = (
        PLANS["pollutant_correlations"](spark, folder)
        .where("correlation IS NOT NULL")
        .collect()
    )
    assert [(row.pollutant_a, row.pollutant_b) for row in correlations] == [
        ("carbon_monoxide", "ozone")
    ]


def test_city_name_variants_differ_only_in_case_surrounding_whitespace_or_unicode_form(
    spark, tmp_path
):
    variant_groups = [
        ["Ulm", "Ulm\t", "ulm\u00a0"],
        ["E\u0301vry", "\u00e9vry"],
        ["GIESSEN", "Gie\u00dfen"],
    ]
    distinct_names = ["かわ", "カワ", "ab", "a\x01b", "Evry"]
    folder = write_stored_readings(
        tmp_path,
        (
            {"city": name}
            for names in (*variant_groups, distinct_names)
            for name in names
        ),
    )
    preferred = dict(
        PLANS["city_name_variants"](spark, folder).select("name", "preferred").collect()
    )
    assert preferred == {name: names[0] for names in variant_groups for name in names}


@pytest.mark.parametrize("examples", [1, 10])
def test_forecast_fits_with_few_training_examples(spark, tmp_path, examples):
    hourly_readings = (
        {"time": f"{hour:02d}:00", "fine_particles2_5": 10.0 + 5 * hour}
        for hour in range(examples + 6)
    )
    features = build_hourly_features(
        Dataset(
            spark, write_stored_readings(tmp_path, hourly_readings)
        ).sound_readings()
    )
    model = FineParticleForecast.fit(features)
    assert tuple(model.weights) == FEATURES
    assert (
        model.predict(features)
        .selectExpr("max(abs(forecast_pm25 - actual_pm25))")
        .first()[0]
        < 3
    )


def test_decode_readings_raises_instead_of_overriding_session_config(spark):
    with configured(spark, {ALLOW_DUPLICATE_KEYS_CONF: "false"}), pytest.raises(
        RuntimeError, match="prepare"
    ):
        decode_readings(topic_records(spark, ["{}"]))
