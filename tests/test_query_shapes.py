"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql.functions import expr, lit

from smogline.analytics import statistics
from smogline.operators.readings import decode_readings, deduplicate_storable
from smogline.plans.catalog import PLANS
from smogline.schema import READING as READING_SCHEMA
from smogline.sources.dataset import Dataset
from smogline.sources.service import RecordedService
from tests.support.records import READING


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "decode_readings",
        "duplicate_message_audit",
        "alert_reconciliation",
        "poll_cycle_health",
    ],
)
def test_json_is_parsed_once_without_python_udfs(spark, odd, explain, name):
    plan = explain(PLANS[name](spark, odd.folder))
    assert (plan.count("from_json("), plan.count("parseJson(")) == (1, 1)
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize(
    "name",
    [
        "coverage_gaps",
        "location_health",
        "location_estimates",
        "neighbour_comparison",
        "city_trends",
    ],
)
def test_plan_uses_only_equi_joins(spark, odd, explain, name):
    assert not re.search(
        "Cartesian|NestedLoop", explain(PLANS[name](spark, odd.folder))
    )


def test_partial_deduplication_runs_before_shuffle(spark, odd, explain):
    plan = explain(
        deduplicate_storable(
            decode_readings(Dataset(spark, odd.folder).reading_messages())
        )
    )
    assert re.search(
        r"row_number\(\), 1, Partial.*hashpartitioning\(message_id", plan, re.DOTALL
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd, explain):
    assert "GreaterThan(aqi,3)" in explain(
        PLANS["pollution_episodes"](spark, odd.folder)
    )
    sweep_plan = explain(PLANS["alert_threshold_sweep"](spark, odd.folder))
    assert re.findall("ReadSchema: (.*)", sweep_plan) == [
        "struct<date:string,lat:double,lon:double,city:string,aqi:int>"
    ]


def test_non_skewed_sites_compute_both_medians_in_one_shuffle(spark, odd, explain):
    plan = explain(
        statistics.pollutant_spikes(Dataset(spark, odd.folder).stored_readings())
    )
    assert plan.count("hashpartitioning") == 1


@pytest.mark.parametrize("name", ["ingest_restart", "poll_selected_locations"])
def test_poller_never_broadcasts_saved_responses(
    spark, odd, monkeypatch, explain, name
):
    original_answer = RecordedService.answer
    plans = []

    def answer_spy(service, requests_df, cycle_ids):
        responses_df = original_answer(service, requests_df, cycle_ids)
        # Run the query first because adaptive query execution may switch to a broadcast join at runtime.
        responses_df.collect()
        plans.append(explain(responses_df))
        return responses_df

    monkeypatch.setattr(RecordedService, "answer", answer_spy)
    PLANS[name](spark, odd.folder)
    assert {("isFinalPlan=true" in plan, "Broadcast" in plan) for plan in plans} == {
        (True, False)
    }


def generate_readings(spark, num_rows, num_days=1):
    """Readings made up for the tests, in two tasks that each hold all the days."""
    df = spark.range(0, num_rows, 1, 2).withColumns(
        {name: lit(value) for name, value in READING.items()}
    )
    overrides = {
        "message_id": expr("string(id)"),
        "date": expr(f"string(DATE'2024-01-01' + int(id % {num_days}))"),
    }
    return df.withColumns(overrides).to(READING_SCHEMA)


def test_backfill_flags_rows_without_shuffle_or_join(spark, odd, explain):
    assert not re.search(
        "Exchange|Join", explain(PLANS["backfill_merge"](spark, odd.folder))
    )
