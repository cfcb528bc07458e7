"""Check every plan that has an exact result against its SQL statement or brute-force reference model."""

import math
import re

import pytest

from smogline.plans import sql
from smogline.plans.catalog import PLANS
from tests.support import brute_force, rules
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.records import topic_key


@pytest.mark.parametrize("name", sorted({*sql.names(), *brute_force.REFERENCE_MODELS}))
def test_plan_matches_reference_result(spark, tables, name):
    result_df = PLANS[name](spark, tables.folder)
    if name in sql.names():
        assert_same_rows(result_df, tables.query(sql.statement(name)), tolerance=1e-9)
    if name in brute_force.REFERENCE_MODELS:
        model, tolerance = brute_force.REFERENCE_MODELS[name]
        assert_same_rows(result_df, model(tables), tolerance)


@pytest.mark.parametrize(
    ("name", "model"),
    [
        ("ingest_job", brute_force.ingested_readings),
        ("flatten_saved_responses", brute_force.rebuilt_readings),
    ],
)
def test_valid_responses_produce_readings_with_unique_ids(spark, tables, name, model):
    readings_df = PLANS[name](spark, tables.folder)
    assert_same_rows(readings_df.drop("message_id"), model(tables))
    ids = [row["message_id"] for row in collect_rows(readings_df)]
    assert len(set(ids)) == len(ids)
    assert all(re.fullmatch("[0-9a-f]{32}", message_id) for message_id in ids)


def test_republished_messages_match_stored_rows(spark, tables):
    expected = [
        row
        | {name: None for name in rules.FLOAT_COLUMNS if not math.isfinite(row[name])}
        for row in tables["stored_readings"]
    ]
    published_df = PLANS["republish_stored_readings"](spark, tables.folder)
    assert_same_rows(published_df.drop("value"), expected)
    for row in collect_rows(published_df):
        document = rules.parse_json_object(row.pop("value"))
        assert list(document.items()) == [
            (topic_key(name), value) for name, value in row.items()
        ]
