"""Run every plan against an empty dataset."""

import pytest

from smogline.plans.catalog import PLANS
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.tables import write_tables


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_input(spark, tmp_path, name):
    empty_tables = write_tables(tmp_path)
    expected = (
        brute_force.consumer_group_lag(empty_tables)
        if name == "consumer_group_lag"
        else []
    )
    assert_same_rows(PLANS[name](spark, empty_tables.folder), expected)
