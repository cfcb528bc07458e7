"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from smogline.plans import audits, estimates, jobs, loads, reports, views

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (jobs, loads, audits, reports, views, estimates)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
