"""Registry of the jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from bindledger.plans import (
    agencies,
    billing,
    changes,
    counters,
    deliveries,
    disputes,
    estimates,
    finance,
    households,
    intake,
    order_log,
    reliability,
    retention,
)
from bindledger.streaming import catch_up, live_path, sessions
from bindledger.streaming import changes as change_streams
from bindledger.streaming import events as event_streams
from bindledger.streaming import intake as intake_streams
from bindledger.streaming import order_log as log_streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    billing,
    deliveries,
    intake,
    changes,
    counters,
    order_log,
    finance,
    agencies,
    disputes,
    reliability,
    retention,
    households,
    estimates,
    live_path,
    intake_streams,
    change_streams,
    event_streams,
    sessions,
    catch_up,
    log_streams,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first parameters are (spark, data_dir)."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(value).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
