"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from memberflow.models import anomalies, forecast, propensity, recommendations, segments
from memberflow.plans import (
    alerts,
    cleansing,
    delivery,
    dictionary,
    geo,
    inspection,
    journeys,
    members,
    offsets,
    recovery,
    reports,
    totals,
    videos,
)
from memberflow.streaming import (
    aggregates,
    checkouts,
    drill,
    immediate,
    live,
    publications,
    resends,
    rewind,
    sessions,
)
from memberflow.streaming import alerts as streaming_alerts
from memberflow.streaming import totals as streaming_totals

_STREAMING_MODULES = (
    streaming_totals,
    publications,
    streaming_alerts,
    immediate,
    checkouts,
    resends,
    sessions,
    aggregates,
)
_OPERATIONS_MODULES = (drill, rewind, live, recovery)
_BATCH_MODULES = (
    cleansing,
    totals,
    offsets,
    delivery,
    geo,
    dictionary,
    members,
    alerts,
    reports,
    journeys,
    videos,
)
_MODEL_MODULES = (propensity, forecast, segments, recommendations, anomalies)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in (
            *_STREAMING_MODULES,
            *_OPERATIONS_MODULES,
            *_BATCH_MODULES,
            *_MODEL_MODULES,
            inspection,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
