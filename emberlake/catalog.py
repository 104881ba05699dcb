"""Registry of jobs and streams, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame

from emberlake.sources.schemas import DETECTIONS, EVENTS
from emberlake.streaming import episodes, matches, medallion
from emberlake.streaming.core import StreamingJob

JOB_PACKAGES = ("plans", "audits", "analysis", "spatial", "models", "streaming")

# Streaming jobs, keyed by target table.
STREAMS: dict[str, StreamingJob] = {
    "bronze/events": partial(medallion.follow_into_bronze, EVENTS),
    "bronze/detections": partial(medallion.follow_into_bronze, DETECTIONS),
    "silver/events": partial(medallion.follow_into_silver, EVENTS),
    "silver/detections": partial(medallion.follow_into_silver, DETECTIONS),
    "gold/marts": lambda workspace, stream_config: medallion.stream_into_marts(
        workspace.marts, workspace, stream_config
    ),
    "gold/event_fire_matches": matches.follow_matches,
    "gold/fire_episodes": episodes.follow_episodes,
}

_JOB_PARAMETERS = ["spark", "data_dir", "settings"]


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover every function in the job packages with the signature ``(spark, data_dir, settings)``."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"emberlake.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for member in vars(importlib.import_module(module.name)).values():
                if (
                    inspect.isfunction(member)
                    and list(inspect.signature(member).parameters) == _JOB_PARAMETERS
                ):
                    jobs[member.__name__] = member
    return jobs
