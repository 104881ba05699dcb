"""Match individual events and fires by great-circle distance instead of by region.

Most events in a town are geocoded to the same coordinates. Searches therefore run once per distinct
point and day, and the results are joined back to the original rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from emberlake.functions.numbers import total
from emberlake.functions.planar import POINT
from emberlake.layers import silver
from emberlake.operators.joins import join_lookup, union_by_name
from emberlake.operators.matching import match_one_to_one
from emberlake.operators.nearest import nearest_within, smallest_radius_with_target
from emberlake.runtime import checkpoint, scratch_table
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.schemas import DETECTIONS
from emberlake.workspace import Workspace

# Maximum distance and maximum days after an event for a fire to match it.
MATCH_RADIUS_KM = 5
MAX_LAG_DAYS = 2

SWEEP_RADII_KM = (1, 2, 5, 10)
SWEEP_LAG_DAYS = 3

# Distance and time thresholds for treating detections from two sensors as the same fire.
SAME_FIRE_KM = 1
SAME_FIRE_MINUTES = 120

_SITE_DAY_KEY = [*POINT, "event_date"]


def find_nearest_fires(
    events: DataFrame,
    fires: DataFrame,
    radius_km: float = MATCH_RADIUS_KM,
    max_lag_days: int = MAX_LAG_DAYS,
) -> DataFrame:
    """Return each event's minimum distance and minimum lag to fires within the radius and lag window."""
    events = checkpoint(events.select("event_id_cnty", *_SITE_DAY_KEY))
    query_points = _explode_lag_days(
        events.select(*_SITE_DAY_KEY).distinct(), 0, max_lag_days
    )
    matches = (
        nearest_within(
            query_points, fires, radius_km, key=[*_SITE_DAY_KEY, "lag_days"], on=["day"]
        )
        .groupBy(*_SITE_DAY_KEY)
        .agg(
            F.min("distance_km").alias("nearest_km"),
            F.min("lag_days").alias("first_lag_days"),
        )
    )
    return (
        join_lookup(events, matches, _SITE_DAY_KEY)
        .drop(*POINT)
        .withColumn("corroborated", col("nearest_km").isNotNull())
    )


def sweep_radii(
    events: DataFrame,
    fires: DataFrame,
    radii_km: Sequence[int] = SWEEP_RADII_KM,
    max_lag_days: int = SWEEP_LAG_DAYS,
) -> DataFrame:
    """Compute the count and rate of events with a matching fire per event type, radius and lag."""
    site_counts = checkpoint(
        events.groupBy(*_SITE_DAY_KEY, "event_type").agg(count("*").alias("n"))
    )
    lagged = _explode_lag_days(site_counts, -max_lag_days, max_lag_days)
    join_key = [*POINT, "day"]
    matches = smallest_radius_with_target(
        lagged.select(*join_key).distinct(), fires, radii_km, key=join_key, on=["day"]
    )
    n_matched = total(when(col("smallest") <= col("radius_km"), col("n")))
    return (
        join_lookup(
            lagged, matches.withColumnRenamed("radius_km", "smallest"), join_key
        )
        .groupBy("event_type", "lag_days", "smallest")
        .agg(F.sum("n").alias("n"))
        .withColumn("radius_km", explode(lit(list(radii_km))))
        .groupBy("event_type", "radius_km", "lag_days")
        .agg(
            F.sum("n").alias("n_events"),
            n_matched.alias("n_matched"),
            (n_matched / F.sum("n")).alias("match_rate"),
        )
    )


def find_fires_without_nearby_event(
    fires: DataFrame,
    events: DataFrame,
    radius_km: float = MATCH_RADIUS_KM,
    max_lag_days: int = MAX_LAG_DAYS,
) -> DataFrame:
    """Return fires with no event within the radius on the same ``day`` or up to ``max_lag_days`` earlier."""
    fires = scratch_table(fires)
    join_key = [*POINT, "day"]
    event_days = _explode_lag_days(
        events.select(*_SITE_DAY_KEY).distinct(), 0, max_lag_days
    )
    matches = smallest_radius_with_target(
        fires.select(*join_key).distinct(),
        event_days,
        [radius_km],
        join_key,
        on=["day"],
    )
    return (
        join_lookup(fires, matches, join_key)
        .filter(col("radius_km").isNull())
        .drop("radius_km")
    )


def compute_sensor_agreement(
    fires: DataFrame, radius_km: float = SAME_FIRE_KM, minutes: int = SAME_FIRE_MINUTES
) -> DataFrame:
    """Count the detections per sensor and day that another sensor confirms within ``radius_km`` and ``minutes``.

    Time buckets are sized so that each detection joins against at most two of them. ``fires`` is
    scanned multiple times.
    """
    detections = fires.selectExpr(
        *DETECTIONS.key, "day", "unix_seconds(acq_datetime) DIV 60 AS minute"
    )
    first_bucket, bucket, last_bucket = (
        floor((col("minute") + k * minutes) / (4 * minutes)) for k in (-1, 0, 1)
    )
    candidates = detections.withColumn("slot", bucket).withColumnsRenamed(
        {"sensor_source": "seen_by", "minute": "seen_at"}
    )
    confirmed = smallest_radius_with_target(
        detections.withColumn("slot", explode(sequence(first_bucket, last_bucket))),
        candidates,
        [radius_km],
        key=[*DETECTIONS.key, "day"],
        on=["slot"],
        tags=["seen_by", "seen_at"],
        admits=(col("seen_by") != col("sensor_source"))
        & (F.abs(col("seen_at") - col("minute")) <= minutes),
    )
    return (
        union_by_name([detections, confirmed])
        .groupBy("sensor_source", "day")
        .agg(
            count("minute").alias("n_detections"),
            count("radius_km").alias("n_confirmed"),
        )
        .withColumn("agreement_rate", col("n_confirmed") / col("n_detections"))
    )


def pair_with_fires(
    events: DataFrame, fires: DataFrame, radius_km: float = MATCH_RADIUS_KM
) -> DataFrame:
    """Match events one-to-one with same-day fires within ``radius_km``."""
    event_points = events.select(
        "event_id_cnty", *POINT, col("event_date").alias("day")
    )
    pairs = match_one_to_one(
        event_points, fires.select(*DETECTIONS.key, "day"), radius_km, on=["day"]
    )
    fire_key_columns = [f"partner.{name}" for name in DETECTIONS.key]
    return pairs.select(
        "event_id_cnty",
        col("day").alias("event_date"),
        *fire_key_columns,
        "distance_km",
    )


def event_nearest_detection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each event in the date window, find the nearest fire within 5 km on that day or the next two."""
    work = Workspace(spark, data_dir, settings)
    window = settings.window
    return find_nearest_fires(
        work.event_points(window), work.fire_points(window.widened(after=MAX_LAG_DAYS))
    )


def corroboration_radius_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute fire match rates by event type, search radius and days before or after the event."""
    work = Workspace(spark, data_dir, settings)
    window = settings.window
    return sweep_radii(
        work.event_points(window),
        work.fire_points(window.widened(SWEEP_LAG_DAYS, SWEEP_LAG_DAYS)),
    )


def unexplained_detections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return fires in the date window and a named region with no event within 5 km that day or the previous two.

    These fires either have other causes or indicate unreported incidents.
    """
    work = Workspace(spark, data_dir, settings)
    window = settings.window
    fires = silver.with_region(
        work.fire_points(window, measures=True), work.regions
    ).dropna(subset=["region_name"])
    fires = fires.select(*DETECTIONS.key, "acq_datetime", "frp", "region_name", "day")
    return find_fires_without_nearby_event(
        fires, work.event_points(window.widened(before=MAX_LAG_DAYS))
    ).drop("day")


def cross_sensor_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how often two sensors detect the same fire, which causes double counting in the marts."""
    work = Workspace(spark, data_dir, settings)
    return compute_sensor_agreement(work.for_rereading(DETECTIONS, work.fire_points()))


def event_fire_pairing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match events and fires one-to-one within 5 km, so one detection can't corroborate multiple events."""
    work = Workspace(spark, data_dir, settings)
    window = settings.window
    return pair_with_fires(work.event_points(window), work.fire_points(window))


def _explode_lag_days(events: DataFrame, min_lag: int, max_lag: int) -> DataFrame:
    """Explode each row over an inclusive ``lag_days`` range, setting ``day`` to the event date plus the lag."""
    lagged = events.withColumn(
        "lag_days", explode(sequence(lit(min_lag), lit(max_lag)))
    )
    return lagged.withColumn("day", date_add("event_date", "lag_days"))
