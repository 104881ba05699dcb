"""Find reports that distort the marts through malformed coordinates, wrong locations or duplicate ids.

These jobs only suggest fixes. Silver keeps the source values until the feed corrects them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    transform,
    trim,
    upper,
)

from emberlake.audits.reconciliation import label_agrees, reported_label
from emberlake.functions import sphere
from emberlake.functions.coerce import to_number
from emberlake.functions.planar import (
    CELL,
    POINT,
    TOWN_CELLS_PER_DEGREE,
    grid_cell,
    has_valid_point,
)
from emberlake.layers import silver
from emberlake.operators.joins import join_lookup
from emberlake.operators.latest import greatest_per_key
from emberlake.operators.polygons import PolygonIndex
from emberlake.runtime import broadcast_if_small, checkpoint
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.schemas import EVENTS
from emberlake.workspace import Workspace

# Minimum reports for a point to count as a town, and the distance beyond which a report is misplaced.
TOWN_MIN_REPORTS = 3
MISPLACED_KM = 25


def suggest_repairs(
    events: DataFrame, regions: PolygonIndex, region_suffix: str
) -> DataFrame:
    """For events unmatched by the spatial join, return each coordinate ``repair`` that yields a region.

    ``label_agrees`` indicates whether that region matches the reported one.
    """
    latitude, longitude = (
        to_number(f"replace({silver.raw_name(name, EVENTS)}, ',', '.')")
        for name in POINT
    )
    repaired_points = {
        "decimal comma": (latitude, longitude),
        "swapped": (longitude, latitude),
    }
    repairs = [
        struct(lit(repair).alias("repair"), y.alias("latitude"), x.alias("longitude"))
        for repair, (y, x) in repaired_points.items()
    ]
    unmatched_events = events.filter(
        "event_id_cnty IS NOT NULL AND region_name IS NULL"
    )
    candidates = unmatched_events.select(
        "event_id_cnty", reported_label(), inline(array(*repairs))
    )
    return (
        silver.with_region(candidates, regions)
        .filter("region_name IS NOT NULL")
        .select(
            "event_id_cnty",
            "repair",
            *POINT,
            "region_name",
            label_agrees(region_suffix).alias("label_agrees"),
        )
    )


def find_misplaced_events(
    events: DataFrame, region_suffix: str, max_km: float = MISPLACED_KM
) -> DataFrame:
    """Return located events over ``max_km`` from every town with their location name, with the nearest one.

    A town is a point inside the reported ``admin1`` shared by several reports of one ``location``.
    A region can have many towns with the same name. Only the most reported point per 3 km cell is
    kept, so the region's area bounds their number. Events with no matching town are not flagged.
    """
    location_keys = ["admin1", "location"]
    events_with_location = events.filter(
        "event_id_cnty IS NOT NULL AND trim(admin1) != '' AND location != ''"
    )
    labelled_events = events_with_location.filter(has_valid_point()).select(
        "event_id_cnty", *location_keys, *POINT, "region_name", reported_label()
    )
    valid_events = checkpoint(
        labelled_events.select(
            "event_id_cnty",
            *location_keys,
            *POINT,
            label_agrees(region_suffix).alias("is_inside"),
        )
    )
    town_candidates = (
        valid_events.filter("is_inside")
        .groupBy(*location_keys, *POINT)
        .count()
        .filter(col("count") >= TOWN_MIN_REPORTS)
    )
    towns = (
        greatest_per_key(
            town_candidates.withColumns(grid_cell(TOWN_CELLS_PER_DEGREE)),
            [*location_keys, *CELL],
            ["count", *POINT],
        )
        .withColumns(sphere.position())
        .groupBy(*location_keys)
        .agg(collect_list(struct(*POINT, *sphere.AXES)).alias("towns"))
    )

    def with_squared_chord(town: Column) -> Column:
        return struct(
            sum((town[axis] - col(axis)) ** 2 for axis in sphere.AXES).alias("chord"),
            town.alias("town"),
        )

    return (
        join_lookup(valid_events.withColumns(sphere.position()), towns, location_keys)
        .withColumn("nearest", array_min(transform("towns", with_squared_chord)))
        .withColumns({f"town_{axis}": col(f"nearest.town.{axis}") for axis in POINT})
        .withColumn("distance_km", sphere.arc_km(col("nearest.chord")))
        .filter(col("towns").isNotNull() & (col("distance_km") > max_km))
        .select(
            "event_id_cnty",
            *location_keys,
            *POINT,
            "town_latitude",
            "town_longitude",
            "distance_km",
        )
    )


def find_id_collisions(bronze: DataFrame) -> DataFrame:
    """Return ids that differ from another only by case or surrounding spaces, with their ``canonical_id``."""
    id_variants = checkpoint(
        bronze.filter("trim(event_id_cnty) != ''")
        .groupBy(upper(trim("event_id_cnty")).alias("canonical_id"), "event_id_cnty")
        .agg(count("*").alias("n_rows"), F.max("_ingested_at").alias("last_loaded_at"))
    )
    colliding_ids = (
        id_variants.groupBy("canonical_id")
        .agg(count("*").alias("n_spellings"))
        .filter("n_spellings > 1")
    )
    return id_variants.join(broadcast_if_small(colliding_ids), "canonical_id")


def coordinate_repairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest a point for reports that lost their region to swapped coordinates or a decimal comma."""
    workspace = Workspace(spark, data_dir, settings)
    return suggest_repairs(
        workspace.located(EVENTS), workspace.regions, settings.region_suffix
    )


def misplaced_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the reports that are more than 25 km from every town matching their location name."""
    return find_misplaced_events(
        Workspace(spark, data_dir, settings).located(EVENTS), settings.region_suffix
    )


def event_id_collisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List inconsistently formatted ids that cause a report to be counted more than once."""
    return find_id_collisions(Workspace(spark, data_dir, settings).bronze(EVENTS))
