"""Schema definitions for the two feeds and all input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

LINEAGE_COLUMNS = ("_source", "_ingested_at", "ingest_date")
_LINEAGE_SCHEMA = "_source string, _ingested_at timestamp, ingest_date date"


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed of geolocated observations.

    Attributes:
        name: Name of the feed's table in the bronze and silver layers.
        source: Value of the ``_source`` column in its bronze rows.
        responses_input: Name of the input table that holds its raw responses.
        columns: The source columns, in table order, mapped to their bronze types.
        key: The natural key columns, which identify a record across loads.
        date_column: The column that holds a record's observation date.
    """

    name: str
    source: str
    responses_input: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    date_column: str

    @property
    def schema(self) -> str:
        """The feed columns as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def value_columns(self) -> list[str]:
        """The feed's non-key columns, in table order."""
        return [name for name in self.columns if name not in self.key]

    @property
    def bronze_input(self) -> str:
        """Name of the input table that holds the feed's historical loads."""
        return f"bronze_{self.name}"


EVENTS = Feed(
    name="events",
    source="event_feed",
    responses_input="event_pages",
    columns={
        "event_id_cnty": "string",
        "event_date": "string",
        "event_type": "string",
        "sub_event_type": "string",
        "actor1": "string",
        "actor2": "string",
        "country": "string",
        "admin1": "string",
        "location": "string",
        "latitude": "string",
        "longitude": "string",
        "fatalities": "string",
        "notes": "string",
    },
    key=("event_id_cnty",),
    date_column="event_date",
)

DETECTIONS = Feed(
    name="detections",
    source="fire_feed",
    responses_input="detection_chunks",
    columns={
        "latitude": "double",
        "longitude": "double",
        "bright_ti4": "string",
        "acq_date": "string",
        "acq_time": "bigint",
        "satellite": "string",
        "confidence": "string",
        "frp": "string",
        "daynight": "string",
    },
    key=("latitude", "longitude", "acq_date", "acq_time", "sensor_source"),
    date_column="acq_date",
)

FEEDS = (EVENTS, DETECTIONS)

INPUT_SCHEMAS = {
    "bronze_events": f"{EVENTS.schema}, {_LINEAGE_SCHEMA}",
    "bronze_detections": f"{DETECTIONS.schema}, sensor_source string, {_LINEAGE_SCHEMA}",
    "event_pages": "page_id bigint, fetch_id bigint, fetched_at timestamp, page_no int, page_limit int, payload string",
    "detection_chunks": (
        "chunk_id bigint, request_id bigint, sensor_source string, chunk_start date, "
        "fetched_at timestamp, payload string"
    ),
    "backfill_requests": (
        "request_id bigint, sensor_source string, start_date date, total_days int, "
        "chunk_days int, west double, south double, east double, north double"
    ),
    "boundary_files": "layer_name string, geojson string",
    "land_parcels": "parcel_id bigint, land_use string, rings array<array<array<double>>>",
    "fire_reviews": (
        "review_id bigint, latitude double, longitude double, acq_date string, acq_time bigint, "
        "sensor_source string, cause string"
    ),
}
