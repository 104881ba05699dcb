"""Build small input tables. All reports, detections and locations are synthetic test data."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberlake.sources.schemas import DETECTIONS, EVENTS, INPUT_SCHEMAS

# Test points for SAMPLE_BOUNDARIES, as (longitude, latitude).
IN_OBLAST = (33.0, 51.0)
IN_CAPITAL = (31.5, 49.5)
IN_EAST = (36.0, 50.0)
IN_REGION_WITHOUT_CODE = (39.0, 50.0)
ABROAD = (0.0, 0.0)


def rectangle(west, south, east, north):
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    return [[float(x), float(y)] for x, y in corners]


def feature(polygons, **properties):
    is_single = len(polygons) == 1
    geometry = {
        "type": "Polygon" if is_single else "MultiPolygon",
        "coordinates": polygons[0] if is_single else polygons,
    }
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def feature_collection(*features) -> str:
    return json.dumps({"type": "FeatureCollection", "features": features}, indent=1)


SAMPLE_BOUNDARIES = feature_collection(
    feature(
        [[rectangle(30, 48, 34, 52), rectangle(31, 49, 32, 50)]],
        shapeName="Velmora Oblast",
        shapeISO="K-2",
    ),
    feature([[rectangle(34, 48, 38, 52)]], shapeName='East, "Far"', shapeISO=""),
    feature([[rectangle(31, 49, 32, 50)]], shapeName="Velmora", shapeISO="K-9"),
    feature([[rectangle(38, 48, 40, 52)]], shapeName="Codeless"),
)


def load_timestamp(load: int) -> datetime:
    """Return the ingestion timestamp of a load. Loads run daily, shortly after midnight UTC."""
    return datetime(2025, 7, 1, 0, 30, tzinfo=UTC) + timedelta(days=load)


def report(event_id, load=0, at=IN_OBLAST, **overrides) -> dict:
    """Build a bronze event record."""
    defaults = {
        "event_id_cnty": event_id,
        "event_date": "2025-06-10",
        "event_type": "Battles",
        "country": "Korvenia",
        "longitude": str(at[0]),
        "latitude": str(at[1]),
        "fatalities": "1",
    }
    return defaults | _lineage(EVENTS.source, load) | overrides


def detection(at=IN_OBLAST, load=0, **overrides) -> dict:
    """Build a bronze detection record."""
    defaults = {
        "longitude": at[0],
        "latitude": at[1],
        "acq_date": "2025-06-10",
        "acq_time": 5,
        "bright_ti4": "300",
        "frp": "2.5",
        "sensor_source": "A",
    }
    return defaults | _lineage(DETECTIONS.source, load) | overrides


def page(content, page_id=1, load=0, **overrides) -> dict:
    """Build an incident feed response from a list of reports or a raw payload."""
    if isinstance(content, list):
        content = json.dumps(
            {
                "data": [
                    {name: row.get(name) for name in EVENTS.columns} for row in content
                ]
            }
        )
    defaults = {"page_id": page_id, "fetch_id": 1, "page_no": 1, "page_limit": 100}
    return (
        defaults | {"fetched_at": load_timestamp(load), "payload": content} | overrides
    )


def chunk(content, chunk_id=1, load=0, **overrides) -> dict:
    """Build a fire feed response from a list of detections or a raw payload."""
    if isinstance(content, list):
        lines = [
            DETECTIONS.columns,
            *(
                [str(row.get(name, "")) for name in DETECTIONS.columns]
                for row in content
            ),
        ]
        content = "\n".join(map(",".join, lines))
    defaults = {
        "chunk_id": chunk_id,
        "request_id": 1,
        "sensor_source": "A",
        "chunk_start": date(2025, 6, 1),
    }
    return (
        defaults | {"fetched_at": load_timestamp(load), "payload": content} | overrides
    )


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    )


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(arrow_table(name, rows))


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables. The three boundary layers default to ``SAMPLE_BOUNDARIES``, other tables to empty."""
    layers = [
        {"layer_name": name, "geojson": SAMPLE_BOUNDARIES}
        for name in ("adm1", "adm1_next", "adm2")
    ]
    tables.setdefault("boundary_files", layers)
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _lineage(source: str, load: int) -> dict:
    return {
        "_source": source,
        "_ingested_at": load_timestamp(load),
        "ingest_date": load_timestamp(load).date(),
    }
