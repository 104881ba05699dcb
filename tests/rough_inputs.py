"""Inject dirty data and edge cases into the sample tables. All corrupted values are synthetic."""

import random
from datetime import date
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from emberlake.sources.schemas import DETECTIONS, EVENTS, INPUT_SCHEMAS
from tests.inputs import chunk, detection, page, rectangle, report

# A point inside a region of the sample map.
TOWN = (34.9697, 47.8815)

NULLABLE_COLUMNS = {
    "bronze_events": list(EVENTS.columns),
    "bronze_detections": list(DETECTIONS.columns),
    "backfill_requests": ["start_date", "total_days", "chunk_days", "west", "north"],
    "land_parcels": ["land_use", "rings"],
    "fire_reviews": ["latitude", "acq_time", "cause"],
}


def read_tables(folder: Path) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(folder / f"{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }


def inject_edge_cases(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Add nulls, duplicates, conflicting versions within a load, a hot key, a spatial hotspot and extreme values."""
    rng = random.Random(7)
    events, detections = tables["bronze_events"], tables["bronze_detections"]
    for rows in (events, detections):
        rows += [dict(row) for row in rng.sample(rows, len(rows) // 4)]
    for name, columns in NULLABLE_COLUMNS.items():
        for row in tables[name]:
            row.update({column: None for column in columns if rng.random() < 0.03})

    def sample_point_near_town():
        return round(TOWN[0] + rng.gauss(0, 0.02), 4), round(
            TOWN[1] + rng.gauss(0, 0.02), 4
        )

    events += [row | {"event_id_cnty": "HOT"} for row in events[:800]]
    events += [
        report(
            f"CROWD{i}",
            at=TOWN if i % 2 else sample_point_near_town(),
            location="Crowd",
        )
        for i in range(600)
    ]
    detections += [
        detection(
            sample_point_near_town(),
            sensor_source=rng.choice("AB"),
            acq_time=i % 4 * 100,
        )
        for i in range(1500)
    ]
    detections += [
        detection(TOWN, acq_date=f"2025-06-{day:02}", daynight="N")
        for day in range(1, 15)
    ]
    for name, rows in _make_extreme_rows().items():
        tables[name] += rows
    return tables


def _make_extreme_rows() -> dict[str, list[dict]]:
    boundary_points = [
        (180.0, 0.0),
        (-180.0, 0.001),
        (0.0, 90.0),
        (77.0, 89.999),
        (0.0, 0.0),
        (-0.001, -0.001),
        (5.0, -90.0),
    ]
    numeric_strings = [
        "NaN",
        "-Infinity",
        "1e999",
        "1d",
        "0x10",
        " 2 ",
        "\t2",
        "+.5e1",
        "5.",
        "-3.7",
        "1e30",
        "",
        "٣",
    ]
    date_strings = [
        "2025-6-10",
        "2025-06-10 ",
        "2025-06-31",
        "2025-06-1x",
        "2024-12-30",
        "1969-12-31",
        "2025-06-10T00:00",
    ]
    base_request = {
        "sensor_source": "A",
        "start_date": date(2025, 6, 10),
        "total_days": 3,
        "chunk_days": 2,
    }
    bboxes = [
        (-inf, -inf, inf, inf),
        (nan, 0.0, 90.0, nan),
        (*TOWN, *TOWN),
        (*TOWN, 40.0, 50.0),
        (40.0, 0.0, 0.0, 50.0),
    ]
    json_bodies = [
        '{"data": [1, null, {"event_id_cnty": 7}]}',
        '[{"data": [{}]}]',
        '{"data": {}}',
        '{"data": []} x',
        "",
    ]
    csv_bodies = [
        "latitude",
        "frp,latitude,latitude\r\n \r\n1,2,3,4\r\n,NaN",
        "No Latitude given\nTry again",
    ]
    return {
        "bronze_events": [
            *(
                report(f"CORNER{i}", at=point)
                for i, point in enumerate(boundary_points)
            ),
            *(
                report(f"DEATHS{i}", at=TOWN, fatalities=text)
                for i, text in enumerate(numeric_strings)
            ),
            *(
                report(f"POINT{i}", at=TOWN, latitude=text)
                for i, text in enumerate(numeric_strings)
            ),
            *(
                report(f"DATE{i}", at=TOWN, event_date=text)
                for i, text in enumerate(date_strings)
            ),
            *(
                report(event_id, at=TOWN, admin1=" İÉ ")
                for event_id in ("", "  ", "hot", " HOT", "\U0001f525", "￿")
            ),
        ],
        "bronze_detections": [
            *(
                detection(point, sensor_source=sensor)
                for point in boundary_points
                for sensor in "AB"
            ),
            *(
                detection(point)
                for point in [
                    (nan, 48.0),
                    (nan, 48.0),
                    (35.0, inf),
                    (-inf, nan),
                    (1e300, -1e300),
                ]
            ),
            *(
                detection(TOWN, acq_time=1000 + i, frp=text)
                for i, text in enumerate(numeric_strings)
                if text != "1e30"
            ),
            *(detection(TOWN, acq_date=text) for text in date_strings),
            *(
                detection(TOWN, acq_time=time)
                for time in (None, 0, 2359, 2400, 60, -1, 2**62)
            ),
        ],
        "backfill_requests": [
            base_request
            | {"request_id": -i}
            | dict(zip(("west", "south", "east", "north"), bbox))
            for i, bbox in enumerate(bboxes, start=1)
        ],
        "event_pages": [
            page(body, page_id=-i, fetch_id=-i)
            for i, body in enumerate(json_bodies, start=1)
        ],
        "detection_chunks": [
            chunk(body, chunk_id=-i) for i, body in enumerate(csv_bodies, start=1)
        ],
        "land_parcels": [
            {
                "parcel_id": -i,
                "land_use": "cropland",
                "rings": [rectangle(*TOWN, TOWN[0] + 1 / i, TOWN[1] + 1e-3)],
            }
            for i in range(20, 70)
        ],
    }
