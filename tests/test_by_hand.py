"""Test audit and analysis jobs on small inputs with manually calculated expected results."""

import math
from datetime import date

import pytest

from emberlake.catalog import all_jobs
from emberlake.settings import Settings
from tests.comparison import to_sorted_tuples
from tests.inputs import (
    ABROAD,
    IN_EAST,
    IN_OBLAST,
    chunk,
    detection,
    load_timestamp,
    page,
    rectangle,
    report,
    write_inputs,
)

OBLAST, EAST = "Velmora Oblast", 'East, "Far"'
KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def job(spark, tmp_path, lake):
    """Return a function that runs a job on the given input tables."""
    settings = Settings(lake_root=lake.root)
    return lambda name, **tables: all_jobs()[name](
        spark, write_inputs(tmp_path / "data", **tables), settings
    )


def june(day: int) -> date:
    return date(2025, 6, day)


def make_reports(day: int, n: int = 1, at=IN_OBLAST, **overrides) -> list[dict]:
    return [
        report(f"{at} {day} {i}", at=at, event_date=str(june(day)), **overrides)
        for i in range(n)
    ]


def fires(day: int, n: int = 1, at=IN_OBLAST, year: int = 2025) -> list[dict]:
    return [detection(at, acq_date=f"{year}-06-{day:02}", acq_time=i) for i in range(n)]


def load_number_sql(column: str) -> str:
    return f"(unix_seconds({column}) - {int(load_timestamp(0).timestamp())}) DIV 86400"


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in rows]


REVISED_REPORTS = [
    *(report("A"), report("A", load=1), report("A", load=1)),
    *(
        report("A", load=2, fatalities="5", notes="more"),
        report("A", load=3),
        report("B", load=2),
    ),
]


def test_reverting_to_earlier_values_creates_new_version(job):
    versions = job(
        "event_revision_history", bronze_events=[*REVISED_REPORTS, report(None)]
    )
    select_exprs = [
        "event_id_cnty",
        "version_no",
        load_number_sql("valid_from"),
        load_number_sql("valid_to"),
        "n_loads",
        "changed_columns",
    ]
    assert to_sorted_tuples(versions.selectExpr(*select_exprs)) == [
        ("A", 1, 0, 2, 2, ""),
        ("A", 2, 2, 3, 1, "fatalities,notes"),
        ("A", 3, 3, None, 1, "fatalities,notes"),
        ("B", 1, 2, None, 1, ""),
    ]


def test_load_summary_counts_new_changed_and_unchanged_keys(job):
    loads = job(
        "load_change_summary",
        bronze_events=REVISED_REPORTS,
        bronze_detections=[detection()] * 2,
    )
    assert to_sorted_tuples(
        loads.selectExpr("feed", load_number_sql("_ingested_at"), *loads.columns[2:])
    ) == [
        ("detections", 0, 2, 1, 1, 0, 0),
        ("events", 0, 1, 1, 1, 0, 0),
        ("events", 1, 2, 1, 0, 0, 1),
        ("events", 2, 2, 2, 1, 1, 0),
        ("events", 3, 1, 1, 0, 1, 0),
    ]


def test_loads_are_numbered_by_timestamp_and_source(job):
    events = [
        report("A", load=1),
        report("A", load=1),
        report("B"),
        report("C", _source="by hand"),
    ]
    history = job(
        "load_history", bronze_events=events, bronze_detections=[detection(load=4)]
    )
    assert to_sorted_tuples(history.drop("_ingested_at")) == [
        ("bronze_detections", 0, "fire_feed", date(2025, 7, 5), 1, 1),
        ("bronze_events", 0, "by hand", date(2025, 7, 1), 1, 1),
        ("bronze_events", 1, "event_feed", date(2025, 7, 1), 1, 2),
        ("bronze_events", 2, "event_feed", date(2025, 7, 2), 2, 4),
    ]


def test_reporting_delay_uses_first_load_of_each_report(job):
    events = [
        *make_reports(23),
        *make_reports(24),
        *make_reports(29),
        *make_reports(29, load=9),
    ]
    assert to_sorted_tuples(job("reporting_delay", bronze_events=events)) == [
        (june(23), 3, 1, 7, pytest.approx(7.8), 8)
    ]


def test_schema_drift_detects_unexpected_absent_and_partial_fields(job):
    pages = [
        page('{"data": [{"notes": null, "actor1": "a", "tags": [1]}, {"notes": "x"}]}')
    ]
    drift = job(
        "feed_schema_drift",
        event_pages=pages,
        detection_chunks=[chunk("latitude,scan\n1,2\n3\n")],
    )
    assert to_sorted_tuples(drift.filter("status != 'absent'").drop("fetched_at")) == [
        ("detections", "latitude", 2, 2, "complete"),
        ("detections", "scan", 2, 2, "unexpected"),
        ("events", "actor1", 2, 1, "partial"),
        ("events", "notes", 2, 2, "complete"),
        ("events", "tags", 2, 1, "unexpected"),
    ]
    assert drift.filter("status = 'absent'").count() == 11 + 8


def test_reconciliation_assigns_each_bronze_row_to_one_category(job):
    events = [
        report("A"),
        report("A", load=1),
        report("B", at=ABROAD, event_date=None),
        report("C", event_date="?"),
    ]
    events += [report("D", event_date="2025-05-31"), report(None)]
    detections = [detection()] * 3 + [
        detection(ABROAD),
        detection(acq_time=2400),
        detection(acq_date="2024-06-01"),
    ]
    assert to_sorted_tuples(
        job("totals_reconciliation", bronze_events=events, bronze_detections=detections)
    ) == [
        ("detections", 6, 2, 1, 1, 0, 0, 2, 2),
        ("events", 6, 1, 1, 1, 1, 1, 1, 1),
    ]


def test_label_agreement_ignores_case_and_surrounding_spaces(job):
    events = [
        report(str(i), admin1=label)
        for i, label in enumerate(["Velmora", " VELMORA ", "East", " "])
    ]
    assert to_sorted_tuples(
        job(
            "admin_label_agreement",
            bronze_events=[*events, report("out", at=ABROAD, admin1="East")],
        )
    ) == [
        (None, "east", 1, "no region"),
        (OBLAST, None, 1, "no label"),
        (OBLAST, "east", 1, "differs"),
        (OBLAST, "velmora", 2, "agrees"),
    ]


def test_only_missing_chunks_are_queued_for_backfill(job, lake):
    request = {
        "request_id": 1,
        "sensor_source": "A",
        "start_date": june(1),
        "total_days": 12,
        "chunk_days": 5,
    }
    chunks = [
        chunk(fires(1, 2)),
        chunk(None, 2, load=1),
        chunk("Out of quota", 3, chunk_start=june(6)),
    ]
    gaps = job(
        "backfill_gaps",
        backfill_requests=[request],
        detection_chunks=[*chunks, chunk("", 4, request_id=2)],
    )
    assert to_sorted_tuples(
        gaps.selectExpr(
            "* EXCEPT (last_fetched_at)", load_number_sql("last_fetched_at")
        )
    ) == [
        (1, june(1), 5, 2, 2, "landed", 1),
        (1, june(6), 5, 1, 0, "empty", 0),
        (1, june(11), 2, 0, 0, "missing", None),
    ]
    assert to_sorted_tuples(lake.table("backfill", "missing_chunks").read()) == [
        (1, 2, "A", june(11), june(12), 2)
    ]


def test_hotspot_cell_and_its_eight_neighbours_have_positive_z_scores(job):
    n = 10064
    cells = job("hotspot_cells", bronze_events=make_reports(10, 4))
    mean = 4 / n
    stddev = math.sqrt(16 / n - (4 / n) ** 2)
    z_score = (4 - 9 * mean) / stddev / math.sqrt(9 * (n - 9) / (n - 1))
    neighbourhood = [(x, y) for x in (263, 264, 265) for y in (407, 408, 409)]
    expected = [
        ("events", *cell, 4 if cell == (264, 408) else 0, 4, z_score)
        for cell in neighbourhood
    ]
    assert to_sorted_tuples(cells.filter("z_score > 0")) == approx_rows(expected)
    assert cells.filter("feed = 'detections' AND z_score IS NULL").count() == n


def test_loglog_fit_recovers_power_law_parameters(job):
    events = [
        *make_reports(1),
        *make_reports(2, 2),
        *make_reports(3, 4),
        *make_reports(4),
    ]
    detections = [*fires(1, 3), *fires(2, 12)]
    fit = job(
        "loglog_fit",
        bronze_events=events,
        bronze_detections=[*detections, *fires(3, 48)],
    )
    assert to_sorted_tuples(fit) == approx_rows([(3, 1, 2, math.log(3), 1)])


def test_detection_corroborates_event_only_at_grains_with_shared_bucket(job):
    grains = job(
        "corroboration_by_grain",
        bronze_events=make_reports(6),
        bronze_detections=fires(10, at=(33.1, 51.0)),
    )
    assert to_sorted_tuples(grains.drop("rho")) == [
        (
            cells_per_degree,
            days,
            *((1, 1, 1, 1) if cells_per_degree <= 8 and days > 1 else (2, 1, 0, 0)),
        )
        for cells_per_degree in (1, 8, 32, 128)
        for days in (1, 5, 30)
    ]


def test_day_with_only_cropland_fires_is_not_corroborated(job):
    cropland_parcel = {
        "parcel_id": 1,
        "land_use": "cropland",
        "rings": [rectangle(32.99, 50.99, 33.01, 51.01)],
    }
    events = [*make_reports(1), *make_reports(2), *make_reports(3), *make_reports(4)]
    detections = [*fires(1, 2), *fires(2)]
    rates = job(
        "corroboration_without_cropland",
        bronze_events=events,
        bronze_detections=[*detections, *fires(2, at=(33.5, 51.5))],
        land_parcels=[cropland_parcel],
    )
    assert to_sorted_tuples(rates) == [(OBLAST, 4, 3, 4, 2, 1, 0.5, 0.25)]


def test_day_with_only_persistent_heat_source_is_not_corroborated(job):
    detections = [row for day in range(1, 21) for row in fires(day)] + fires(
        2, at=(33.5, 51.5)
    )
    events = [*make_reports(1), *make_reports(2), *make_reports(25), *make_reports(26)]
    rates = job(
        "corroboration_without_heat_sources",
        bronze_events=events,
        bronze_detections=detections,
    )
    assert to_sorted_tuples(rates) == [(OBLAST, 21, 20, 4, 2, 1, 0.5, 0.25)]


def test_seasonal_baseline_includes_prior_year_days_without_detections(job):
    detections = [*fires(5, 30, year=2024), *fires(10, 4), *fires(11)]
    daily_excess = job(
        "seasonal_baseline_excess",
        bronze_events=[*make_reports(10), *make_reports(11)],
        bronze_detections=detections,
    )
    stddev = math.sqrt(30)
    assert daily_excess.count() == 30
    assert to_sorted_tuples(
        daily_excess.selectExpr("day(day) AS d", *daily_excess.columns[2:]).filter(
            "d IN (10, 11, 12)"
        )
    ) == approx_rows(
        [
            (10, 1, 4, 1, stddev, 3, 3 / stddev, True),
            (11, 1, 1, 1, stddev, 0, 0, False),
            (12, 0, 0, 1, stddev, -1, -1 / stddev, False),
        ]
    )


def test_weekly_trend_zero_fills_weeks_without_events(job):
    trend = job(
        "weekly_intensity_trend",
        bronze_events=[
            *make_reports(2, 3),
            *make_reports(17),
            *make_reports(30, 2, fatalities="5"),
        ],
    )
    assert to_sorted_tuples(
        trend.selectExpr("day(week_start)", *trend.columns[2:])
    ) == [
        (2, 3, 3, None, 3, 3),
        (9, 0, 0, -3, 1.5, 3),
        (16, 1, 1, 1, 4 / 3, 4),
        (23, 0, 0, -1, 1, 4),
        (30, 2, 10, 2, 0.75, 14),
    ]


def test_recent_activity_uses_30_day_lookback_excluding_current_day(job):
    event_dates = {
        "A": "2025-04-30",
        "B": "2025-05-30",
        "C": "2025-05-31",
        "D": "2025-05-31",
    }
    events = [
        report(event_id, location="Dol", event_date=day, fatalities="2")
        for event_id, day in event_dates.items()
    ]
    activity = job(
        "location_recent_activity",
        bronze_events=[*events, report("E", at=IN_EAST, location="Dol")],
    )
    assert to_sorted_tuples(
        activity,
        "event_id_cnty",
        "prior_events",
        "prior_fatalities",
        "days_since_previous",
    ) == [
        ("A", 0, 0, None),
        ("B", 1, 2, 30),
        ("C", 1, 2, 1),
        ("D", 1, 2, 1),
        ("E", 0, 0, None),
    ]


def test_null_event_type_is_distinct_from_total_row(job):
    events = [
        report("A", actor1="x", actor2="y"),
        report(None, at=IN_EAST, event_type=None, actor1="y", actor2=""),
    ]
    subtotals = job("event_breakdown_subtotals", bronze_events=events)
    assert subtotals.count() == 14
    assert to_sorted_tuples(
        subtotals.filter("NOT by_region AND NOT by_month"),
        "by_type",
        "event_type",
        *subtotals.columns[-3:],
    ) == [
        (False, None, 1, 2, 2),
        (True, None, 0, 1, 1),
        (True, "Battles", 1, 1, 2),
    ]


def test_swapped_coordinates_and_decimal_commas_are_repaired(job):
    events = [
        report("swapped", at=(51, 33), admin1="Velmora"),
        report("comma", at=("36,5", "50,25"), admin1="Velmora"),
        report("abroad", at=ABROAD),
        report("fine"),
    ]
    assert to_sorted_tuples(job("coordinate_repairs", bronze_events=events)) == [
        ("comma", "decimal comma", 50.25, 36.5, EAST, False),
        ("swapped", "swapped", 51, 33, OBLAST, True),
    ]


def test_towns_with_same_name_are_not_flagged_as_misplaced(job):
    town_fields = {"admin1": "Velmora", "location": "Dol"}
    events = [
        *make_reports(1, 9, (33.0, 51.5), **town_fields),
        *make_reports(1, 3, (33.0, 48.5), **town_fields),
    ]
    events += [
        report("near", at=(33.0, 48.7), **town_fields),
        report("stray", at=(33.0, 49.5), **town_fields),
    ]
    events += [report(f"zero {i}", at=ABROAD, **town_fields) for i in range(3)]
    flagged = job(
        "misplaced_reports",
        bronze_events=[*events, report("lone", admin1="Velmora", location="Other")],
    )
    assert [event_id for (event_id,) in to_sorted_tuples(flagged, "event_id_cnty")] == [
        "stray",
        "zero 0",
        "zero 1",
        "zero 2",
    ]
    outlier = flagged.filter("event_id_cnty = 'stray'")
    assert to_sorted_tuples(
        outlier, "town_latitude", "town_longitude", "distance_km"
    ) == approx_rows([(48.5, 33, KM_PER_DEGREE)])


def test_id_collisions_ignore_only_case_and_surrounding_spaces(job):
    events = [
        report("K1"),
        report("K1", load=2),
        report(" k1"),
        report("K 1"),
        report(""),
        report(" "),
        report(None),
    ]
    collisions = job("event_id_collisions", bronze_events=events)
    assert to_sorted_tuples(
        collisions.selectExpr(
            "* EXCEPT (last_loaded_at)", load_number_sql("last_loaded_at")
        )
    ) == [
        ("K1", " k1", 1, 2, 0),
        ("K1", "K1", 2, 2, 2),
    ]


def test_confidence_interval_reflects_variance_between_sampling_units(job):
    events = [
        row
        for day in (1, 2)
        for at in (IN_OBLAST, IN_EAST)
        for row in make_reports(day, at=at)
    ]
    intervals = job(
        "corroboration_rate_interval",
        bronze_events=events,
        bronze_detections=[*fires(1), *fires(2)],
    )
    assert to_sorted_tuples(intervals) == approx_rows(
        [
            ("day", 2, 0.5, 0, 0.5, 0.5),
            ("region", 2, 0.5, 0.5, 0, 1),
            ("region-day", 4, 0.5, math.sqrt(1 / 12), 0, 1),
        ]
    )


def test_day_without_detections_is_flagged_only_when_expected_count_is_high(job):
    detections = [
        row
        for day in range(1, 31)
        if day != 7
        for row in (*fires(day, 5), *fires(day, 4, IN_EAST))
    ]
    flagged_days = job(
        "hidden_region_days",
        bronze_events=make_reports(7, 2),
        bronze_detections=detections,
    )
    assert to_sorted_tuples(flagged_days) == [
        (OBLAST, june(7), 2, 5, pytest.approx(math.exp(-5)))
    ]


def test_fire_response_profile_uses_only_events_after_an_inactive_week(job):
    events = [*make_reports(10), *make_reports(17), *make_reports(25)]
    detections = [*fires(11, 3), *fires(18), *fires(22)]
    profile = job(
        "fire_response_profile", bronze_events=events, bronze_detections=detections
    )
    fire_stats_by_lag = {-3: (1, 0.5, 0.5), 1: (1, 0.5, 1.5)}
    assert to_sorted_tuples(profile) == [
        (lag, 2, *fire_stats_by_lag.get(lag, (0, 0, 0))) for lag in range(-3, 4)
    ]


def test_centroid_drift_along_a_meridian(job):
    events = [
        report("May", at=(33, 48.5), event_date="2025-05-05"),
        *make_reports(1, at=(33, 50)),
        *make_reports(1, at=(33, 51)),
    ]
    centroids = job("fighting_centre_drift", bronze_events=events)
    expected = [
        (1, 48.5, 33, 0, None),
        (2, 50.5, 33, 6371 * math.sin(math.radians(0.5)), 2 * KM_PER_DEGREE),
    ]
    assert to_sorted_tuples(centroids, *centroids.columns[2:]) == approx_rows(expected)


def test_coverage_spans_split_at_gaps_and_only_last_span_has_next_day(job):
    events = [
        report("May", event_date="2025-05-31"),
        *make_reports(1, 2),
        *make_reports(2),
        *make_reports(5),
    ]
    events += [
        report("moved", event_date="2025-06-03"),
        report("moved", load=1, event_date=None),
    ]
    detections = [
        *fires(1),
        *fires(1),
        detection(acq_date="2025-06-02", sensor_source="B"),
        detection(acq_time=2400),
    ]
    assert to_sorted_tuples(
        job("feed_coverage_spans", bronze_events=events, bronze_detections=detections)
    ) == [
        ("detections", "A", june(1), june(1), 1, 1, 1, june(2)),
        ("detections", "B", june(2), june(2), 1, 1, 1, june(3)),
        ("events", None, date(2025, 5, 31), june(2), 3, 2, 4, None),
        ("events", None, june(5), june(5), 1, 1, 1, june(6)),
        ("overlap", None, june(1), june(2), 2, 2, 5, None),
    ]


def test_unknown_fields_are_ingested_with_feed_columns(job, lake):
    body = '{"data": [7, {"notes": "n", "size": 1.50, "Notes": null, "tags": [ "a" ], "size": 1.50}, {"actor1": "b"}]}'
    chunks = [
        chunk("latitude,scan,,track,scan\n\n48.10,0.4,x,,0.4,surplus\n49\n", 8),
        chunk("latitude\n1", 9),
    ]
    fields = job(
        "land_all_feed_fields", event_pages=[page(body, 3)], detection_chunks=chunks
    )
    assert to_sorted_tuples(fields.drop("_ingested_at")) == [
        ("detections", 8, 1, "scan", "0.4"),
        ("detections", 8, 1, "track", None),
        ("detections", 8, 2, "scan", None),
        ("detections", 8, 2, "track", None),
        ("detections", 9, 1, None, None),
        ("events", 3, 1, "Notes", None),
        ("events", 3, 1, "size", "1.50"),
        ("events", 3, 1, "tags", '[ "a" ]'),
        ("events", 3, 2, None, None),
    ]
    bronze_df = lake.table("bronze", "events_all_fields").read()
    assert to_sorted_tuples(bronze_df, "record_no", "notes", "actor1") == [
        (1, "n", None),
        (2, None, "b"),
    ]
