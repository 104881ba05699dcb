"""Tests for the bronze, silver and gold layer rules, using hand-computed expected rows."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from emberlake.analysis import summaries
from emberlake.layers import bronze, gold, silver
from emberlake.operators.joins import join_lookup
from emberlake.operators.latest import greatest_per_key
from emberlake.plans.exports import roll_up_corroboration, roll_up_weekly
from emberlake.runtime import create_small_dataframe
from emberlake.settings import DEFAULTS
from emberlake.sources.schemas import DETECTIONS, EVENTS, LINEAGE_COLUMNS
from emberlake.workspace import Workspace
from tests.comparison import to_sorted_tuples
from tests.inputs import (
    ABROAD,
    IN_CAPITAL,
    IN_REGION_WITHOUT_CODE,
    detection,
    frame,
    load_timestamp,
    page,
    report,
    write_inputs,
)

JUNE_WINDOW = DEFAULTS.window


@pytest.fixture(scope="module")
def regions(spark, tmp_path_factory):
    return Workspace(spark, write_inputs(tmp_path_factory.mktemp("map"))).regions


@pytest.fixture
def rebuilt(lake, regions):
    """Return a function that appends rows to bronze and returns the rebuilt silver table."""

    def rebuild_silver(feed, df):
        bronze.table(lake, feed).append(df)
        silver.rebuild(lake, feed, regions)
        return silver.table(lake, feed).read()

    return rebuild_silver


@pytest.fixture
def build(spark, regions):
    """Return a function that builds a mart from bronze rows."""

    def build_mart(mart, events=(), detections=()):
        bronze_dfs = {
            EVENTS: frame(spark, "bronze_events", events),
            DETECTIONS: frame(spark, "bronze_detections", detections),
        }
        return gold.drop_internal_columns(
            mart.build(
                {
                    f: silver.with_region(silver.clean(bronze_dfs[f], f), regions)
                    for f in bronze_dfs
                }
            )
        )

    return build_mart


def test_landing_partitions_by_utc_date_and_quarantines_malformed_pages(spark, lake):
    pages = [page([report("A")], 1), page([report("A")], 2, load=1), page("{", 3)]
    bronze.land(bronze.table(lake, EVENTS), EVENTS, frame(spark, "event_pages", pages))
    assert to_sorted_tuples(
        bronze.read(lake, EVENTS), "event_id_cnty", "_source", "ingest_date"
    ) == [
        ("A", "event_feed", date(2025, 7, 1)),
        ("A", "event_feed", date(2025, 7, 2)),
    ]
    assert len(list(Path(lake.root).glob("bronze/events/*/ingest_date=*"))) == 2
    rejected_df = bronze.rejected_table(lake, EVENTS).read()
    assert to_sorted_tuples(
        rejected_df.selectExpr("get_json_object(origin, '$.page_id')", "payload")
    ) == [("3", "{")]
    assert bronze.as_of(bronze.read(lake, EVENTS), load_timestamp(0)).count() == 1


def test_empty_batch_writes_nothing(spark, lake):
    bronze.land(
        bronze.table(lake, EVENTS), EVENTS, frame(spark, "event_pages", [page([])])
    )
    assert not Path(lake.root).exists()
    assert bronze.read(lake, EVENTS).count() == 0


def test_rejected_batch_does_not_block_next_batch(spark, lake):
    valid_df = frame(spark, "bronze_detections", [detection()] * 2).drop(
        *LINEAGE_COLUMNS
    )
    batches = [valid_df.limit(0), valid_df, valid_df.drop("frp"), valid_df]
    assert to_sorted_tuples(
        bronze.append_batches(bronze.table(lake, DETECTIONS), batches, "test")
    ) == [
        (1, "empty", 0, 0, 0),
        (2, "appended", 2, 2, 1),
        (3, "refused", 2, 2, 1),
        (4, "appended", 2, 4, 2),
    ]


def test_deduplication_keeps_entire_latest_report_and_breaks_ties_by_raw_text(spark):
    rows = [
        report("corrected", load=1, fatalities=None),
        report("corrected", fatalities="3"),
        report("tied", fatalities="10"),
        report("tied", fatalities="9"),
        report("tied", fatalities="99", event_type=None),
        report("tied ", fatalities="5"),
        report(None, fatalities="7"),
        report(None, load=1, fatalities="6"),
    ]
    for window in (None, JUNE_WINDOW):
        cleaned_df = silver.clean(frame(spark, "bronze_events", rows), EVENTS, window)
        assert dict(to_sorted_tuples(cleaned_df, "event_id_cnty", "fatalities")) == {
            None: 6,
            "corrected": 0,
            "tied": 9,
            "tied ": 5,
        }
        assert cleaned_df.count() == 4


def test_date_filter_does_not_return_superseded_reports(spark):
    rows = [
        *(report("moved out"), report("moved out", load=1, event_date="2025-05-31")),
        *(
            report("moved in", event_date="2025-07-01"),
            report("moved in", load=1, event_date="2025-06-30"),
        ),
        *(report("lost its date"), report("lost its date", load=1, event_date=None)),
        *(report("tie lost"), report("tie lost", event_date="2025-06-10 ")),
        *(report("tie won"), report("tie won", event_date="2025-05-31")),
    ]
    june_df = silver.clean(frame(spark, "bronze_events", rows), EVENTS, JUNE_WINDOW)
    assert to_sorted_tuples(june_df, "event_id_cnty") == [("moved in",), ("tie won",)]


def test_detections_are_deduplicated_per_sensor(spark):
    rows = [
        detection(frp="9"),
        detection(load=1, frp="n/a"),
        detection(sensor_source="B", frp="-1.5"),
    ]
    cleaned_df = silver.clean(frame(spark, "bronze_detections", rows), DETECTIONS)
    assert to_sorted_tuples(cleaned_df, "sensor_source", "frp") == [
        ("A", None),
        ("B", -1.5),
    ]


def test_silver_accepts_bronze_without_optional_columns(spark, rebuilt):
    events_df = frame(spark, "bronze_events", [report("A"), report("A")]).drop(
        "fatalities", "notes", *LINEAGE_COLUMNS
    )
    silver_df = rebuilt(EVENTS, events_df)
    assert to_sorted_tuples(silver_df, "fatalities", "region_name") == [
        (0, "Velmora Oblast")
    ]

    detections_df = frame(spark, "bronze_detections", [detection()]).select(
        "latitude", "longitude", "acq_date"
    )
    silver_df = rebuilt(DETECTIONS, detections_df)
    assert to_sorted_tuples(
        silver_df.selectExpr("frp", "unix_seconds(acq_datetime) % 86400", "region_code")
    ) == [(None, 0, "K-2")]


def test_silver_keeps_unmatched_points_and_uses_single_build_timestamp(spark, rebuilt):
    rows = [report("in"), report("out", at=ABROAD), report("nowhere", latitude="n/a")]
    silver_df = rebuilt(EVENTS, frame(spark, "bronze_events", rows))
    assert to_sorted_tuples(silver.coverage(silver_df)) == [(3, 2)]
    assert silver_df.select("_built_at").distinct().count() == 1


def test_region_without_code_appears_only_in_daily_mart(build):
    events = [report("A", at=IN_REGION_WITHOUT_CODE)]
    assert build(gold.weekly_mart(), events).isEmpty()
    assert to_sorted_tuples(
        build(gold.corroboration_mart(JUNE_WINDOW), events), "region_name"
    ) == [("Codeless",)]


def test_only_events_are_clipped_to_the_window_by_default(build):
    events = [report("A", event_date="2025-07-01")]
    detections = [detection(acq_date="2025-07-01", frp=None)]
    assert to_sorted_tuples(
        build(gold.corroboration_mart(JUNE_WINDOW), events, detections)
    ) == [("Velmora Oblast", date(2025, 7, 1), 0, 0, 1, 0.0, False, True, False)]
    assert build(
        gold.corroboration_mart(JUNE_WINDOW, clip_detections=True), events, detections
    ).isEmpty()


def test_overall_and_regional_rates_use_different_denominators(build):
    events = [
        report("A"),
        report("B", event_date="2025-06-11"),
        report(None, event_date="2025-06-13"),
    ]
    mart_df = build(
        gold.corroboration_mart(JUNE_WINDOW),
        events,
        [detection(), detection(acq_date="2025-06-12")],
    )
    assert to_sorted_tuples(mart_df.agg(*gold.corroboration_aggregates())) == [
        (2, 1, 0.5)
    ]
    assert to_sorted_tuples(summaries.summarize_regions(mart_df)) == [
        ("Velmora Oblast", 2, 2, 3, 4, 0.25, 1.0, 1)
    ]
    assert to_sorted_tuples(summaries.count_states(mart_df)) == [
        (state, 1, 0.25)
        for state in ("both", "detection only", "event only", "neither")
    ]


def test_capital_rollup_can_corroborate_a_day(build):
    mart_df = build(
        gold.corroboration_mart(JUNE_WINDOW),
        [report("A", at=IN_CAPITAL)],
        [detection()],
    )
    assert to_sorted_tuples(mart_df, "corroborated") == [(False,), (False,)]
    assert to_sorted_tuples(roll_up_corroboration(mart_df, DEFAULTS.region_folds)) == [
        ("Velmora Oblast", date(2025, 6, 10), 1, 1, 1, 2.5, True, True, True)
    ]


def test_weekly_rollup_uses_capital_code_when_capital_has_events(build):
    events = [
        report("A", at=IN_CAPITAL),
        report("B"),
        report("C", event_date="2025-06-17"),
    ]
    rolled_up_df = roll_up_weekly(
        build(gold.weekly_mart(), events), DEFAULTS.region_folds
    )
    assert to_sorted_tuples(rolled_up_df, "iso_week", "region_code", "n_events") == [
        (24, "K-9", 2),
        (25, "K-2", 1),
    ]


def test_with_region_supports_arbitrary_column_names(spark, regions):
    rows = [
        (" 33 ", 51, "mine", 1, "old"),
        ("33,0", 51, "mine", 2, "old"),
        ("3.6e1", 50, None, 3, None),
    ]
    points_df = create_small_dataframe(
        spark,
        rows * 2,
        "`lon. e` string, `y y` int, latitude string, _row int, region_code string",
    )
    located_df = silver.with_region(
        points_df.withColumn("feature_no", lit(7)), regions, "lon. e", "y y"
    )
    assert located_df.columns == [
        "lon. e",
        "y y",
        "latitude",
        "_row",
        "feature_no",
        "region_name",
        "region_code",
    ]
    expected_regions = [("Velmora Oblast", "K-2"), (None, None), ('East, "Far"', "")]
    assert to_sorted_tuples(located_df) == sorted(
        [(*row[:4], 7, *region) for row, region in zip(rows, expected_regions)] * 2
    )


def test_keyed_operators_support_spaces_dots_and_internal_column_names(spark):
    schema = "`event id` string, `v.1` int, _place string"
    df = create_small_dataframe(
        spark, [("a", 1, "x"), ("a", 2, "y"), (None, 1, "z")], schema
    )
    latest_df = greatest_per_key(df, ["event id"], ["v.1"])
    joined_df = join_lookup(df.select("event id"), latest_df, ["event id"])
    assert to_sorted_tuples(joined_df) == [(None, 1, "z"), ("a", 2, "y"), ("a", 2, "y")]
