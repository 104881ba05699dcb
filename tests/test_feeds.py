"""Test parsing of raw feed responses and boundary files. The malformed payloads are synthetic."""

import csv
import io
import json
import random
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from emberlake.audits.feeds import audit_fetches, field_coverage
from emberlake.plans.backfill import plan_chunks
from emberlake.plans.ingest import measure_features
from emberlake.sources import detection_chunks, event_pages
from emberlake.sources.boundaries import parse_boundary_features, read_boundary_files
from tests.comparison import to_sorted_tuples
from tests.inputs import (
    chunk,
    feature_collection,
    feature,
    frame,
    page,
    rectangle,
    report,
)


def make_pages_df(spark, *bodies):
    return frame(
        spark,
        "event_pages",
        [page(body, page_id) for page_id, body in enumerate(bodies)],
    )


def make_chunks_df(spark, *bodies):
    return frame(
        spark,
        "detection_chunks",
        [chunk(body, chunk_id) for chunk_id, body in enumerate(bodies)],
    )


def test_json_values_are_preserved_as_text(spark):
    body = r"""{"count": 1.0, "data": [ {"latitude" : 48.10, "longitude": 1e1, "fatalities": -0, "actor1": true,
        "notes": "a \"b\": 1.50, é\\", "Event_Type": "other case", "actor2": null, "extra": {"x": [1.0]}} ]}"""
    columns = [
        "latitude",
        "longitude",
        "fatalities",
        "actor1",
        "notes",
        "event_type",
        "actor2",
    ]
    assert to_sorted_tuples(
        event_pages.records(make_pages_df(spark, body)), *columns
    ) == [("48.10", "1e1", "-0", "true", 'a "b": 1.50, é\\', None, None)]


def test_only_json_objects_are_parsed_as_records(spark):
    body = json.dumps(
        {
            "data": [
                1,
                None,
                "text",
                [{"event_id_cnty": "nested"}],
                {"event_id_cnty": "A"},
                {},
            ]
        }
    )
    assert to_sorted_tuples(
        event_pages.records(make_pages_df(spark, body)), "event_id_cnty"
    ) == [(None,), ("A",)]
    assert event_pages.unreadable(make_pages_df(spark, body)).isEmpty()


def test_nested_json_values_are_preserved_verbatim(spark):
    values = [
        '{"a":1.50}',
        "[1.50,2e1]",
        '{ "b" : [ {"c": "\\u00e9 ]} \\"", "d": -0}, [] ],\n\t"e": {} }',
    ]
    members = ", ".join(
        f'"{name}": {value}'
        for name, value in zip(("notes", "actor1", "actor2"), values)
    )
    body = f'{{"meta": {{"x": [[{{"y": 1}}]]}}, "data": [{{{members}, "latitude": 4.10}}]}}'
    parsed_df = event_pages.records(
        make_pages_df(spark, body, body.replace("[] ]", "[} ]"), body + '"')
    )
    assert to_sorted_tuples(parsed_df, "notes", "actor1", "actor2", "latitude") == [
        (*values, "4.10")
    ]


def test_malformed_envelopes_and_string_elements_are_not_parsed_as_records(spark):
    malformed_bodies = [
        '{"data":[{"event_id_cnty":"M"}]}' + suffix
        for suffix in (',"x":{"y":1}', '],"x":[1', ",{}", "]}")
    ]
    body_with_strings = (
        r'{"data":["{\"event_id_cnty\":\"S\"}", "\u007b}", {"event_id_cnty": "{A"}]}'
    )
    pages = frame(
        spark,
        "event_pages",
        [
            page(body, i, fetch_id=i)
            for i, body in enumerate([body_with_strings, *malformed_bodies])
        ],
    )
    assert to_sorted_tuples(event_pages.records(pages), "event_id_cnty") == [("{A",)]
    assert to_sorted_tuples(event_pages.unreadable(pages), "page_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert to_sorted_tuples(
        audit_fetches(pages), "complete", "n_records", "n_unusable"
    ) == [(False, 0, 1)] * 4 + [(True, 3, 0)]
    assert set(
        to_sorted_tuples(field_coverage(pages, make_chunks_df(spark)), "n_records")
    ) == {(1,)}


def test_unparseable_page_yields_no_records_and_is_reported(spark):
    valid_body = '{"data": [{"event_id_cnty": "A"}, {"event_id_cnty": "B"}]}'
    expected_reasons = {
        None: "no body",
        valid_body[:-12]: "no JSON object",
        "<html>Bad gateway</html>": "no JSON object",
        f"[{valid_body}]": "no JSON object",
        valid_body + valid_body: "no readable data array",
        valid_body.replace('"', "'"): "no readable data array",
        '{"error": "slow down"}': "no readable data array",
        '{"data": null}': "no readable data array",
        '{"data": {"event_id_cnty": "A"}}': "no readable data array",
    }
    pages = make_pages_df(spark, *expected_reasons, '{"data": []}')
    assert event_pages.records(pages).isEmpty()
    assert (
        dict(to_sorted_tuples(event_pages.unreadable(pages), "payload", "reason"))
        == expected_reasons
    )


def test_large_page_is_parsed_without_truncation(spark):
    notes = '\\":1.50,' * 20_000
    body = json.dumps(
        {
            "data": [
                {"notes": notes},
                *[{"notes": "short"}] * 20_000,
                {"latitude": 48.25},
            ]
        }
    )
    counts_df = (
        event_pages.records(make_pages_df(spark, body))
        .groupBy("notes", "latitude")
        .count()
    )
    assert to_sorted_tuples(counts_df) == [
        (None, "48.25", 1),
        (notes, None, 1),
        ("short", None, 20_000),
    ]


def test_each_csv_body_is_parsed_with_its_own_header(spark):
    chunks = make_chunks_df(
        spark,
        "latitude,longitude,acq_time,frp\n48.100000,37,0005, 1.50\n",
        "\r\nfrp,extra,longitude,latitude\r\n\r\n2,x,38,49,surplus\r\n3\r\n,,NaN,n/a",
    )
    assert to_sorted_tuples(
        detection_chunks.parse_records(chunks),
        "latitude",
        "longitude",
        "acq_time",
        "frp",
    ) == [
        (None, None, None, None),
        (None, None, None, "3"),
        (48.1, 37.0, 5, " 1.50"),
        (49.0, 38.0, None, "2"),
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_quoted_csv_fields_round_trip(spark, quoting):
    rng = random.Random(1)
    rows = [
        (float(i), *("".join(rng.choices('a,"\r\n \\é', k=5)) for _ in range(2)))
        for i in range(200)
    ]
    body = io.StringIO()
    csv.writer(body, quoting=quoting).writerows(
        [("latitude", "satellite", "frp"), *rows]
    )
    assert (
        to_sorted_tuples(
            detection_chunks.parse_records(make_chunks_df(spark, body.getvalue())),
            "latitude",
            "satellite",
            "frp",
        )
        == rows
    )


def test_non_csv_responses_yield_no_records_and_are_reported(spark):
    expected_reasons = {
        None: "no body",
        "": "no body",
        "Invalid key.\nTry again.": "notice",
        "Latitude is missing": "notice",
    }
    chunks = make_chunks_df(spark, *expected_reasons, "latitude,longitude\n")
    assert detection_chunks.parse_records(chunks).isEmpty()
    assert (
        dict(
            to_sorted_tuples(
                detection_chunks.find_unparseable(chunks), "payload", "reason"
            )
        )
        == expected_reasons
    )


def test_pagination_ends_at_first_partial_or_missing_page(spark):
    full_page = [report("A"), report("B")]
    partial_page = [report("C")]
    fetches = {
        1: [(1, full_page), (2, "{"), (2, partial_page), (3, full_page)],
        2: [(1, partial_page), (1, full_page), (3, partial_page)],
        3: [(2, partial_page)],
        4: [(1, [])],
    }
    responses = [
        (fetch_id, page_no, body)
        for fetch_id, pages in fetches.items()
        for page_no, body in pages
    ]
    pages = [
        page(body, i, fetch_id=fetch_id, page_no=page_no, page_limit=2)
        for i, (fetch_id, page_no, body) in enumerate(responses)
    ]
    assert to_sorted_tuples(audit_fetches(frame(spark, "event_pages", pages))) == [
        (1, True, None, 2, 3, 4, 1),
        (2, False, 2, 1, 2, 3, 0),
        (3, False, 1, 0, 0, 1, 0),
        (4, True, None, 1, 0, 1, 0),
    ]


def test_only_last_chunk_of_backfill_request_is_partial(spark):
    requests = [
        {
            "request_id": i,
            "start_date": date(2025, 6, 1),
            "total_days": total_days,
            "chunk_days": chunk_days,
        }
        for i, (total_days, chunk_days) in enumerate(
            [(12, 5), (2, 2**31 - 1), (0, 5), (5, 0), (None, 5)]
        )
    ]
    plan = plan_chunks(frame(spark, "backfill_requests", requests))
    assert to_sorted_tuples(
        plan.selectExpr(
            "request_id", "chunk_no", "day(chunk_start)", "day(chunk_end)", "n_days"
        )
    ) == [
        (0, 0, 1, 5, 5),
        (0, 1, 6, 10, 5),
        (0, 2, 11, 12, 2),
        (1, 0, 1, 2, 2),
    ]


def test_geojson_features_are_numbered_in_file_order(spark, tmp_path):
    polygon_with_hole = [rectangle(0, 0, 4, 4), rectangle(1, 1, 2, 2)]
    island = [rectangle(10, 0, 11, 2)[::-1]]
    geojson = feature_collection(
        feature([polygon_with_hole], shapeName="Å", shapeISO=""),
        feature([polygon_with_hole, island]),
    )
    (tmp_path / "coast.geojson").write_text(geojson)
    assert to_sorted_tuples(
        measure_features(
            parse_boundary_features(read_boundary_files(spark, str(tmp_path)))
        )
    ) == [
        ("coast", 0, "Å", "", "Polygon", 1, 1, 10, 0, 0, 4, 4, 15),
        ("coast", 1, None, None, "MultiPolygon", 2, 1, 15, 0, 0, 11, 4, 17),
    ]


def test_malformed_geojson_raises(spark):
    truncated_geojson = feature_collection(feature([[rectangle(0, 0, 1, 1)]]))[:-30]
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        parse_boundary_features(
            frame(
                spark,
                "boundary_files",
                [{"layer_name": "adm1", "geojson": truncated_geojson}],
            )
        ).collect()
