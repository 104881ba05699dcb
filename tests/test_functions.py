"""Test column expressions against manually calculated expected values."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, concat_ws

from emberlake.functions import coerce, dates, numbers, planar, sphere
from emberlake.runtime import create_small_dataframe
from tests.inputs import rectangle


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a column expression and maps each input to its result."""

    def evaluate_column(column, schema, cases):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        return dict(
            zip(
                cases,
                create_small_dataframe(spark, rows, schema)
                .select(column)
                .toArrow()[0]
                .to_pylist(),
            )
        )

    return evaluate_column


def test_to_number_accepts_only_finite_decimals(evaluate):
    cases = {"48.10": 48.1, " 2 ": 2.0, "-1.2e2": -120.0, "+.5": 0.5, "5.": 5.0}
    cases |= dict.fromkeys(
        [
            "NaN",
            "Infinity",
            "1e999",
            "37,41",
            "1d",
            "0x10",
            "\t2",
            "2\n",
            "1 2",
            "",
            None,
        ]
    )
    assert evaluate(coerce.to_number("text"), "text string", cases) == cases


def test_integer_coercion_truncates_toward_zero(evaluate):
    cases = {
        "3.7": 3,
        "-3.7": -3,
        "1e1": 10,
        " 2 ": 2,
        "9223372036854775807": 2**63 - 1,
    }
    cases |= dict.fromkeys(["9223372036854775808", "-1e19", "NaN", "x", "", None], 0)
    assert evaluate(coerce.to_whole_or_zero("text"), "text string", cases) == cases


def test_to_date_accepts_only_valid_dates_in_strict_iso_format(evaluate):
    cases = {"2024-02-29": date(2024, 2, 29)}
    cases |= dict.fromkeys(
        [
            "2025-02-29",
            "2025-6-01",
            "2025-06",
            " 2025-06-01",
            "2025-06-01T",
            "14/06/2025",
            None,
        ]
    )
    assert evaluate(coerce.to_date("text"), "text string", cases) == cases


def test_timestamps_are_utc_and_null_time_defaults_to_midnight(evaluate):
    cases = {
        ("2025-06-01", 1327): datetime(2025, 6, 1, 13, 27, tzinfo=UTC),
        ("2025-06-01 09:00:00", 5): datetime(2025, 6, 1, 0, 5, tzinfo=UTC),
        ("2025-06-01", None): datetime(2025, 6, 1, tzinfo=UTC),
        ("2025-06-31", 5): None,
    }
    cases |= {("2025-06-01", time): None for time in (2400, 1360, 12345, -1, 2**62)}
    assert (
        evaluate(coerce.to_utc_instant("day", "hhmm"), "day string, hhmm bigint", cases)
        == cases
    )


def test_date_boundary_is_midnight_utc(evaluate):
    timestamps = [
        datetime(2025, 6, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    ]
    assert evaluate(dates.utc_date("at"), "at timestamp", timestamps) == {
        ts: ts.date() for ts in timestamps
    }


def test_iso_weeks_span_year_boundaries(evaluate):
    week = concat_ws(
        " ", dates.iso_year("day"), dates.iso_week("day"), dates.week_start("day")
    )
    cases = {
        date(2024, 12, 30): "2025 1 2024-12-30",
        date(2023, 1, 1): "2022 52 2022-12-26",
        date(2021, 1, 3): "2020 53 2020-12-28",
    }
    assert evaluate(week, "day date", cases) == cases


def test_rounded_ratio_rounds_half_to_even(evaluate):
    cases = {
        (1, 8): 0.12,
        (3, 8): 0.38,
        (3, 200): 0.02,
        (1, 200): 0.0,
        (2, 3): 0.67,
        (1, 0): None,
    }
    assert (
        evaluate(
            numbers.rounded_ratio(col("a"), col("b"), 2), "a bigint, b bigint", cases
        )
        == cases
    )


def test_correlation_p_value_uses_students_t_distribution(evaluate):
    cases = {
        (0.5, 4): 0.5,
        (0.8, 5): 0.104088,
        (-1.0, 10): 0.0,
        (0.0, 10): 1.0,
        (0.9, 10**6): 0.0,
    }
    cases |= {(0.5, 2): None, (None, 10): None}
    actual = evaluate(
        numbers.correlation_p_value(col("r"), col("n")), "r double, n bigint", cases
    )
    assert actual == pytest.approx(cases, abs=1e-6)


def test_cell_index_includes_lower_bound_and_clamps_extreme_values(evaluate):
    cases = {
        0.0: 0,
        0.125: 1,
        -0.01: -1,
        -0.125: -1,
        1e300: 8192,
        -math.inf: -8192,
        None: None,
    }
    assert evaluate(planar.cell_index("x", 8), "x double", cases) == cases


def test_ring_area_sign_reflects_winding_order(spark):
    ring = rectangle(30, 48, 32, 51)
    rings = create_small_dataframe(
        spark, [(ring,), (ring[::-1],)], "ring array<array<double>>"
    )
    assert [
        row[0] for row in rings.select(planar.signed_ring_area("ring")).collect()
    ] == [6.0, -6.0]


def test_great_circle_distance_handles_antimeridian_and_pole(spark):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (89.5, 0.0, 89.5, 180.0),
        (0.0, 0.0, 0.0, 180.0),
    ]
    origins = create_small_dataframe(
        spark, pairs, "latitude double, longitude double, b double, c double"
    )
    destinations = origins.withColumns(sphere.position()).select(
        *sphere.alias_position("from_"),
        col("b").alias("latitude"),
        col("c").alias("longitude")
    )
    distances = destinations.withColumns(sphere.position()).select(
        sphere.arc_km(sphere.squared_chord_to("from_"))
    )
    assert [row[0] for row in distances.collect()] == pytest.approx(
        [math.radians(d) * 6371 for d in (1, 1, 180)]
    )
