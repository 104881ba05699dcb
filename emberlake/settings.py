"""Study configuration: storage locations, boundary layers and date windows."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, sequence


@dataclass(frozen=True)
class DateSpan:
    """A range of ``days`` consecutive calendar days beginning on ``start``."""

    start: date
    days: int

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"a span needs at least one day, got {self.days}")

    @property
    def end(self) -> date:
        """The last day of the span."""
        return self.start + timedelta(days=self.days - 1)

    def contains(self, date_col: Column | str) -> Column:
        """Check whether ``date_col`` falls within the span, bounds inclusive."""
        return (col(date_col) if isinstance(date_col, str) else date_col).between(
            self.start, self.end
        )

    def may_contain(self, date_string_col: str) -> Column:
        """Return a cheap prefilter that accepts any string starting with a date in the span. Supports pushdown."""
        return expr(
            f"{date_string_col} >= '{self.start}' AND {date_string_col} < '{self.start + timedelta(self.days)}'"
        )

    def dates(self) -> Column:
        """Return an array column of all dates in the span."""
        return sequence(lit(self.start), lit(self.end))

    def widened(self, before: int = 0, after: int = 0) -> DateSpan:
        """Return the span extended by ``before`` and ``after`` days. Negative values shrink it."""
        return DateSpan(self.start - timedelta(days=before), self.days + before + after)

    def year_before(self) -> DateSpan:
        """Return a span of equal length starting one year earlier. A 29 February start becomes 1 March."""
        month_start = date(self.start.year - 1, self.start.month, 1)
        return DateSpan(month_start + timedelta(days=self.start.day - 1), self.days)


@dataclass(frozen=True)
class BoundingBox:
    """A longitude and latitude range in degrees."""

    west: float
    south: float
    east: float
    north: float

    def contains(self, longitude: Column, latitude: Column) -> Column:
        """Check whether the point falls within the box, bounds inclusive."""
        return longitude.between(self.west, self.east) & latitude.between(
            self.south, self.north
        )


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all jobs.

    Attributes:
        lake_root: Root directory for lake tables. If unset, each job writes its tables to a
            new directory under ``spark.checkpoint.dir``.
        export_folder: Output directory for dashboard CSV files. Defaults to ``exports`` in the lake.
        boundary_path: Directory of GeoJSON files, each defining a layer named after the file. If
            unset, layers are read from the ``boundary_files`` input table.
        region_layer: Boundary layer used to assign points to regions.
        next_region_layer: Upcoming release of the region layer.
        district_layer: Finer-grained boundary layer.
        window: Date range of the fire archive extract, over which the feeds are compared.
        box: Bounding box of the fire archive extract.
        countries: Countries whose reports are in scope.
        history_start: Earliest event date in scope.
        as_of: Snapshot timestamp for time-travel jobs.
        backtest: Date range for backtesting the weekly event forecast.
        train_before: Train/test cutoff for the cause model. Reviews of earlier detections form the training set.
        region_folds: Mapping of regions to the regions they roll up into on dashboards.
        region_suffix: Suffix stripped from region names in labels.
    """

    lake_root: str | None = None
    export_folder: str | None = None
    boundary_path: str | None = None
    region_layer: str = "adm1"
    next_region_layer: str = "adm1_next"
    district_layer: str = "adm2"
    window: DateSpan = DateSpan(date(2025, 6, 1), 30)
    box: BoundingBox = BoundingBox(22.0, 44.0, 40.5, 52.5)
    countries: tuple[str, ...] = ("Korvenia",)
    history_start: date = date(2022, 2, 24)
    as_of: datetime = datetime(2025, 6, 23, 6, tzinfo=UTC)
    backtest: DateSpan = DateSpan(date(2025, 1, 6), 28 * 7)
    train_before: datetime = datetime(2025, 6, 21, tzinfo=UTC)
    region_folds: Mapping[str, str] = field(
        default_factory=lambda: {"Velmora": "Velmora Oblast"}
    )
    region_suffix: str = " Oblast"

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse settings from a TOML string. Missing keys use their defaults; unknown keys raise an error."""
        converters = {
            "window": lambda table: DateSpan(**table),
            "backtest": lambda table: DateSpan(**table),
            "box": lambda table: BoundingBox(**table),
            "countries": tuple,
            "as_of": _assume_utc_if_naive,
            "train_before": _assume_utc_if_naive,
        }
        config = tomllib.loads(text)
        return cls(
            **{
                key: converters[key](value) if key in converters else value
                for key, value in config.items()
            }
        )


def _assume_utc_if_naive(instant: datetime) -> datetime:
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


DEFAULTS = Settings()
