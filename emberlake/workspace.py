"""Shared job context providing input tables, settings and common cleaned views."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from emberlake.functions.coerce import to_utc_instant
from emberlake.functions.dates import utc_date
from emberlake.functions.planar import has_valid_point
from emberlake.layers import bronze, gold, silver
from emberlake.operators.polygons import PolygonIndex
from emberlake.runtime import (
    scratch_folder,
    scratch_table,
    apply_skew_settings,
    repartition_if_small,
)
from emberlake.settings import DEFAULTS, DateSpan, Settings
from emberlake.sources.boundaries import parse_boundary_features, read_boundary_files
from emberlake.sources.files import Folder
from emberlake.sources.lake import Inputs, Lake, Table, WriteHook
from emberlake.sources.schemas import DETECTIONS, EVENTS, INPUT_SCHEMAS, Feed

log = logging.getLogger(__name__)

# Cells are about 7 km wide, so a cell on a boundary contains roughly five polygon edges.
BOUNDARY_CELLS_PER_DEGREE = 16


class Workspace:
    """Access to the input tables in ``data_dir``, stored as ``<name>.parquet``, and their derived views.

    Each view reads from the highest materialized layer that is up to date, meaning it was built from
    the latest bronze version with the current boundaries and date window. Anything else is computed
    on the fly from the upstream layer, reading only the required columns and dates. Any job can thus
    run on the input tables alone, runs much faster once the lake is populated, and never reads stale rows.

    Attributes:
        lake: The stored tables, under the configured root or, if unset, in a new shared scratch directory.
        marts: The definitions of the two standard marts for these settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        write_hook: WriteHook | None = None,
    ) -> None:
        self.spark = apply_skew_settings(spark)
        self.data_dir = str(data_dir).rstrip("/")
        self.settings = settings
        self.lake = Lake(
            spark, settings.lake_root or scratch_folder(spark, "lake"), write_hook
        )
        self.marts = gold.Marts(
            gold.weekly_mart(), gold.corroboration_mart(settings.window)
        )
        self._indexes: dict[str, PolygonIndex] = {}
        self._index_locks: dict[str, Lock] = {}
        self._seeding = Lock()
        self._continues_earlier_loads = bool(settings.lake_root)

    def lasting(self, **overrides: object) -> Workspace:
        """Return a new workspace on the same lake, with settings ``overrides`` applied and no cached state."""
        return Workspace(
            self.spark,
            self.data_dir,
            replace(self.settings, **{"lake_root": self.lake.root, **overrides}),
        )

    def apart(self, name: str) -> Workspace:
        """Return a workspace with the same inputs and an isolated, unseeded lake in a subdirectory of this one."""
        isolated = self.lasting(lake_root=f"{self.lake.root}/_apart/{name}")
        isolated._continues_earlier_loads = False
        return isolated

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an input table using its declared schema. Columns missing from the files are null."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def responses(self, feed: Feed) -> DataFrame:
        """Read a feed's raw responses for ingestion, repartitioned so parsing uses all cores."""
        return repartition_if_small(self.read(feed.responses_input))

    def parcels(self) -> DataFrame:
        """Read the land parcels, repartitioned so geometry processing uses all cores."""
        return repartition_if_small(self.read("land_parcels"))

    def bronze(self, feed: Feed) -> DataFrame:
        """Read a feed's raw rows from its bronze table, falling back to the input table if there is none."""
        bronze_table = bronze.table(self.lake, feed)
        return (
            bronze_table.read()
            if bronze_table.exists()
            else self.read(feed.bronze_input)
        )

    def seed_bronze(self, *feeds: Feed) -> None:
        """Initialize each missing bronze table as a shallow clone of the feed's input table, if it has one."""
        with self._seeding:
            for feed in feeds:
                bronze_table = bronze.table(self.lake, feed)
                if not bronze_table.exists() and self._has_input(feed.bronze_input):
                    bronze_table.adopt(
                        self.path(feed.bronze_input), INPUT_SCHEMAS[feed.bronze_input]
                    )

    def landing_table(self, feed: Feed) -> Table:
        """Return the bronze table to append to. In a persistent lake, seed it with historical loads first."""
        if self._continues_earlier_loads:
            self.seed_bronze(feed)
        return bronze.table(self.lake, feed)

    def land(self, feed: Feed, responses: DataFrame, token: str | None = None) -> None:
        """Parse raw responses and append their records to the :meth:`landing_table`."""
        bronze.land(self.landing_table(feed), feed, responses, token)

    def boundary_files(self) -> DataFrame:
        """Read the GeoJSON text of each boundary layer."""
        path = self.settings.boundary_path
        return (
            read_boundary_files(self.spark, path)
            if path
            else self.read("boundary_files")
        )

    def features(self, layer: str) -> DataFrame:
        """Return the parsed features of a boundary layer."""
        files = self.boundary_files().filter(col("layer_name") == layer)
        return parse_boundary_features(files).drop("layer_name", "geometry_type")

    def boundary_index(self, layer: str) -> PolygonIndex:
        """Return the cached index mapping points to a layer's ``feature_no``, ``region_name`` and ``region_code``."""
        with self._index_locks.setdefault(layer, Lock()):
            if layer not in self._indexes:
                self._indexes[layer] = self._build_index(layer)
            return self._indexes[layer]

    @property
    def regions(self) -> PolygonIndex:
        """The spatial index of the region layer, shared by both feeds."""
        return self.boundary_index(self.settings.region_layer)

    def assign_regions(
        self, points: DataFrame, lon_col: str, lat_col: str, layer: str | None = None
    ) -> DataFrame:
        """Add ``region_name`` and ``region_code`` to any DataFrame from ``layer`` (default: the region layer).

        The coordinate columns may be numeric or strings. Rows whose coordinates are unparseable or
        outside every region get nulls. All rows and other columns are preserved.
        """
        return silver.with_region(
            points,
            self.boundary_index(layer or self.settings.region_layer),
            lon_col,
            lat_col,
        )

    @cached_property
    def map_identity(self) -> Inputs:
        """The region layer's fingerprint: its name and, for a persistent lake, a hash of its GeoJSON."""
        fingerprint = {"layer": self.settings.region_layer}
        if self.settings.lake_root and (
            self.settings.boundary_path or self._has_input("boundary_files")
        ):
            files = self.boundary_files().filter(
                col("layer_name") == self.settings.region_layer
            )
            fingerprint["map"] = (
                files.agg(F.max(sha2("geojson", 256))).first()[0] or "none"
            )
        return fingerprint

    def is_current(self, dataset: Feed | gold.Mart) -> bool:
        """Return whether a feed's silver table or a mart's gold table exists and is up to date with its inputs."""
        table = self.stored(dataset)
        return table.exists() and table.derives_from(self._current_inputs(dataset))

    def stored(self, dataset: Feed | gold.Mart) -> Table:
        """Return a feed's silver table or a mart's gold table, which may be stale or not exist yet."""
        return (
            silver.table(self.lake, dataset)
            if isinstance(dataset, Feed)
            else dataset.table(self.lake)
        )

    def refresh_silver(self, feed: Feed, by_load: bool = True) -> None:
        """Bring a feed's silver table up to date with its bronze table."""
        if not self.is_current(feed):
            silver.refresh(self.lake, feed, self.regions, self.map_identity, by_load)

    def clean(self, feed: Feed, date_range: DateSpan | None = None) -> DataFrame:
        """Return a feed's silver rows without region columns, optionally filtered to ``date_range``."""
        if self._can_serve(feed):
            return self.located(feed, date_range).drop(*silver.REGION)
        return silver.clean(self._bronze_without_notes(feed), feed, date_range)

    def located(self, feed: Feed, date_range: DateSpan | None = None) -> DataFrame:
        """Return the rows from :meth:`clean` with their region columns."""
        if self.is_current(feed):
            return silver.filter_by_date(self.stored(feed).read(), feed, date_range)
        return silver.with_region(self.clean(feed, date_range), self.regions)

    def located_as_of(
        self, feed: Feed, date_range: DateSpan | None, timestamp: datetime
    ) -> DataFrame:
        """Return a point-in-time view of :meth:`located`, recomputed from the loads up to ``timestamp``."""
        snapshot = bronze.as_of(self._bronze_without_notes(feed), timestamp)
        return silver.with_region(
            silver.clean(snapshot, feed, date_range), self.regions
        )

    def detection_keys(self) -> DataFrame:
        """Return the raw key of each cleaned detection, without having to compare record versions."""
        if self._can_serve(DETECTIONS):
            return self.keyed_detections().select(*DETECTIONS.key)
        return self.bronze(DETECTIONS).select(*DETECTIONS.key).distinct()

    def keyed_detections(self) -> DataFrame:
        """Return cleaned detections with raw NaN and infinite coordinates preserved, so keys stay unique."""
        return silver.with_raw_key(self.clean(DETECTIONS), DETECTIONS)

    def for_rereading(self, feed: Feed, view: DataFrame) -> DataFrame:
        """Materialize ``view`` for repeated reads, unless the feed's silver table is already up to date."""
        return view if self.is_current(feed) else scratch_table(view)

    def event_points(self, date_range: DateSpan) -> DataFrame:
        """Return the cleaned events in ``date_range`` that have an ID and valid coordinates."""
        return self.clean(EVENTS, date_range).filter(
            col("event_id_cnty").isNotNull() & has_valid_point()
        )

    def fire_points(
        self, date_range: DateSpan | None = None, measures: bool = False
    ) -> DataFrame:
        """Return the cleaned detections that have a timestamp and valid coordinates, with their UTC ``day``.

        The key includes location and time, so only key columns are needed unless ``measures`` is set.
        """
        if measures:
            detections = self.clean(DETECTIONS, date_range)
        else:
            timestamped_keys = self.detection_keys().withColumn(
                "acq_datetime", to_utc_instant("acq_date", "acq_time")
            )
            detections = silver.filter_by_date(timestamped_keys, DETECTIONS, date_range)
        valid_detections = detections.filter(
            col("acq_datetime").isNotNull() & has_valid_point()
        )
        return valid_detections.withColumn("day", utc_date("acq_datetime"))

    def store(self, mart: gold.Mart) -> DataFrame:
        """Build a mart by region, overwrite its gold table, and read it back."""
        for feed in mart.feeds:
            self.landing_table(feed)
        inputs = self._current_inputs(mart)
        return mart.store(self.lake, self._silver_rows(mart), inputs)

    def store_as_of(self, mart: gold.Mart, timestamp: datetime) -> DataFrame:
        """Like :meth:`store`, but using only the loads up to ``timestamp``. The result is always treated as stale."""
        return mart.store(
            self.lake,
            {f: self.located_as_of(f, mart.days.get(f), timestamp) for f in mart.feeds},
        )

    def weekly(self) -> DataFrame:
        """Return the weekly event mart."""
        return self._rows_of(self.marts.weekly)

    def mart(self) -> DataFrame:
        """Return the daily corroboration mart."""
        return self._rows_of(self.marts.corroboration)

    def _build_index(self, layer: str) -> PolygonIndex:
        label_columns = ["feature_no", *silver.REGION]
        index = PolygonIndex(
            self.features(layer),
            label_columns,
            BOUNDARY_CELLS_PER_DEGREE,
            from_one_file=True,
        )
        if index.is_empty:
            layers = [
                row.layer_name
                for row in self.boundary_files().select("layer_name").collect()
            ]
            if layers and layer not in layers:
                raise LookupError(
                    f"there is no boundary layer {layer!r}; choose from {', '.join(sorted(layers))}"
                )
        return index

    def _has_input(self, name: str) -> bool:
        return Folder(self.spark, self.data_dir).has(f"{name}.parquet")

    def _current_inputs(self, dataset: Feed | gold.Mart) -> Inputs:
        """Return the lineage a table would have if built now. An input table counts as bronze version 0."""
        if isinstance(dataset, gold.Mart):
            return dataset.inputs_for(
                {feed: self._current_inputs(feed) for feed in dataset.feeds}
            )
        bronze_table = bronze.table(self.lake, dataset)
        return {
            bronze_table.layer: bronze_table.version() if bronze_table.exists() else 0,
            **self.map_identity,
        }

    def _can_serve(self, dataset: Feed | gold.Mart) -> bool:
        is_current = self.is_current(dataset)
        if not is_current and self.stored(dataset).exists():
            log.warning(
                "%s is stale, so its rows are worked out afresh; refresh the lake",
                self.stored(dataset),
            )
        return is_current

    def _rows_of(self, mart: gold.Mart) -> DataFrame:
        if self._can_serve(mart):
            return mart.read(self.lake)
        return gold.drop_internal_columns(mart.build(self._silver_rows(mart)))

    def _silver_rows(self, mart: gold.Mart) -> dict[Feed, DataFrame]:
        return {feed: self.located(feed, mart.days.get(feed)) for feed in mart.feeds}

    def _bronze_without_notes(self, feed: Feed) -> DataFrame:
        """Read bronze without ``notes``, which dominates its size and only breaks ties between otherwise equal rows."""
        return self.bronze(feed).drop("notes")
