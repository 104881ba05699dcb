"""Silver layer: the latest version of each record, typed and enriched with its containing region.

Stored rows also keep their ingestion timestamp and raw values, which :func:`select_published_columns`
omits. These let incremental merges apply the same deduplication rule as a full rebuild.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, unix_micros, when

from emberlake.functions import coerce
from emberlake.layers import bronze
from emberlake.operators.latest import greatest_per_key
from emberlake.operators.polygons import PolygonIndex
from emberlake.settings import DateSpan
from emberlake.sources.keyed_table import KeyedTable
from emberlake.sources.lake import Inputs, Lake
from emberlake.sources.schemas import DETECTIONS, EVENTS, Feed

REGION = ("region_name", "region_code")

PUBLISHED_COLUMNS = {
    EVENTS: (*(name for name in EVENTS.columns if name != "country"), *REGION),
    DETECTIONS: (
        "latitude",
        "longitude",
        "acq_datetime",
        "acq_date",
        "bright_ti4",
        "frp",
        "confidence",
        "daynight",
        "satellite",
        "sensor_source",
        *REGION,
    ),
}

# Conversion function for each string column that is cast in silver.
_CONVERSIONS = {
    EVENTS: {
        "event_date": coerce.to_date,
        "latitude": coerce.to_number,
        "longitude": coerce.to_number,
        "fatalities": coerce.to_whole_or_zero,
    },
    DETECTIONS: {"bright_ti4": coerce.to_number, "frp": coerce.to_number},
}

# Columns that silver may alter, but whose raw values are needed as deduplication keys or tie-breakers.
_PRESERVED_RAW_COLUMNS = {
    EVENTS: tuple(_CONVERSIONS[EVENTS]),
    DETECTIONS: ("latitude", "longitude", *_CONVERSIONS[DETECTIONS]),
}

# Optional columns used downstream. They are filled with nulls when missing from bronze.
_NULL_IF_ABSENT = {
    EVENTS: ("fatalities",),
    DETECTIONS: ("acq_time", "bright_ti4", "frp"),
}

# Event IDs end in a serial number, so a load's new events fall into a few ID ranges. These ranges map
# to a bounded number of partitions. Detections are partitioned by date, which is part of their key.
IDS_PER_PARTITION = 16_384
_MAX_EVENT_PARTITIONS = 65_536
_SERIAL_NUMBER = "coalesce(try_cast(regexp_extract(right(event_id_cnty, 18), '[0-9]*$', 0) AS bigint), 0)"
_PARTITION_EXPRESSIONS = {
    EVENTS: f"string({_SERIAL_NUMBER} DIV {IDS_PER_PARTITION} % {_MAX_EVENT_PARTITIONS})",
    DETECTIONS: "if(acq_date RLIKE '^[0-9]{4}-[01][0-9]-[0-3][0-9]', left(acq_date, 10), 'undated')",
}


def existing_columns(rows: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the ``names`` that exist as columns in ``rows``, preserving their order."""
    available = set(rows.columns)
    return [name for name in names if name in available]


def raw_name(name: str, feed: Feed) -> str:
    """Return the name of the silver column that holds a feed column's raw value."""
    return f"_raw_{name}" if name in _PRESERVED_RAW_COLUMNS[feed] else name


def latest(raw: DataFrame, feed: Feed, by_part: bool = False) -> DataFrame:
    """Deduplicate raw rows by key, keeping the most recently ingested row in full, including nulls.

    Ties within a load go to the greatest feed column values, so the result is independent of input order.
    With ``by_part``, the output is clustered by the silver table's partition expression.
    """
    order_columns = existing_columns(raw, ["_ingested_at", *feed.value_columns])
    return greatest_per_key(
        raw,
        existing_columns(raw, feed.key),
        order_columns,
        expr(_PARTITION_EXPRESSIONS[feed]) if by_part else None,
    )


def latest_per_load(raw: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate raw rows by key within each load."""
    return greatest_per_key(raw, [*feed.key, "_ingested_at"], feed.value_columns)


def conform(raw: DataFrame, feed: Feed) -> DataFrame:
    """Cast raw columns to silver types. Invalid values become null (0 for fatalities); no rows are dropped."""
    missing_columns = [
        name for name in _NULL_IF_ABSENT[feed] if name not in raw.columns
    ]
    if missing_columns:
        raw = raw.withColumns(
            {name: lit(None).cast(feed.columns[name]) for name in missing_columns}
        )
    typed_columns = {
        name: convert(name) for name, convert in _CONVERSIONS[feed].items()
    }
    if feed is DETECTIONS:
        typed_columns |= {
            name: coerce.finite_or_null(name) for name in ("latitude", "longitude")
        }
        typed_columns["acq_datetime"] = coerce.to_utc_instant("acq_date", "acq_time")
    return raw.withColumns(
        {raw_name(name, feed): col(name) for name in _PRESERVED_RAW_COLUMNS[feed]}
        | typed_columns
    )


def clean(
    raw: DataFrame, feed: Feed, days: DateSpan | None = None, by_part: bool = False
) -> DataFrame:
    """Deduplicate and cast raw rows, optionally filtering to ``days``. ``by_part`` applies only without ``days``.

    Keys are compared on their raw values, so deduplication must run before casting.
    """
    rows = raw.drop("_source", "ingest_date")
    if days is None:
        deduplicated = latest(rows, feed, by_part)
    elif feed is EVENTS:
        deduplicated = _get_latest_events_for_dates(rows, days)
    else:
        # A detection's date is part of its key, so it is safe to filter before deduplicating.
        deduplicated = latest(rows.filter(days.may_contain("acq_date")), feed)
    return filter_by_date(conform(deduplicated, feed), feed, days)


def filter_by_date(rows: DataFrame, feed: Feed, days: DateSpan | None) -> DataFrame:
    """Filter silver rows to the ``days`` range, or return them all if ``days`` is ``None``."""
    if days is None:
        return rows
    if feed is EVENTS:
        return rows.filter(days.contains("event_date"))
    return rows.filter(days.may_contain("acq_date") & col("acq_datetime").isNotNull())


def with_region(
    points: DataFrame,
    regions: PolygonIndex,
    longitude: str = "longitude",
    latitude: str = "latitude",
) -> DataFrame:
    """Add ``region_name`` and ``region_code`` by point-in-polygon lookup. Unmatched points get nulls."""
    return regions.locate(points, longitude, latitude, REGION)


def with_raw_key(rows: DataFrame, feed: Feed) -> DataFrame:
    """Restore the key columns of silver rows to their raw bronze values."""
    return rows.withColumns({name: col(raw_name(name, feed)) for name in feed.key})


def select_published_columns(
    rows: DataFrame, feed: Feed, *extra_columns: Column | str
) -> DataFrame:
    """Select the published silver columns present in ``rows``, followed by ``extra_columns``."""
    return rows.select(*existing_columns(rows, PUBLISHED_COLUMNS[feed]), *extra_columns)


def add_build_timestamp(rows: DataFrame) -> DataFrame:
    """Add a ``_built_at`` column with the same timestamp for every row."""
    return rows.withColumn("_built_at", lit(datetime.now(UTC)))


def table(lake: Lake, feed: Feed) -> KeyedTable:
    """Return the feed's silver table."""
    key = [raw_name(name, feed) for name in feed.key]
    precedence = [
        "_ingested_at",
        *(raw_name(name, feed) for name in feed.value_columns),
    ]
    return KeyedTable(
        lake,
        "silver",
        feed.name,
        key,
        precedence,
        _PARTITION_EXPRESSIONS[feed],
        order=[feed.date_column],
    )


def rebuild(
    lake: Lake,
    feed: Feed,
    regions: PolygonIndex,
    map_identity: Inputs | None = None,
    token: str | None = None,
) -> None:
    """Fully rebuild the silver table from bronze, overwriting both data and schema.

    The table's lineage records the bronze version and ``map_identity``, which identifies ``regions``.
    """
    source = bronze.table(lake, feed)
    version = source.version()
    is_clustered = not regions.moves_points
    rows = add_build_timestamp(
        with_region(clean(source.read(version), feed, by_part=is_clustered), regions)
    )
    table(lake, feed).replace(
        rows, token, {source.layer: version, **(map_identity or {})}, is_clustered
    )


def refresh(
    lake: Lake,
    feed: Feed,
    regions: PolygonIndex,
    map_identity: Inputs,
    by_load: bool = True,
) -> None:
    """Upsert new bronze loads into silver: one commit per load, oldest first, or a single commit if not ``by_load``.

    New rows are cleaned in one pass, and each merge reads and writes only the affected partitions.
    The last commit records the bronze version, so an interrupted refresh can simply be retried.
    The table is rebuilt if it is missing or was built with a different region map. If only the map
    has changed, the existing rows are still up to date with bronze, so only their regions are recomputed.
    """
    source = bronze.table(lake, feed)
    target = table(lake, feed)
    if not target.derives_from(map_identity):
        bronze_inputs = {source.layer: source.version()}
        if target.derives_from(bronze_inputs) and target.history()[-1].parts:
            rows = add_build_timestamp(
                with_region(target.read().drop("_built_at"), regions)
            )
            target.replace(
                rows,
                inputs={**bronze_inputs, **map_identity},
                grouped=not regions.moves_points,
            )
        else:
            rebuild(lake, feed, regions, map_identity)
        return
    applied = target.inputs()
    if not (new_commits := source.history()[applied[source.layer] + 1 :]):
        return
    raw = source.rows_of(new_commits).drop("_source", "ingest_date")
    updates = conform((latest_per_load if by_load else latest)(raw, feed), feed)
    rows = add_build_timestamp(with_region(updates, regions))
    target.merge(
        rows,
        unix_micros("_ingested_at") if by_load else None,
        {**applied, source.layer: new_commits[-1].version},
    )


def coverage(rows: DataFrame) -> DataFrame:
    """Return a single row with the total row count and the number of rows with a null region name."""
    return rows.selectExpr(
        "count(*) AS n_rows", "count_if(region_name IS NULL) AS n_unmatched"
    )


def _get_latest_events_for_dates(raw: DataFrame, days: DateSpan) -> DataFrame:
    """Return the :func:`latest` event rows whose raw date string may fall within ``days``.

    The date filter can't run before deduplication, since an out-of-range version may be the latest. Those
    versions need only their ingestion timestamp and date for ranking, so their other columns aren't shuffled.
    """
    order_columns = existing_columns(raw, ["_ingested_at", "event_date"])
    other_columns = [
        name
        for name in existing_columns(raw, EVENTS.value_columns)
        if name not in order_columns
    ]
    date_filter = days.may_contain("event_date")
    projected = raw.select(
        *EVENTS.key,
        *order_columns,
        when(date_filter, struct(*other_columns)).alias("others"),
    )
    deduplicated = greatest_per_key(projected, EVENTS.key, [*order_columns, "others"])
    return deduplicated.filter(date_filter).select(
        *EVENTS.key, *order_columns, "others.*"
    )
