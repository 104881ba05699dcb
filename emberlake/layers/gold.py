"""Gold layer: the weekly event mart and the daily corroboration mart.

Every measure is a sum over silver rows, so a single definition of each row's contribution supports
both full rebuilds and incremental refreshes. When a silver partition is rewritten, its old rows
are retracted by negating their contributions. The internal ``_n_rows`` measure identifies groups
that have become empty.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, try_divide

from emberlake.functions import dates
from emberlake.functions.numbers import totals
from emberlake.layers import silver
from emberlake.operators.joins import union_by_name
from emberlake.settings import DateSpan
from emberlake.sources.lake import Inputs, Lake, Table
from emberlake.sources.schemas import DETECTIONS, EVENTS, Feed

WEEKLY_KEY = ("region_name", "region_code", "week_start")
WEEKLY_MEASURES = ("n_events", "fatalities")
DAILY_MEASURES = ("n_events", "fatalities", "n_detections", "total_frp")
_N_ROWS = "_n_rows"

# A row with a null event ID contributes to fatalities but not to the event count.
_EVENTS_PER_ROW = "int(event_id_cnty IS NOT NULL)"


@dataclass(frozen=True)
class Mart:
    """An aggregate table built from the silver layer.

    Attributes:
        name: Table name in the gold layer.
        key: Columns to group by.
        measures: Columns to sum.
        contributions: Per-feed transform that filters silver rows and derives the key and
            measure columns.
        finish: Post-aggregation transform that adds columns derived from the key and measures.
        days: Date range for each date-filtered feed. Callers may filter their input rows to
            this range in advance.
    """

    name: str
    key: Sequence[str]
    measures: Sequence[str]
    contributions: Mapping[Feed, Callable[[DataFrame], DataFrame]]
    finish: Callable[[DataFrame], DataFrame]
    days: Mapping[Feed, DateSpan] = field(default_factory=dict)

    @property
    def feeds(self) -> list[Feed]:
        """The feeds that the mart reads."""
        return list(self.contributions)

    def build(self, rows_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
        """Build the mart from the given silver rows, including the internal row count column.

        Each feed is aggregated separately, then the results are unioned and re-aggregated. This is
        equivalent to a null-safe full outer join across any number of inputs.
        """
        return self._add_up(
            [self._sums_of(feed, rows_by_feed[feed], 1) for feed in self.feeds]
        )

    def table(self, lake: Lake) -> Table:
        """Return the mart's gold table."""
        return lake.table("gold", self.name)

    def read(self, lake: Lake, version: int | None = None) -> DataFrame:
        """Read the stored mart without its internal columns."""
        return drop_internal_columns(self.table(lake).read(version))

    def inputs_for(self, upstream: Mapping[Feed, Inputs]) -> Inputs:
        """Return the mart's lineage: its date ranges plus the lineage of its upstream silver tables."""
        date_ranges = ", ".join(
            f"{feed.name} {span.start} to {span.end}"
            for feed, span in self.days.items()
        )
        inherited = {
            f"{feed.name} {name}": value
            for feed in self.feeds
            for name, value in upstream[feed].items()
        }
        return {"days": date_ranges or "all", **inherited}

    def store(
        self,
        lake: Lake,
        rows_by_feed: Mapping[Feed, DataFrame],
        inputs: Inputs | None = None,
    ) -> DataFrame:
        """Build the mart from the given silver rows, overwrite its table, and read it back.

        If the ``inputs`` lineage is omitted, later jobs treat the mart as stale.
        """
        self.table(lake).replace(
            silver.add_build_timestamp(self.build(rows_by_feed)), inputs=inputs
        )
        return self.read(lake)

    def rebuild(self, lake: Lake, token: str | None = None) -> None:
        """Fully rebuild the mart from the stored silver tables."""
        inputs = self._inputs_from_silver(lake)
        rows_by_feed = {
            feed: silver.table(lake, feed).read(inputs[feed.name])
            for feed in self.feeds
        }
        self.table(lake).replace(
            silver.add_build_timestamp(self.build(rows_by_feed)), token, inputs
        )

    def refresh(self, lake: Lake) -> None:
        """Incrementally apply new silver merges to the mart, reading only the changed partitions.

        Rows unchanged by a merge would cancel out, so they are skipped unless their partition was merged again.

        Each mart version records the silver versions it reflects, so the refresh is idempotent and
        safe to retry. Falls back to a full rebuild if silver was rebuilt or the mart's date ranges
        have changed.
        """
        target = self.table(lake)
        inputs = self._inputs_from_silver(lake)
        applied = target.inputs()
        sources = {feed: silver.table(lake, feed) for feed in self.feeds}
        if applied == inputs:
            return
        rebuilt = any(
            applied.get(feed.name, -1) < source.live_commits()[0].version
            for feed, source in sources.items()
        )
        if rebuilt or applied.get("days") != inputs["days"]:
            self.rebuild(lake)
            return
        partial_sums = [target.read().select(*self.key, *self.measures, _N_ROWS)]
        for feed, source in sources.items():
            old, new = applied[feed.name], inputs[feed.name]
            if changed := source.changed_parts(old, new):
                removed = source.read(old, changed, apart_from=new)
                added = source.read(new, changed, apart_from=old)
                partial_sums += [
                    self._sums_of(feed, removed, -1),
                    self._sums_of(feed, added, 1),
                ]
        target.replace(
            silver.add_build_timestamp(self._add_up(partial_sums)), inputs=inputs
        )

    def _inputs_from_silver(self, lake: Lake) -> Inputs:
        latest_commits = {
            feed: silver.table(lake, feed).live_commits()[-1] for feed in self.feeds
        }
        versions = {
            feed.name: commit.version for feed, commit in latest_commits.items()
        }
        return {
            **versions,
            **self.inputs_for(
                {feed: commit.inputs for feed, commit in latest_commits.items()}
            ),
        }

    def _sums_of(self, feed: Feed, rows: DataFrame, sign: int) -> DataFrame:
        facts = self.contributions[feed](rows)
        sums = [
            expr(f"sum({name} * {sign}) AS {name}")
            for name in silver.existing_columns(facts, self.measures)
        ]
        return facts.groupBy(*self.key).agg(*sums, expr(f"sum({sign}) AS {_N_ROWS}"))

    def _add_up(self, partial_sums: Sequence[DataFrame]) -> DataFrame:
        aggregated = (
            union_by_name(partial_sums)
            .groupBy(*self.key)
            .agg(*totals(*self.measures, _N_ROWS))
        )
        return self.finish(aggregated.filter(f"{_N_ROWS} > 0"))


class Marts(NamedTuple):
    """The two marts that every run builds."""

    weekly: Mart
    corroboration: Mart


def drop_internal_columns(mart: DataFrame) -> DataFrame:
    """Drop the internal row count and build timestamp columns from a mart."""
    return mart.drop(_N_ROWS, "_built_at")


def weekly_mart() -> Mart:
    """Define the mart of event counts and fatalities per region and ISO week, across all dates.

    Events with a null date, region name or region code are excluded.
    """

    def prepare_events(events: DataFrame) -> DataFrame:
        derived_columns = {
            "week_start": dates.week_start("event_date"),
            "n_events": expr(_EVENTS_PER_ROW),
        }
        return events.withColumns(derived_columns).dropna(subset=list(WEEKLY_KEY))

    def add_iso_week(aggregated: DataFrame) -> DataFrame:
        iso_columns = dates.iso_year("week_start").alias("iso_year"), dates.iso_week(
            "week_start"
        ).alias("iso_week")
        return aggregated.select(
            *silver.REGION, *iso_columns, "week_start", *WEEKLY_MEASURES, _N_ROWS
        )

    return Mart(
        "weekly", WEEKLY_KEY, WEEKLY_MEASURES, {EVENTS: prepare_events}, add_iso_week
    )


def corroboration_mart(
    window: DateSpan,
    name: str = "corroboration",
    place: Sequence[str] = ("region_name",),
    clip_detections: bool = False,
) -> Mart:
    """Define the mart comparing events and detections for each location and day present in either feed.

    Args:
        window: Date range to filter events to, since only these dates were fetched from the fire archive.
        name: Table name in the gold layer.
        place: Location columns to group by. Rows where the first column is null are excluded.
        clip_detections: Whether to also filter detections to the window. By default, earlier
            backfills remain visible as detection-only days.
    """
    date_ranges = (
        {EVENTS: window, DETECTIONS: window} if clip_detections else {EVENTS: window}
    )

    def filter_rows(feed: Feed, rows: DataFrame) -> DataFrame:
        valid_rows = rows.dropna(subset=[place[0], "day"])
        return (
            valid_rows.filter(window.contains("day"))
            if feed in date_ranges
            else valid_rows
        )

    def prepare_events(events: DataFrame) -> DataFrame:
        return filter_rows(
            EVENTS,
            events.withColumns(
                {"day": col("event_date"), "n_events": expr(_EVENTS_PER_ROW)}
            ),
        )

    def prepare_detections(detections: DataFrame) -> DataFrame:
        derived_columns = {
            "day": dates.utc_date("acq_datetime"),
            "n_detections": lit(1),
            "total_frp": col("frp"),
        }
        return filter_rows(DETECTIONS, detections.withColumns(derived_columns))

    contributions = {EVENTS: prepare_events, DETECTIONS: prepare_detections}
    return Mart(
        name, (*place, "day"), DAILY_MEASURES, contributions, with_flags, date_ranges
    )


def with_flags(counts: DataFrame) -> DataFrame:
    """Add ``has_events``, ``has_detections`` and ``corroborated`` flags based on the event and detection counts."""
    return counts.selectExpr(
        "*",
        "n_events > 0 AS has_events",
        "n_detections > 0 AS has_detections",
        "n_events > 0 AND n_detections > 0 AS corroborated",
    )


def corroboration_aggregates() -> list[Column]:
    """Return aggregate expressions for the corroboration rate: the fraction of event days with a fire detection."""
    event_days = count_if("has_events")
    corroborated_days = count_if("corroborated")
    return [
        event_days.alias("event_days"),
        corroborated_days.alias("corroborated_days"),
        try_divide(corroborated_days, event_days).alias("corroboration_rate"),
    ]
