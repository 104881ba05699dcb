"""Run the full analysis of both marts as a single job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when

from emberlake.analysis import association, profiles, summaries
from emberlake.layers import silver
from emberlake.operators.joins import union_by_name
from emberlake.plans.builds import gold_summary
from emberlake.runtime import run_concurrently
from emberlake.settings import DEFAULTS, Settings
from emberlake.workspace import Workspace

FINDINGS = (
    "mart_rows",
    "weekly_rows",
    "n_days",
    "total_events",
    "total_detections",
    "corroboration_rate",
    "pearson_r",
    "spearman_rho",
    "peak_lag",
    "top_confound_region",
)


def write_report(workspace: Workspace) -> DataFrame:
    """Write each section to ``report/<section>`` and return the key findings as one row.

    Mart versions are pinned up front and recorded with each section, so a concurrent gold build
    cannot make the report inconsistent.
    """
    versions = {m.name: m.table(workspace.lake).version() for m in workspace.marts}
    weekly, mart = (m.read(workspace.lake, versions[m.name]) for m in workspace.marts)
    section_builders = {
        "mart_describe": partial(profiles.describe_marts, mart, weekly),
        "mart_quality_checks": partial(profiles.check_marts, mart, weekly),
        "mart_histograms": partial(profiles.bin_measures, mart),
        "mart_skewness": partial(profiles.measure_skewness, mart),
        "event_detection_correlation": partial(association.correlate_counts, mart),
        "bootstrap_spearman_ci": partial(association.count_interval, mart),
        "spearman_matrix": partial(association.correlate_measures, mart),
        "lagged_spearman": partial(association.correlate_national_lags, mart),
        "state_composition": partial(summaries.count_states, mart),
        "region_summary": partial(summaries.summarize_regions, mart),
        "rate_by_volume": partial(
            summaries.rates_against_volume, mart, workspace.settings.region_suffix
        ),
        "daily_totals": partial(summaries.days_with_grand_total, mart),
        "confound_ranking": partial(summaries.rank_confounded, mart),
    }

    def write_section(name: str) -> DataFrame:
        table = workspace.lake.table("report", name)
        table.replace(
            silver.add_build_timestamp(section_builders[name]()), inputs=versions
        )
        return table.read()

    sections = dict(
        zip(
            section_builders,
            run_concurrently(
                workspace.spark,
                [partial(write_section, name) for name in section_builders],
            ),
        )
    )
    return _key_findings(gold_summary(weekly, mart), sections)


def analysis_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the full analysis on the stored marts, write the report sections and return the key findings.

    Missing or stale marts are materialized first.
    """
    workspace = Workspace(spark, data_dir, settings)
    run_concurrently(
        spark,
        [
            partial(workspace.store, mart)
            for mart in workspace.marts
            if not workspace.is_current(mart)
        ],
    )
    return write_report(workspace)


def _key_findings(summary: DataFrame, sections: dict[str, DataFrame]) -> DataFrame:
    """Collapse the findings into one row using ``max``, since each has at most one non-null value."""
    method = col("method")
    coefficient = col("coefficient")
    section_findings = [
        summary,
        sections["daily_totals"]
        .filter("day IS NULL")
        .selectExpr(
            "n_days", "events AS total_events", "detections AS total_detections"
        ),
        sections["event_detection_correlation"].select(
            when(method == "pearson", coefficient).alias("pearson_r"),
            when(method == "spearman", coefficient).alias("spearman_rho"),
        ),
        sections["lagged_spearman"]
        .filter("rho IS NOT NULL")
        .agg(min_by("lag_rows", struct(-col("rho"), "lag_rows")).alias("peak_lag")),
        sections["confound_ranking"]
        .filter("sort_position = 1")
        .selectExpr("region_name AS top_confound_region"),
    ]
    return union_by_name(section_findings).agg(
        *[F.max(name).alias(name) for name in FINDINGS]
    )
