"""Export the marts as sorted CSV for a dashboard whose map merges the capital into its surrounding region."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from emberlake.functions.numbers import total
from emberlake.layers import gold
from emberlake.operators.joins import union_by_name, union_with_label
from emberlake.runtime import checkpoint, run_concurrently
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.csv_export import with_row_number, read_csv, write_csv
from emberlake.sources.files import Folder
from emberlake.workspace import Workspace

WEEKLY_FILE = "events_by_region_week.csv"
CORROBORATION_FILE = "corroboration_mart.csv"


def remap_region_names(df: DataFrame, region_mapping: Mapping[str, str]) -> DataFrame:
    """Apply ``region_mapping`` to ``region_name``, keeping the previous value in ``original_name``."""
    return df.withColumn("original_name", col("region_name")).replace(
        dict(region_mapping), subset=["region_name"]
    )


def roll_up_weekly(
    weekly_df: DataFrame, region_mapping: Mapping[str, str]
) -> DataFrame:
    """Aggregate the weekly mart by remapped region. Each row takes the code of the original name that sorts first."""
    return (
        remap_region_names(weekly_df, region_mapping)
        .groupBy("region_name", "iso_year", "iso_week", "week_start")
        .agg(
            F.min(struct("original_name", "region_code"))["region_code"].alias(
                "region_code"
            ),
            *[F.sum(name).alias(name) for name in gold.WEEKLY_MEASURES],
        )
    )


def roll_up_corroboration(
    corroboration_df: DataFrame, region_mapping: Mapping[str, str]
) -> DataFrame:
    """Aggregate the corroboration mart by remapped region, then recompute the flags.

    Merging a city with only events into a region with only fires therefore produces a corroborated day.
    """
    sums = [F.sum(name).alias(name) for name in gold.DAILY_MEASURES]
    return gold.with_flags(
        remap_region_names(corroboration_df, region_mapping)
        .groupBy("region_name", "day")
        .agg(*sums)
    )


def export_folder(work: Workspace) -> str:
    """Return the URI of the configured export folder, defaulting to ``exports`` under the lake root."""
    return Folder(
        work.spark, work.settings.export_folder or f"{work.lake.root}/exports"
    ).uri


def export_weekly(work: Workspace) -> DataFrame:
    """Roll up the stored weekly mart, overwrite its CSV file and read it back."""
    rollup_df = roll_up_weekly(
        work.marts.weekly.read(work.lake), work.settings.region_folds
    )
    return write_csv(
        rollup_df.orderBy("region_name", "week_start"), export_folder(work), WEEKLY_FILE
    )


def export_corroboration(work: Workspace) -> DataFrame:
    """Roll up the stored corroboration mart, overwrite its CSV file and read it back."""
    rollup_df = roll_up_corroboration(
        work.marts.corroboration.read(work.lake), work.settings.region_folds
    )
    return write_csv(
        rollup_df.orderBy("region_name", "day"), export_folder(work), CORROBORATION_FILE
    )


def export_marts(work: Workspace) -> DataFrame:
    """Export both stored marts, then return the dimensions and totals of every CSV file under the export folder."""
    run_concurrently(
        work.spark,
        [partial(export, work) for export in (export_weekly, export_corroboration)],
    )
    folder, summaries = export_folder(work), []
    files = work.spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    for (path,) in files.select("path").collect():
        df = read_csv(work.spark, path)
        measures = {
            name: col(name) if name in df.columns else lit(0)
            for name in gold.WEEKLY_MEASURES
        }
        summaries.append(
            df.agg(
                lit(path.removeprefix(f"{folder}/")).alias("file_name"),
                lit(len(df.columns)).alias("n_columns"),
                count("*").alias("n_rows"),
                *[
                    total(value.try_cast("bigint")).alias(name)
                    for name, value in measures.items()
                ],
            )
        )
    # Materialize the summaries now, because the next export overwrites the files.
    return checkpoint(union_by_name(summaries))


def export_weekly_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the weekly mart, export it sorted by region and week, and read the CSV back in file order."""
    work = Workspace(spark, data_dir, settings)
    work.store(work.marts.weekly)
    return with_row_number(export_weekly(work), "sort_position")


def export_corroboration_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the corroboration mart, export it sorted by region and day, and read the CSV back in file order."""
    work = Workspace(spark, data_dir, settings)
    work.store(work.marts.corroboration)
    return with_row_number(export_corroboration(work), "sort_position")


def publish_dashboard_folder(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the marts as of ``settings.as_of``, then the current marts, and summarize the folder after each export.

    The second export fully overwrites the first. The snapshot marts are stored separately from the live ones.
    """
    work = Workspace(spark, data_dir, settings)
    snapshot = work.lasting(export_folder=export_folder(work))
    snapshot.marts = gold.Marts(
        *(replace(mart, name=f"{mart.name}_as_of") for mart in work.marts)
    )
    run_concurrently(
        spark,
        [
            partial(snapshot.store_as_of, mart, settings.as_of)
            for mart in snapshot.marts
        ],
    )
    snapshot_summary = export_marts(snapshot)
    run_concurrently(
        spark,
        [partial(work.store, mart) for mart in work.marts if not work.is_current(mart)],
    )
    return union_with_label("export_no", {1: snapshot_summary, 2: export_marts(work)})
