"""Command-line interface to run the pipeline, a single job or a stream, and to query stored tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from pathlib import Path

from pyspark.sql import DataFrame

from emberlake.catalog import STREAMS, all_jobs
from emberlake.layers import bronze
from emberlake.plans.builds import refresh_lake
from emberlake.plans.exports import export_folder, export_marts
from emberlake.plans.lookups import run_sql
from emberlake.plans.run import STEPS, PipelineRun
from emberlake.runtime import build_session
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.lake import Lake
from emberlake.sources.schemas import FEEDS
from emberlake.streaming.core import MAX_BYTES_PER_BATCH, StreamConfig
from emberlake.workspace import Workspace

Command = Callable[[argparse.Namespace, Settings], None]

_FEEDS = {feed.name: feed for feed in FEEDS}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    settings = (
        Settings.from_toml(args.settings.read_text(encoding="utf-8"))
        if args.settings
        else DEFAULTS
    )
    settings = replace(settings, lake_root=args.lake or settings.lake_root)
    if args.needs_lake and not settings.lake_root:
        parser.error("this command needs --lake, or lake_root in the settings file")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("emberlake").setLevel(logging.INFO)
    args.command(args, settings)


def _jobs(args: argparse.Namespace, settings: Settings) -> None:
    """List all jobs."""
    for name, job in all_jobs().items():
        print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")


def _job(args: argparse.Namespace, settings: Settings) -> None:
    """Run one job."""
    _write_or_show(all_jobs()[args.name](build_session(), args.data, settings), args)


def _run(args: argparse.Namespace, settings: Settings) -> None:
    """Ingest both feeds, then rebuild or refresh silver and gold."""
    run = PipelineRun(
        Workspace(build_session(), args.data, settings), args.run_id, args.incremental
    )
    print(
        json.dumps({"run_id": run.run_id, **run.execute(args.steps or STEPS)}, indent=2)
    )


def _land(args: argparse.Namespace, settings: Settings) -> None:
    """Append saved responses, one per file, to bronze."""
    workspace = Workspace(build_session(), args.data, settings)
    feed = _FEEDS[args.feed]
    workspace.land(
        feed,
        bronze.FORMATS[feed].read_files(workspace.spark, args.folder),
        args.load_id,
    )


def _follow(args: argparse.Namespace, settings: Settings) -> None:
    """Stream files from an inbox directory into a stored table."""
    stream_config = StreamConfig(
        args.inbox,
        args.progress,
        args.interval,
        args.max_files_per_batch,
        args.max_bytes_per_batch,
    )
    STREAMS[args.table](
        Workspace(build_session(), args.data, settings), stream_config
    ).awaitTermination()


def _refresh(args: argparse.Namespace, settings: Settings) -> None:
    """Refresh silver and gold tables made stale by new loads or changes to the boundaries or date window."""
    print(
        json.dumps(
            {"refreshed": refresh_lake(Workspace(build_session(), args.data, settings))}
        )
    )


def _export(args: argparse.Namespace, settings: Settings) -> None:
    """Overwrite the CSV exports of both stored marts, and print their paths."""
    workspace = Workspace(build_session(), args.data or settings.lake_root, settings)
    if not all(map(workspace.is_current, workspace.marts)):
        raise SystemExit(
            "the stored marts are missing or stale; run 'emberlake refresh' first"
        )
    for row in sorted(export_marts(workspace).collect()):
        print(f"{export_folder(workspace)}/{row.file_name}")


def _locate(args: argparse.Namespace, settings: Settings) -> None:
    """Add a region to every row of a Parquet table of points."""
    workspace = Workspace(build_session(), args.data, settings)
    _write_or_show(
        workspace.assign_regions(
            workspace.spark.read.parquet(args.points),
            args.longitude,
            args.latitude,
            args.layer,
        ),
        args,
    )


def _sql(args: argparse.Namespace, settings: Settings) -> None:
    """Run Spark SQL on a stored table, aliased as t."""
    lake = Lake(build_session(), settings.lake_root)
    _write_or_show(
        run_sql(lake, args.layer, args.table, args.statement, args.version), args
    )


def _history(args: argparse.Namespace, settings: Settings) -> None:
    """List the commits of a stored table as JSON Lines."""
    for commit in (
        Lake(build_session(), settings.lake_root)
        .table(args.layer, args.table)
        .history()
    ):
        print(json.dumps(asdict(commit)))


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    common_args, input_args, output_args, table_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    common_args.add_argument("--settings", type=Path, help="TOML file with settings")
    common_args.add_argument("--lake", help="root folder of the stored tables")
    input_args.add_argument("--data", required=True, help="folder of the input tables")
    output_args.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    output_args.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="N",
        help="rows to print if there is no --output",
    )
    table_args.add_argument("layer")
    table_args.add_argument("table")

    parser = argparse.ArgumentParser(prog="emberlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common_args, *parents],
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(
            command=command, needs_lake=command not in (_jobs, _job, _locate)
        )
        return subparser

    add_command("jobs", _jobs)
    add_command("job", _job, input_args, output_args).add_argument(
        "name", choices=all_jobs(), metavar="NAME"
    )

    run_parser = add_command("run", _run, input_args)
    run_parser.add_argument(
        "steps", nargs="*", choices=STEPS, help="by default all four, in this order"
    )
    run_parser.add_argument(
        "--incremental",
        action="store_true",
        help="apply only the new loads instead of rebuilding",
    )
    run_parser.add_argument(
        "--run-id", help="give the id of a stopped run to resume it"
    )

    land_parser = add_command("land", _land, input_args)
    land_parser.add_argument("feed", choices=_FEEDS)
    land_parser.add_argument("folder")
    land_parser.add_argument(
        "--load-id",
        help="a load with this id lands only once, however often it is offered",
    )

    follow_parser = add_command("follow", _follow, input_args)
    follow_parser.add_argument("table", choices=STREAMS)
    follow_parser.add_argument(
        "--inbox", required=True, help="folder with one subfolder per input table"
    )
    follow_parser.add_argument(
        "--progress", required=True, help="the stream's own checkpoint folder"
    )
    follow_parser.add_argument(
        "--interval", help='such as "1 minute"; without it, take what is there and stop'
    )
    follow_parser.add_argument("--max-files-per-batch", type=int)
    follow_parser.add_argument(
        "--max-bytes-per-batch", type=int, default=MAX_BYTES_PER_BATCH
    )

    add_command("refresh", _refresh, input_args)
    add_command("export", _export).add_argument(
        "--data", help="folder of the input tables, to notice an edited map"
    )

    locate_parser = add_command("locate", _locate, input_args, output_args)
    locate_parser.add_argument("points")
    locate_parser.add_argument("--longitude", default="longitude", metavar="COLUMN")
    locate_parser.add_argument("--latitude", default="latitude", metavar="COLUMN")
    locate_parser.add_argument("--layer", help="by default the region layer")

    sql_parser = add_command("sql", _sql, table_args, output_args)
    sql_parser.add_argument(
        "statement", nargs="?", help="by default the rows are counted"
    )
    sql_parser.add_argument(
        "--version", type=int, help="an earlier version of the table"
    )

    add_command("history", _history, table_args)
    return parser
