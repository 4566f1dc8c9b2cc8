"""Command-line interface for running jobs against input tables and a persistent workspace."""

import argparse
import dataclasses
import json
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from moorline import queries
from moorline.operators.attributes import stored_attributes
from moorline.operators.objects import LIVE_BUCKET
from moorline.operators.spectra import standard_tests
from moorline.plans import (
    describe,
    flags,
    intake,
    maintenance,
    metadata,
    publish,
    requests,
)
from moorline.plans.audit import audit_workspace
from moorline.plans.harvest import Harvest
from moorline.plans.ingest import ingest_files
from moorline.plans.upkeep import keep_up_stores
from moorline.session import build_session, union_all
from moorline.settings import Settings
from moorline.sinks.series_store import SeriesStore
from moorline.sinks.workspace import Workspace
from moorline.sources.sheets import get_calculation_limits
from moorline.sources.tables import FleetTables
from moorline.streaming import progress, readings
from moorline.streaming.runner import read_landing_stream

CONTINUOUS_JOBS = ("append", "flags", "availability", "duplicates", "statuses", "ready")


@dataclasses.dataclass(frozen=True)
class Commands:
    """Subcommand handlers. Each method's docstring is used as its command's help text."""

    tables: FleetTables
    workspace: Workspace
    settings: Settings
    options: argparse.Namespace

    def import_tables(self) -> DataFrame:
        """Build the input tables from fetched documents, array files and bucket listings."""
        sources = self.options.exports, dict(self.options.buckets)
        return intake.import_tables(
            self.workspace, self.tables, self.settings, *sources
        )

    def init(self) -> None:
        """Load the existing stores, statuses, requests and attributes into a new workspace."""
        tables, workspace = self.tables, self.workspace
        if not (
            workspace.stores.contents().isEmpty()
            and workspace.requests.read().isEmpty()
        ):
            raise SystemExit(f"{workspace.root} is already in use")
        maintenance.keep_budget(
            workspace.stores, tables.stores, self.options.budget_bytes
        )
        workspace.load(
            stored_rows=tables.stored_rows,
            status_log=tables.status_log,
            request_log=tables.request_log,
            attributes=stored_attributes(tables.stores),
        )
        workspace.statuses.compact()

    def plan(self) -> DataFrame:
        """Publish the URLs that a fetcher must call before the next harvest."""
        return self.workspace.published.save_table(
            "due_requests", self._run().due_requests()
        )

    def harvest(self) -> DataFrame:
        """Run the nightly harvest, and refresh the streams that are set to be refreshed."""
        run = self._run()
        maintenance.keep_budget(
            run.workspace.stores, run.tables.stores, self.options.budget_bytes
        )
        steps = [run.run_refresh] if run.refresh else [run.run_daily, run.run_refresh]
        outcomes_df = union_all([step() for step in steps])
        describe.describe_stores(self.workspace, self.tables, self.settings)
        return outcomes_df.groupBy("outcome").count().orderBy("outcome")

    def _run(self) -> Harvest:
        """Build a ``Harvest`` from the CLI options that match its field names."""
        fields = {field.name for field in dataclasses.fields(Harvest)}
        kwargs = {
            name: value for name, value in vars(self.options).items() if name in fields
        }
        return Harvest(self.workspace, self.tables, self.settings, **kwargs)

    def ingest(self) -> DataFrame:
        """Rebuild streams from their array files, each with its own variables and axes."""
        args = self.options.budget_bytes, self.options.streams
        results_df = ingest_files(
            self.workspace, self.tables.array_files, self.settings, *args
        )
        return (
            results_df.groupBy("verdict", "reason").count().orderBy("verdict", "reason")
        )

    def upkeep(self) -> DataFrame:
        """Ingest all landed deliveries regardless of status, and compact the stores."""
        args = self.options.budget_bytes, self.options.streams
        stores_df = keep_up_stores(self.workspace, self.tables, self.settings, *args)
        return self.workspace.reports.save_table("store_files", stores_df)

    def request_refresh(self) -> DataFrame:
        """Force a full-refresh request for some or all configured streams."""
        streams = self.options.streams
        outcomes_df = requests.request_refresh(
            self.workspace, self.tables, self.settings, streams
        )
        return outcomes_df.select("table_name", "outcome")

    def request(self) -> DataFrame:
        """Request every stream of some or all instruments, whether configured or not."""
        options = self.options
        requests_df = requests.produce_requests(
            self.workspace,
            self.tables,
            self.settings,
            options.instruments,
            options.refresh,
        )
        return requests_df.select("table_name", "reused", "result.status_url")

    def manifest(self) -> DataFrame:
        """Publish the download manifest for the open requests."""
        workspace = self.workspace
        logs = workspace.statuses.current(), workspace.requests.read()
        files = requests.plan_downloads(
            workspace, *logs, self.tables.listed_files, self.settings
        )
        return workspace.published.save_table("download_manifest", files)

    def repair_statuses(self) -> DataFrame:
        """Repair statuses whose request is missing, and update the status table."""
        repaired_df = requests.recover_missing_responses(self.workspace, self.settings)
        maintenance.publish_statuses(self.workspace)
        return repaired_df.select("table_name", "outcome")

    def flag(self) -> DataFrame:
        """Compute quality flags incrementally, or recompute them for entire series."""
        workspace = self.workspace
        limits = get_calculation_limits(self.tables.sheet_rows)
        tests = standard_tests(self.tables.calibrations)
        if self.options.refresh:
            flags.refresh_flags(
                workspace, workspace.stores, limits, self.settings, tests
            )
            return flags.summarize_flags(workspace.flags.read())
        watermarks = flags.append_flags(
            workspace, workspace.stores, limits, self.settings, tests
        )
        return flags.summarize_flags(workspace.flags.read_after(watermarks))

    def availability(self) -> None:
        """Update the hourly, daily and monthly availability documents."""
        workspace = self.workspace
        publish.update_availability(workspace)
        if self.options.folders:
            documents = workspace.availability.read()
            workspace.published.save_document_folders(
                "availability", documents, "resolution", "inst_rd"
            )

    def metadata(self) -> DataFrame:
        """Rebuild the selected metadata tables and catalogs (all by default)."""
        outputs = self.options.outputs or metadata.OUTPUTS
        return metadata.MetadataHarvest(self.workspace, self.tables).run(outputs)

    def annotations(self) -> None:
        """Save the annotations of every instrument in the site dictionary."""
        documents = publish.harvest_annotations(self.workspace, self.tables)
        if self.options.folders:
            published = self.workspace.published
            published.save_document_folders(
                "annotations", documents, "reference_designator"
            )

    def catalog(self) -> None:
        """Publish the catalog of a bucket's stores."""
        bucket = self.options.bucket
        publish.publish_data_catalog(self.workspace, self.tables, self.settings, bucket)

    def stats(self) -> None:
        """Publish the size index and the fleet totals of a bucket."""
        coverage = self.workspace.stores.coverage()
        bucket = self.options.bucket
        publish.publish_stats(
            self.workspace, self.tables, coverage, self.settings, bucket
        )

    def coverage(self) -> DataFrame:
        """Record each store's first and last timestamp in its attributes."""
        coverage = self.workspace.stores.coverage()
        return maintenance.record_time_coverage(
            self.workspace, coverage, self.tables.stores
        )

    def audit(self) -> DataFrame:
        """Scan all stored rows for duplicated series, outages and implausible values."""
        return audit_workspace(self.workspace, self.tables)

    def compact(self) -> None:
        """Compact the small files created by repeated appends to the workspace."""
        self.workspace.compact()

    def resize(self) -> DataFrame:
        """Rewrite the described stores to a new location with a target file size."""
        target = SeriesStore(self.workspace.spark, self.options.target)
        df = self.workspace.stores.read()
        budget_bytes = self.options.budget_bytes
        return maintenance.resize_files(df, self.tables.stores, target, budget_bytes)

    def purge_report(self) -> DataFrame:
        """Report the keys that a purge would delete. Nothing is deleted."""
        options = self.options
        objects = self.tables.bucket_objects
        return maintenance.report_purge(
            self.workspace,
            objects,
            options.bucket,
            options.prefixes,
            options.substrings,
        )

    def follow(self) -> None:
        """Run a streaming job over the files that land in LANDING/<table>."""
        workspace = self.workspace
        tables = self.tables
        interval = self.options.interval

        def read_stream(table: str = "observations") -> DataFrame:
            landing_dir = f"{self.options.landing}/{table}"
            return read_landing_stream(
                workspace.spark, landing_dir, tables.schema(table)
            )

        match self.options.job:
            case "append":
                deliveries = (
                    tables.listed_files,
                    workspace.requests.read(),
                    tables.stores,
                )
                query = readings.start_appending(
                    workspace, read_stream(), *deliveries, interval
                )
            case "flags":
                lookups = (
                    get_calculation_limits(tables.sheet_rows),
                    workspace.statuses.current(),
                )
                tests = standard_tests(tables.calibrations).without_neighbours()
                query = readings.start_flagging(
                    workspace, read_stream(), *lookups, tests, interval
                )
            case "availability":
                query = readings.start_counting(workspace, read_stream(), interval)
            case "duplicates":
                query = readings.start_duplicate_alerts(
                    workspace, read_stream(), interval
                )
            case "statuses":
                query = progress.start_status_updates(
                    workspace, read_stream("status_log"), interval
                )
            case _:
                events = read_stream("request_log"), read_stream("listed_files")
                query = progress.start_ready_notifications(workspace, *events, interval)
        query.awaitTermination()

    def query(self) -> DataFrame:
        """Run one of moorline.queries over the tables, and save its result as a report."""
        result = queries.catalog()[self.options.name](
            self.tables.spark, self.tables.folder
        )
        return self.workspace.reports.save_table(f"queries/{self.options.name}", result)


def _utc(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def _assignment(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _boolean_flag(help_text: str) -> dict[str, Any]:
    return {"action": "store_true", "help": help_text}


_OUTPUT_FLAGS = {
    f"--{output.replace('_', '-')}": {
        "dest": "outputs",
        "action": "append_const",
        "const": output,
    }
    for output in metadata.OUTPUTS
}
_ARGUMENTS = {
    "--exports": {"help": "folder of fetched files; see moorline.plans.intake"},
    "--buckets": {
        "nargs": "+",
        "type": _assignment,
        "default": (),
        "metavar": "NAME=ROOT",
    },
    "--streams": {"nargs": "+", "metavar": "TABLE_NAME"},
    "--instruments": {"help": "comma-separated designators"},
    "--refresh": _boolean_flag("take whole series instead of what is new"),
    "--force-harvest": _boolean_flag(
        "in a refresh, drop the open request and ask anew"
    ),
    "--start": {
        "type": _utc,
        "help": "ISO time from which a whole series is requested",
    },
    "--end": {"type": _utc, "help": "ISO time up to which a whole series is requested"},
    "--wait-for-files": _boolean_flag(
        "leave a delivery open until all its files have landed"
    ),
    "--pad-axes": _boolean_flag(
        "widen short axes to the size of their instrument family"
    ),
    "--keep-empty-flags": {
        "dest": "drop_empty_flags",
        "action": "store_false",
        "help": "in a refresh, keep points whose quality record is empty",
    },
    "--overwrite-attributes": _boolean_flag(
        "take over the attributes of the newest stored file"
    ),
    "--folders": _boolean_flag("also publish each document in a folder of its own"),
    "--bucket": {"default": LIVE_BUCKET},
    "--target": {"required": True, "help": "folder of the new store"},
    "--budget-bytes": {"type": int, "default": maintenance.BLOCK_BUDGET_BYTES},
    "--prefixes": {"nargs": "+", "default": ()},
    "--substrings": {"nargs": "+", "default": ()},
    "--landing": {"required": True},
    "--interval": {"help": "such as '1 minute'; without it, stop when caught up"},
    "job": {"choices": CONTINUOUS_JOBS},
    "name": {"choices": sorted(queries.catalog()), "metavar": "NAME"},
    **_OUTPUT_FLAGS,
}
_RUN_OPTIONS = ["--streams", "--refresh", "--force-harvest", "--start", "--end"]
_COMMANDS = {
    Commands.import_tables: ["--exports", "--buckets"],
    Commands.init: ["--budget-bytes"],
    Commands.plan: _RUN_OPTIONS,
    Commands.harvest: [
        *_RUN_OPTIONS,
        "--wait-for-files",
        "--pad-axes",
        "--keep-empty-flags",
        "--overwrite-attributes",
        "--budget-bytes",
    ],
    Commands.ingest: ["--streams", "--budget-bytes"],
    Commands.upkeep: ["--streams", "--budget-bytes"],
    Commands.request_refresh: ["--streams"],
    Commands.request: ["--instruments", "--refresh"],
    Commands.manifest: [],
    Commands.repair_statuses: [],
    Commands.flag: ["--refresh"],
    Commands.availability: ["--folders"],
    Commands.metadata: list(_OUTPUT_FLAGS),
    Commands.annotations: ["--folders"],
    Commands.catalog: ["--bucket"],
    Commands.stats: ["--bucket"],
    Commands.coverage: [],
    Commands.audit: [],
    Commands.compact: [],
    Commands.resize: ["--target", "--budget-bytes"],
    Commands.purge_report: ["--bucket", "--prefixes", "--substrings"],
    Commands.follow: ["job", "--landing", "--interval"],
    Commands.query: ["name"],
}
# Source table of each command that stores readings. It must be loaded with all of its variables.
_STORED_TABLES = {
    Commands.init: "stored_rows",
    Commands.harvest: "observations",
    Commands.upkeep: "observations",
    Commands.follow: "observations",
}


def _format_query_list() -> str:
    return "\n".join(
        f"{name}: {query.__doc__}" for name, query in queries.catalog().items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("moorline", description=__doc__)
    parser.add_argument(
        "--tables", dest="tables_folder", required=True, help="the input tables"
    )
    parser.add_argument(
        "--workspace", dest="workspace_folder", required=True, help="for writing"
    )
    parser.add_argument(
        "--settings", dest="settings_file", type=Path, help="Settings as JSON"
    )
    parser.add_argument(
        "--now", type=_utc, help="ISO time to run at, instead of the clock's"
    )
    parser.add_argument(
        "--conf", type=_assignment, action="append", default=[], help="for Spark"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_format_query_list() if handler is Commands.query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result, if any."""
    options = _build_parser().parse_args(argv)
    overrides = (
        json.loads(options.settings_file.read_bytes()) if options.settings_file else {}
    )
    if options.now:
        overrides["now"] = options.now
    spark = build_session(options=dict(options.conf))
    workspace = Workspace(spark, options.workspace_folder)
    tables = FleetTables(spark, options.tables_folder)
    if options.run is not Commands.import_tables:
        tables = describe.current_tables(workspace, tables)
    if options.run in _STORED_TABLES:
        tables = tables.with_all_variables(_STORED_TABLES[options.run])
    result = options.run(Commands(tables, workspace, Settings(**overrides), options))
    if result is not None:
        result.show(truncate=80)
