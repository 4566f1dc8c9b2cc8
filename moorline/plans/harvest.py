"""Nightly incremental harvest and full refresh, each covering the fleet in one Spark application.

A run never blocks on the source. It advances each stream as far as possible and saves the progress
in the stream's status, from which the next run resumes. Per-stream failures are reported as an
``outcome`` in the result instead of being raised, so they can't block other streams.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from moorline.functions.columns import case_when, null_to_zero
from moorline.operators import deliveries, planning, status, validation
from moorline.operators.alignment import family_axis_sizes, pad_axes
from moorline.operators.calculations import Calculations
from moorline.operators.coverage import time_span
from moorline.operators.file_checks import ACCEPTED
from moorline.operators.lookups import join_lookup
from moorline.operators.spectra import standard_tests
from moorline.operators.status import STATUS_COLUMNS, outcome_in
from moorline.plans import flags, maintenance
from moorline.plans.append import append_files, current_stores
from moorline.plans.refresh import rebuild_stores
from moorline.plans.requests import addresses_to_call, place_requests
from moorline.scratch import materialize
from moorline.session import run_concurrently, union_all
from moorline.settings import Settings
from moorline.sinks.workspace import Workspace
from moorline.sources import sheets
from moorline.sources.listings import data_files
from moorline.sources.tables import FleetTables


class _ProcessingResult(NamedTuple):
    """Per-file validation verdicts, and the ``result`` of each stream that had files to process."""

    verdicts: DataFrame
    results: DataFrame


def _was_delivery_checked() -> Column:
    """Return whether a stream reached the delivery readiness check."""
    return outcome_in(
        "PENDING", *deliveries.READY_OUTCOMES, *deliveries.FAILED_OUTCOMES
    )


@dataclass(frozen=True)
class Harvest:
    """A harvest run over the priority instruments, or over the named ``streams``.

    Attributes:
        refresh: Mark every selected stream for a full refresh.
        force_harvest: On refresh, discard the open request and submit a new one.
        start: Override for the start of the configs' custom ranges.
        end: Override for the end of the configs' custom ranges.
        wait_for_files: Process a ready delivery only once all its files have landed. By default,
            whatever has landed is processed.
        pad_axes: Pad short axes to their family's size before validation.
        overwrite_attributes: Overwrite attributes with those of the latest stored file.
        calculations: Calculations that produce the flags. Defaults to ``standard_tests``.
        optional_variables: Variables to fill when a file has no values for them. Defaults to all.
    """

    workspace: Workspace
    tables: FleetTables
    settings: Settings
    streams: Sequence[str] | None = None
    refresh: bool = False
    force_harvest: bool = False
    start: datetime | None = None
    end: datetime | None = None
    wait_for_files: bool = False
    pad_axes: bool = False
    drop_empty_flags: bool = True
    overwrite_attributes: bool = False
    calculations: Calculations | None = None
    optional_variables: Sequence[str] | None = None

    def due_requests(self) -> DataFrame:
        """Dry run: return the URLs a fetcher must call before the runs can read the responses."""
        workspace, tables = self.workspace, self.tables
        workspace.recover()

        def get_urls(refreshing: bool, caches: DataFrame | None) -> DataFrame:
            streams = materialize(self._triage(refreshing)).filter(
                outcome_in("REQUEST")
            )
            return addresses_to_call(workspace, tables, streams, self.settings, caches)

        return get_urls(False, None).union(
            get_urls(True, deliveries.get_latest_caches(tables.listed_files))
        )

    def run_daily(self) -> DataFrame:
        """Incrementally update every stream that isn't being refreshed.

        Returns each stream's ``outcome``, ``rows_appended`` and store ``end_time``.
        """
        workspace = self.workspace
        stores = self.tables.stores
        workspace.recover()
        existing_stores = current_stores(workspace.stores, stores).select(
            "table_name", lit(True).alias("has_store")
        )
        rejection_reason = case_when(
            # Appending a full refresh payload would duplicate the stored rows.
            (col("data_response").endswith("refresh"), "REFRESH_PAYLOAD"),
            (col("has_store").isNull(), "NEEDS_REFRESH"),
        )
        run = self._triage(refreshing=False).join(existing_stores, "table_name", "left")
        outcomes = self._advance(
            "daily_harvest", run.withColumn("refusal", rejection_reason), self._append
        )

        limits = self._limits(outcomes.filter(~outcome_in("INVALID")))
        flags.append_flags(
            workspace, workspace.stores, limits, self.settings, self._tests()
        )
        rows_appended = null_to_zero("rows_appended").alias("rows_appended")
        return outcomes.select(
            "table_name", "outcome", rows_appended, *time_span()
        ).drop("start_time")

    def run_refresh(self) -> DataFrame:
        """Request or rebuild the full series of every stream marked for refresh.

        Returns each stream's ``outcome``, and its store's ``row_count`` and time range.
        """
        workspace = self.workspace
        workspace.recover()
        run = self._triage(refreshing=True).withColumn(
            "refusal", lit(None).cast("string")
        )
        caches = deliveries.get_latest_caches(self.tables.listed_files)
        outcomes = self._advance("refresh_harvest", run, self._rebuild, caches)

        streams_to_flag = outcomes.filter(outcome_in("REFRESHED") & col("derive_flags"))
        limits = self._limits(streams_to_flag)
        flags.refresh_flags(
            workspace, workspace.stores, limits, self.settings, self._tests()
        )
        row_count = null_to_zero("row_count").alias("row_count")
        return outcomes.select("table_name", "outcome", row_count, *time_span())

    def _triage(self, refreshing: bool) -> DataFrame:
        """Return the run's streams with config, status and ``outcome`` before file processing."""
        tables, workspace = self.tables, self.workspace
        dispatched = planning.dispatch(
            planning.flatten_configs(tables.stream_configs),
            tables.sheet_rows,
            self.streams,
            self.refresh,
            self.force_harvest,
        )
        configs = planning.one_config_per_stream(
            dispatched.filter(col("refresh") == refreshing)
        )
        configs = planning.with_custom_range(configs, self.start, self.end)
        statuses = workspace.statuses.current()
        streams = status.with_status(configs, statuses)
        if refreshing:
            streams = status.reset_for_refresh(streams, self.force_harvest)

        rules = {**validation.config_rules(), **validation.status_rules()}
        outcome = case_when(
            (validation.violates_any_rule(rules), "INVALID"),
            (col("decision") != "PROCEED", col("decision")),
            otherwise=coalesce("readiness", lit("RESPONSE_MISSING")),
        )
        join_condition = (col("decision") == "PROCEED") & (
            col("data_response") == col("file_path")
        )
        return (
            planning.with_source_end(streams, tables.responses)
            .withColumn("decision", planning.harvest_decision())
            .join(self._readiness(statuses), join_condition, "left")
            .withColumn("outcome", outcome)
            .drop("file_path")
        )

    def _readiness(self, statuses: DataFrame) -> DataFrame:
        """Check readiness, pruning the request log to the start dates of unfinished harvests."""
        pending_paths = statuses.filter(planning.is_unfinished()).selectExpr(
            "data_response AS file_path"
        )
        request_log = self.workspace.requests.read(pending_paths)
        listed_files = self.tables.listed_files
        readiness = deliveries.check_request_readiness(
            request_log, listed_files, self.settings.now
        )
        if self.wait_for_files:
            readiness = deliveries.mark_pending_until_landed(readiness, listed_files)
        return readiness.selectExpr("file_path", "listing", "outcome AS readiness")

    def _advance(
        self,
        report_name: str,
        run: DataFrame,
        process_files: Callable[[DataFrame], _ProcessingResult],
        caches: DataFrame | None = None,
    ) -> DataFrame:
        """Submit due requests, process ready files, and record every stream's status.

        Ready deliveries with a non-null ``refusal`` are skipped. Returns ``run`` with final
        outcomes and store coverage, and saves it as ``report_name``. Listed files with no landed
        rows are saved as ``<report_name>_unlanded``.
        """
        workspace = self.workspace
        is_ready = col("is_ready")
        should_process = is_ready & col("refusal").isNull()
        run = materialize(
            status.update_where(
                run.withColumn("is_ready", outcome_in(*deliveries.READY_OUTCOMES)),
                (_was_delivery_checked(), deliveries.status_after_readiness()),
                # Close permanently failed deliveries so that the next run submits a new request.
                (
                    _was_delivery_checked(),
                    {"data_check": ~outcome_in(*deliveries.FAILED_OUTCOMES)},
                ),
                (should_process, {"process_status": "pending"}),
            )
        )
        listings = run.filter(should_process).select("table_name", "listing")
        listed_files = join_lookup(
            self.tables.listed_files, listings, listings.columns, "left_semi"
        )
        files = materialize(data_files(listed_files))
        processed, _ = run_concurrently(
            workspace.spark,
            lambda: process_files(files),
            lambda: self._request_and_record(run, caches),
        )
        if self.overwrite_attributes:
            self._take_over_attributes(processed.verdicts)

        final_outcome = coalesce("refusal", "result", lit("NO_FILES"))
        outcomes = workspace.reports.save_table(
            report_name,
            run.join(processed.results, "table_name", "left")
            .join(workspace.stores.coverage(), "table_name", "left")
            .withColumn(
                "outcome", when(is_ready, final_outcome).otherwise(col("outcome"))
            ),
        )
        # A refresh delivery rejected by the nightly run stays open for the refresh run.
        closed_statuses = status.close_harvests(
            outcomes.filter(is_ready & ~outcome_in("REFRESH_PAYLOAD")),
            self.settings,
            processed=outcome_in("APPENDED", "REFRESHED"),
            refreshed=col("refresh"),
        )
        unlanded_files = files.join(processed.verdicts, "file_id", "left_anti")
        run_concurrently(
            workspace.spark,
            lambda: workspace.reports.save_table(
                f"{report_name}_unlanded", unlanded_files
            ),
            lambda: workspace.statuses.record(closed_statuses, self.settings.now),
        )
        return outcomes

    def _request_and_record(self, run: DataFrame, caches: DataFrame | None) -> None:
        streams_to_request = run.filter(outcome_in("REQUEST"))
        is_reset_only = col("refresh") & outcome_in("ERROR_DISCONTINUED")
        update_dfs = [
            place_requests(
                self.workspace, self.tables, streams_to_request, self.settings, caches
            ),
            status.reset_missing_requests(run.filter(outcome_in("RESPONSE_MISSING"))),
            run.filter(_was_delivery_checked() | is_reset_only),
        ]
        status_updates = union_all(
            statuses.select(*STATUS_COLUMNS) for statuses in update_dfs
        )
        self.workspace.statuses.record(status_updates, self.settings.now)

    def _append(self, files: DataFrame) -> _ProcessingResult:
        observations = self._landed()
        stores = self.tables.stores
        optional_vars = self.optional_variables
        verdicts = append_files(
            self.workspace, observations, files, stores, optional=optional_vars
        )
        is_new = (col("verdict") == ACCEPTED) & ~col("was_stored")
        # A stream whose files haven't landed has no verdicts, and appends nothing.
        grouped_by_stream = union_all([files.select("table_name"), verdicts]).groupBy(
            "table_name"
        )
        results = grouped_by_stream.agg(
            coalesce(F.min("stream_error"), lit("APPENDED")).alias("result"),
            F.sum(when(is_new, col("row_count"))).alias("rows_appended"),
        )
        return _ProcessingResult(verdicts, results)

    def _rebuild(self, files: DataFrame) -> _ProcessingResult:
        verdicts = rebuild_stores(
            self.workspace,
            self._landed(),
            files,
            self.settings,
            drop_empty_flags=self.drop_empty_flags,
        )
        result = coalesce(F.min("stream_error"), lit("REFRESHED"))
        return _ProcessingResult(
            verdicts, verdicts.groupBy("table_name").agg(result.alias("result"))
        )

    def _landed(self) -> DataFrame:
        observations = self.tables.observations
        if not self.pad_axes:
            return observations
        axis_sizes = family_axis_sizes(
            observations, sheets.axis_maxima(self.tables.sheet_rows)
        )
        return pad_axes(observations, materialize(axis_sizes)).drop("padded")

    def _tests(self) -> Calculations:
        return self.calculations or standard_tests(self.tables.calibrations)

    def _limits(self, streams: DataFrame) -> DataFrame:
        limits = sheets.get_calculation_limits(self.tables.sheet_rows)
        return limits.join(streams, "table_name", "left_semi")

    def _take_over_attributes(self, verdicts: DataFrame) -> None:
        workspace, tables = self.workspace, self.tables
        accepted_files = verdicts.filter(col("verdict") == ACCEPTED)
        listed_files = tables.listed_files.join(accepted_files, "file_id", "left_semi")
        maintenance.overwrite_attributes(
            workspace,
            listed_files,
            tables.stores,
            workspace.requests.read(),
            self.settings,
        )
