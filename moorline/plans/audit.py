"""Data quality audit of everything stored in a workspace."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from moorline.operators import audits, availability
from moorline.operators.planning import flatten_configs
from moorline.scratch import materialize
from moorline.session import run_concurrently, union_all
from moorline.sinks.workspace import Workspace
from moorline.sources.inventory import get_available_streams
from moorline.sources.responses import parse_global_ranges
from moorline.sources.tables import FleetTables


def audit_workspace(workspace: Workspace, tables: FleetTables) -> DataFrame:
    """Save findings for manual review as reports under ``audit``, and return a count per report.

    Unlike the nightly jobs, this scans the full history.
    """
    workspace.recover()
    readings = workspace.stores.read()
    coverage = materialize(workspace.stores.coverage())
    lags = audits.harvest_lag(tables.instruments, coverage, tables.observations)
    violations = audits.range_violations(
        readings, parse_global_ranges(tables.responses)
    )
    findings = {
        "doubled_stores": audits.screen_doubled_stores(readings).filter("suspect"),
        "missing_times": coverage.filter("missing_times > 0"),
        "data_gaps": availability.data_gaps(readings),
        "lagging_stores": lags.filter("state = 'BEHIND'"),
        "range_violations": violations.filter("below + above > 0"),
        "unreconciled_streams": audits.reconcile(
            configured=flatten_configs(tables.stream_configs),
            offered=get_available_streams(tables.instruments),
            has_status=workspace.statuses.read(),
            has_store=tables.stores,
            has_rows=coverage,
        ),
    }

    def save_report(name: str) -> DataFrame:
        report = workspace.reports.save_table(f"audit/{name}", findings[name])
        return report.agg(lit(name).alias("report"), count("*").alias("findings"))

    return union_all(
        run_concurrently(
            workspace.spark, *[partial(save_report, name) for name in findings]
        )
    )
