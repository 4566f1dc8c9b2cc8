"""End-to-end CLI tests that run every job against a new workspace."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from moorline.cli import main
from moorline.sinks.workspace import Workspace
from tests import builders as b
from tests.builders import landed_rows, write_table
from tests.comparing import list_data_files, read_json_documents


def test_all_commands_run_in_shared_workspace(spark, messy_folder, tmp_path, capsys):
    root = tmp_path / "fleet"
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"live_root": "s3://mine.example"}))
    write_table(
        tmp_path / "landing/observations/0.parquet", "observations", landed_rows(1, [0])
    )
    common_args = [
        "--tables",
        messy_folder,
        "--workspace",
        str(root),
        "--settings",
        str(settings_path),
    ]
    output_by_command = {
        "init": "stores",
        "plan": "published/due_requests",
        "manifest": "published/download_manifest",
        "harvest --overwrite-attributes": "reports/refresh_harvest",
        "request --instruments a,b": "request_log",
        "request-refresh --streams a": "status_log",
        "repair-statuses": "current_status",
        "flag --refresh": "flags",
        "availability --folders": "published/availability/resolution=daily",
        "metadata --streams-table": "published/streams_table",
        "annotations --folders": "published/annotations",
        "catalog": "published/data_catalog",
        "stats": "published/stats_index",
        "audit": "reports/audit",
        "ingest": "reports/ingest_verdicts",
        "upkeep --streams a": "reports/store_files",
        "coverage": "published/time_coverage",
        f"resize --target {root}/resized": "resized",
        "purge-report --bucket plots --prefixes qc/": "reports/purge",
        f"follow availability --landing {tmp_path}/landing": "hourly_counts",
        "compact": "ledgers/hourly_counts",
        "query data_gaps": "reports/queries/data_gaps",
    }
    for command, output in output_by_command.items():
        main([*common_args, "--now", "2025-03-03T01:00:00+01:00", *command.split()])
        assert list_data_files(root / output), command

    assert "REQUEST" in capsys.readouterr().out
    assert not Path(root, "published/parameters_table").exists()
    *entries, header = read_json_documents(root / "published/data_catalog")
    assert header["last_updated"] == "2025-03-03T00:00:00"
    assert entries and all(
        entry["urlpath"].startswith("s3://mine.example/") for entry in entries
    )
    with pytest.raises(SystemExit, match="already in use"):
        main([*common_args, "init"])


def test_undeclared_variable_is_stored_by_default(spark, fleet, tmp_path):
    base_tables = fleet(
        observations=landed_rows(1, [0]),
        listed_files=[b.listed(1, 0)],
        request_log=[b.request()],
        stores=[b.store()],
    )
    folder = tmp_path / "tables"
    root = str(tmp_path / "fleet")
    with_salinity_df = base_tables.observations.withColumn("salinity", lit(35.0))
    with_salinity_df.write.parquet(f"{folder}/observations.parquet")
    for name in ("listed_files", "request_log", "stores"):
        Path(folder, f"{name}.parquet").symlink_to(base_tables.path(name))
    main(["--tables", str(folder), "--workspace", root, "upkeep"])
    assert Workspace(spark, root).stores.read().first().salinity == 35
