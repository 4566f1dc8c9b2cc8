"""From fetched files to input tables. All documents and files here are made up."""

import pytest
from pyspark.errors import AnalysisException

from moorline.plans.intake import import_tables
from moorline.sources.exports import read_listings
from moorline.sources.tables import FleetTables
from tests.array_file_bytes import ROW_COUNT, build_file_with_variables
from tests.builders import SETTINGS, STREAM

LISTING = f"20250302T000000000Z-{STREAM}"


def save(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def catalog(*names):
    datasets = "".join(f'<dataset name="{name}"/>' for name in names)
    return f"<catalog><dataset>{datasets}</dataset></catalog>".encode()


def test_fetched_files_are_imported_with_stable_ids(spark, workspace, tmp_path):
    exports_dir = tmp_path / "exports"
    live_dir = tmp_path / "live"
    save(exports_dir / f"listings/{LISTING}.xml", catalog("a.nc", "b.nc"))
    file_ids = dict(
        read_listings(spark, f"{exports_dir}/listings")
        .select("name", "file_id")
        .collect()
    )

    save(
        exports_dir / f"listings/{LISTING}.xml",
        catalog("status.txt", "a.nc", "b.nc", "a.nc"),
    )
    salinity = ["obs"], [35.0] * ROW_COUNT
    save(
        exports_dir / f"files/{file_ids['a.nc']}.nc",
        build_file_with_variables(range(ROW_COUNT), salinity=salinity),
    )
    save(exports_dir / f"files/{file_ids['b.nc']}.nc", b"<html>")
    save(exports_dir / "configs/one.yaml", b"instrument: I")
    save(live_dir / STREAM / ".zmetadata", b"{}")
    tables = FleetTables(spark, str(tmp_path / "tables"))
    counts_df = import_tables(
        workspace, tables, SETTINGS, str(exports_dir), {"live": str(live_dir)}
    )

    assert {
        row.table: row.row_count for row in counts_df.filter("imported").collect()
    } == {
        "observations": ROW_COUNT,
        "listed_files": 3,
        "stream_configs": 1,
        "bucket_objects": 2,
        "stores": 1,
    }
    assert tables.observations.first()[:3] == (file_ids["a.nc"], 0, STREAM)
    assert tables.listed_files.dropna(subset="header").first().name == "a.nc"
    assert tables.with_all_variables().observations.first().salinity == 35
    assert tables.stored_rows.isEmpty()
    undecodable_df = spark.read.parquet(workspace.reports.path("undecodable_files"))
    assert undecodable_df.first().file_id == file_ids["b.nc"]
    with pytest.raises(AnalysisException, match="already exists"):
        import_tables(workspace, tables, SETTINGS, bucket_roots={"live": str(live_dir)})
