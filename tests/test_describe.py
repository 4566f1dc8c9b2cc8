"""Tests for store metadata documents after appends and rebuilds."""

import json

import pytest
from pyspark.sql.functions import lit

from moorline.operators import descriptions
from moorline.operators.attributes import stored_attributes
from moorline.plans.describe import current_tables, describe_stores
from moorline.sources.store_metadata import explode_store_variables
from moorline.sources.tables import FleetTables
from tests import builders as b
from tests.builders import OTHER_STREAM, SETTINGS, STREAM

HEADER = {
    "attrs": {"title": "New", "uuid": "of one request"},
    "variables": {
        "time": {"dtype": "<f4", "dims": ["obs"]},
        "beam": {"dtype": "<f8", "dims": ["obs", "bin"], "attrs": {"units": "ºC"}},
        "lat": {"dtype": "<f8", "dims": ["obs"]},
    },
}


@pytest.fixture
def tables(fleet, workspace):
    # The second store's JSON is deliberately truncated.
    tables = fleet(
        stores=[
            b.store(conductivity=-1.0),
            {"table_name": OTHER_STREAM, "store_json": "{"},
        ],
        stored_rows=b.stored([0, 10]),
        listed_files=[b.listed(1, 20, header=json.dumps(HEADER))],
        observations=b.landed_rows(1, [20, 30, 40], bin=[0.0, 1.0], beam=[5.0, 6.0]),
    )
    workspace.load(
        stored_rows=tables.stored_rows, attributes=stored_attributes(tables.stores)
    )
    return tables


def described(workspace, tables):
    describe_stores(workspace, current_tables(workspace, tables), SETTINGS)
    stores = {
        row.table_name: row
        for row in current_tables(workspace, tables).stores.collect()
    }
    assert stores[OTHER_STREAM].store_json == "{"
    return stores[STREAM].bin, json.loads(stores[STREAM].store_json)["metadata"]


def test_consolidate_metadata_updates_only_shapes(spark, sample_folder):
    stores_df = FleetTables(spark, sample_folder).stores
    declared_df = explode_store_variables(stores_df, *descriptions.LAYOUT_FIELDS)
    variables_df = descriptions.with_actual_shapes(
        declared_df, stores_df.withColumn("row_count", lit(7))
    )
    before = dict(stores_df.select("table_name", "store_json").collect())
    after = descriptions.consolidate_metadata(
        stores_df, descriptions.layout_entries(variables_df)
    ).collect()
    assert len(after) > 100
    for name, document in after:
        expected = json.loads(before[name])
        entries = expected["metadata"]
        for key in (key for key in entries if key.endswith("/.zarray")):
            dims = entries.get(key.replace(".zarray", ".zattrs"), {}).get(
                "_ARRAY_DIMENSIONS", []
            )
            if "time" in dims:
                entries[key]["shape"][dims.index("time")] = 7
        assert json.loads(document) == expected
