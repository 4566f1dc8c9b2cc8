"""Keep store metadata in sync with the harvested data."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from moorline.operators import attributes, descriptions
from moorline.operators.alignment import storable_variables
from moorline.operators.cleaning import FILE_KEY
from moorline.operators.coverage import merge_coverage, time_span
from moorline.operators.deliveries import FILE_ORDER
from moorline.operators.lookups import first_by
from moorline.operators.objects import LIVE_BUCKET
from moorline.plans.append import current_stores
from moorline.scratch import materialize
from moorline.session import union_all
from moorline.settings import Settings
from moorline.sinks.workspace import Workspace
from moorline.sources.listings import classify_entries, landed_entries, with_header
from moorline.sources.store_metadata import explode_store_variables
from moorline.sources.tables import FleetTables


def current_tables(workspace: Workspace, tables: FleetTables) -> FleetTables:
    """Return ``tables`` with the workspace's stores as the live ones, if their metadata exists."""
    workspace.descriptions.recover()
    if not workspace.descriptions.exists():
        return tables
    stores = workspace.descriptions.read()
    store_dirs = stores.select(
        lit(LIVE_BUCKET).alias("bucket_name"),
        col("table_name").alias("object_key"),
        lit("directory").alias("kind"),
    )
    overrides = {
        "stores": stores,
        "bucket_objects": union_all([tables.bucket_objects, store_dirs]),
    }
    return replace(tables, replaced={**tables.replaced, **overrides})


def describe_stores(
    workspace: Workspace, tables: FleetTables, settings: Settings
) -> None:
    """Record each store's current variables, sizes, axis and time coverage.

    A new variable takes its metadata from the first stored file that contains it. A rebuilt store's
    metadata is regenerated from its file headers, so run this after a harvest, while the files are
    still listed.
    """
    workspace.recover()
    contents = materialize(workspace.stores.contents())
    stores = current_stores(workspace.stores, tables.stores)
    coverage = stores.join(merge_coverage(contents), "table_name", "left")

    stored_files = landed_entries(tables.listed_files).join(contents, list(FILE_KEY))
    headers = materialize(with_header(classify_entries(stored_files)))
    rebuilt_headers = first_by(
        headers.dropna(subset="rebuilt_at"), ["table_name"], FILE_ORDER
    )
    incremental_stores = stores.join(rebuilt_headers, "table_name", "left_anti")
    existing_variables = explode_store_variables(
        incremental_stores, *descriptions.LAYOUT_FIELDS
    )
    # Existing variables have no source file, so they sort first and survive deduplication.
    candidate_variables = union_all([existing_variables, storable_variables(headers)])
    variables = first_by(candidate_variables, ["table_name", "name"], FILE_ORDER)
    variables = materialize(descriptions.with_actual_shapes(variables, coverage))

    source_keys = variables.select("file_id", col("name").alias("variable"))
    attrs = [
        workspace.attributes.read().join(rebuilt_headers, "table_name", "left_anti"),
        attributes.global_attributes(
            rebuilt_headers, workspace.requests.read(), settings
        ),
        attributes.variable_attributes(headers).join(
            source_keys, source_keys.columns, "left_semi"
        ),
    ]
    attrs = materialize(_with_coverage(union_all(attrs), coverage))
    attr_entries = descriptions.attribute_entries(variables, attrs).join(
        variables, "table_name", "semi"
    )
    entries = descriptions.layout_entries(variables).unionByName(attr_entries)
    documents = descriptions.consolidate_metadata(
        incremental_stores, entries
    ).withColumnRenamed("store_json", "new")
    updated_stores = stores.join(documents, "table_name", "left").select(
        "table_name", "bin", coalesce("new", "store_json").alias("store_json")
    )
    streams = stores.select("table_name")
    workspace.attributes.replace(
        attrs.join(streams, "table_name", "left_semi"), streams
    )
    workspace.descriptions.replace(updated_stores.dropna(subset="store_json"), streams)


def _with_coverage(attrs: DataFrame, coverage: DataFrame) -> DataFrame:
    deduplicated_attrs = first_by(attrs, attributes.ATTRIBUTE_KEY, ["file_id"]).drop(
        "file_id"
    )
    coverage_attrs = attributes.coverage_attributes(
        coverage.select("table_name", *time_span())
    )
    return attributes.merge_attributes(deduplicated_attrs, coverage_attrs).drop(
        "effect"
    )
