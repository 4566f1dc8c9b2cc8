"""List a bucket and read the metadata documents of its stores.

Spark's file sources skip directories and dot-prefixed files, which include these documents, so
tasks list and read through Arrow instead.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat, lit, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moorline import filesystem
from moorline.scratch import materialize
from moorline.session import parallelism, union_all
from moorline.sources import schemas
from moorline.sources.locations import open_file, open_location

METADATA_DOCUMENT = ".zmetadata"


def list_bucket(spark: SparkSession, root: str, bucket_name: str) -> DataFrame:
    """List ``root`` recursively as ``bucket_objects``, using a parallel breadth-first traversal."""
    qualified_root = filesystem.qualify_path(spark, root).rstrip("/")
    schema = to_arrow_schema(StructType.fromDDL(schemas.BUCKET_OBJECTS))

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_location(qualified_root)
        for batch in batches:
            for folder in batch["object_key"].to_pylist():
                entries = fs.get_file_info(
                    pyarrow.fs.FileSelector(f"{base_path}/{folder}")
                )
                rows = [
                    {
                        "bucket_name": bucket_name,
                        "object_key": f"{folder}/{entry.base_name}".removeprefix("/"),
                        "kind": "file" if entry.is_file else "directory",
                        "size_bytes": entry.size,
                        "modified_at": entry.mtime,
                    }
                    for entry in entries
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    levels = []
    folders = spark.range(1).select(lit("").alias("object_key"))
    while not folders.isEmpty():
        partitioned_df = folders.repartition(parallelism(spark), "object_key")
        levels.append(
            materialize(partitioned_df.mapInArrow(list_folders, schemas.BUCKET_OBJECTS))
        )
        folders = levels[-1].where(col("kind") == "directory").select("object_key")
    return union_all(levels)


def read_store_documents(objects: DataFrame, root: str) -> DataFrame:
    """Return a ``stores`` row for each folder with a metadata document in a listing of ``root``.

    The document doesn't include axis coordinates, so ``bin`` is null.
    """
    spark = objects.sparkSession
    qualified_root = filesystem.qualify_path(spark, root).rstrip("/")

    @arrow_udf("binary")
    def read_contents(keys: pa.Array) -> pa.Array:
        def read_object(key: str) -> bytes:
            with open_file(f"{qualified_root}/{key}") as document:
                return document.read()

        return pa.array(map(read_object, keys.to_pylist()), pa.binary())

    folder = substring_index("object_key", "/", 1)
    document_key = concat(folder, lit(f"/{METADATA_DOCUMENT}"))
    documents = objects.where(col("object_key") == document_key)
    return documents.repartition(parallelism(spark), "object_key").select(
        folder.alias("table_name"),
        lit(None).cast("array<double>").alias("bin"),
        read_contents("object_key").cast("string").alias("store_json"),
    )
