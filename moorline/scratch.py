"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from moorline.filesystem import ScratchDirectory, qualify_path, write_bytes


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="moorline-"))
    return sc.getCheckpointDir()


@lru_cache(maxsize=16)
def _get_run_dir(spark: SparkSession, parent: str) -> str:
    run_dir = ScratchDirectory(spark, parent, "moorline")
    run_dir.remove_at_exit()
    return run_dir.path


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_run_dir(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and return a DataFrame over the written files.

    This truncates lineage and isolates the result from later changes to its sources. Unlike a
    checkpoint, it also gives the planner accurate size statistics, so small lookup tables are
    broadcast and the readings joined to them are not shuffled.
    """
    return _write_and_read_back(
        rows, rows.sparkSession, scratch_path(rows.sparkSession, "table")
    )


@contextmanager
def materialized(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like ``materialize``, but read with ``spark`` and clean up on exit, for long-running jobs."""
    batch_dir = ScratchDirectory(
        spark, _get_run_dir(spark, get_checkpoint_dir(spark)), "batch"
    )
    try:
        yield _write_and_read_back(rows, spark, f"{batch_dir.path}/rows")
    finally:
        batch_dir.remove()


def _write_and_read_back(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@lru_cache(maxsize=16)
def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so Python tasks can import it without installation.

    Does nothing if the package was submitted as an archive, since executors already have it.
    """
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_path(spark, package_dir.name)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(qualify_path(spark, path))
