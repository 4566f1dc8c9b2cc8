"""Hadoop FileSystem helpers for small files and directories (local, HDFS, object stores)."""

import json
import uuid
from copy import deepcopy
from typing import Any

from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    # Concatenate in the JVM, since one Py4J call per name takes seconds for thousands of entries.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    parent = fs.makeQualified(hadoop_path).toString().rstrip("/")
    return sorted(f",{joined[1:-1]}".split(f",{parent}/")[1:])


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically write a small JSON file using ``write_bytes``."""
    write_bytes(spark, path, json.dumps(document, indent=1).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a small file, failing if ``path`` already exists."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename_no_overwrite(spark, staging_path, path)


def rename_no_overwrite(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to ``path``, failing if ``path`` already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(_hadoop_path(spark, draft), hadoop_path):
        raise FileExistsError(f"{path} was written by another run")


class VersionedRecord:
    """A small JSON record stored as one numbered file per version. The highest is current."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._known_version = 0
        self._last_read: tuple[int, dict[str, Any] | None] = 0, None

    def load(self) -> dict[str, Any] | None:
        """Return the latest version of the record, or None if none has been saved."""
        latest_version, (cached_version, record) = (
            self._newest_version(),
            self._last_read,
        )
        if latest_version != cached_version:
            record = read_json(self._spark, self._path(latest_version))
            self._last_read = latest_version, record
        return deepcopy(record)

    def save(self, record: dict[str, Any]) -> None:
        """Write the record as a new version."""
        write_json(self._spark, self._path(self._newest_version() + 1), record)

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:08d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, to avoid listing a long history."""
        version, step = self._known_version, 1
        while step:
            if exists(self._spark, self._path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        return version


class ScratchDirectory:
    """A uniquely named temporary directory that this run owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._system.deleteOnExit(self._location)
