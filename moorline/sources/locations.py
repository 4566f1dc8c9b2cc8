"""Open files from Python workers, which cannot access Spark's Hadoop file systems."""

import pyarrow as pa
import pyarrow.fs


def open_location(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and the path within it."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_file(path: str) -> pa.NativeFile:
    """Open a qualified Hadoop path for random-access reads."""
    fs, fs_path = open_location(path)
    return fs.open_input_file(fs_path)
