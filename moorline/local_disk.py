"""Spark writer options that avoid creating unnecessary files on local disk."""


def no_checksum_write_options() -> dict[str, str]:
    """Return write options that disable local checksum files; Parquet has its own checksums."""
    return {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
