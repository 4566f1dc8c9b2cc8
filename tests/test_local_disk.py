"""Tests for writing to local disk through Hadoop's built-in file systems."""

import stat

import pytest

from moorline.local_disk import no_checksum_write_options

DEFAULT_FS_CONF = {"fs.file.impl": "org.apache.hadoop.fs.LocalFileSystem"}
# A cached file system would ignore the per-write umask.
NO_FS_CACHE_CONF = {"fs.file.impl.disable.cache": "true"}


def get_permission_modes(folder):
    return {
        (path.is_dir(), stat.S_IMODE(path.stat().st_mode)) for path in folder.rglob("*")
    }


@pytest.mark.parametrize("umask", ["022", "077"])
def test_file_permissions_match_default_hadoop_file_system(spark, tmp_path, umask):
    df = spark.range(4).selectExpr("id", "id % 2 AS part")
    for name, options in {
        "own": {},
        "bare": no_checksum_write_options(),
        "stock": DEFAULT_FS_CONF,
    }.items():
        writer = df.write.options(
            **options | NO_FS_CACHE_CONF, **{"fs.permissions.umask-mode": umask}
        )
        writer.partitionBy("part").parquet(str(tmp_path / name))
    assert get_permission_modes(tmp_path / "own") == get_permission_modes(
        tmp_path / "stock"
    )
    assert get_permission_modes(tmp_path / "bare") == get_permission_modes(
        tmp_path / "stock"
    )
    assert any(tmp_path.glob("own/*/.*.crc")) and not any(
        tmp_path.glob("bare/*/.*.crc")
    )


def test_session_does_not_override_local_file_system(spark):
    assert spark.conf.get("fs.file.impl", None) is None
