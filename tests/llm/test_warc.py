"""WARC round-trip and recovery tests using synthetic pages and deliberately corrupted records."""

import base64
import gzip
import hashlib
import random
import tracemalloc
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from moorline.llm.warc import (
    list_archives,
    build_page_index,
    read_archives,
    write_archives,
)
from moorline.llm.warc_records import Gap, Record, encode, recover_records
from tests.comparing import assert_same_rows
from tests.failing import fail_each_task_once
from tests.llm.conftest import prose, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [prose(n, 40).encode() for n in range(5)]


def member(block):
    return encode(
        {"WARC-Type": "resource", "WARC-Record-ID": "<a>", "WARC-Date": "2025"},
        block,
        6,
    )


def recover_blocks_and_gaps(content, most_bytes=10**6):
    entries = list(recover_records(pa.BufferReader(content), most_bytes))
    extents = sorted({entry[:2] for entry in entries})
    assert [0, *(offset + length for offset, length in extents)] == [
        *dict(extents),
        len(content),
    ]
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    return blocks, [entry for entry in entries if isinstance(entry, Gap)]


@pytest.mark.parametrize("form", [bytes, gzip.decompress], ids=["gzip", "plain"])
def test_recovery_skips_only_the_corrupt_record(form):
    rng = random.Random(0)
    records = [form(member(block)) for block in BLOCKS]
    for _ in range(300):
        index = rng.randrange(len(records))
        head, tail = (
            records[index][: (offset := rng.randrange(1, 200))],
            records[index][offset:],
        )
        corrupt = rng.choice(
            [head, head + tail[:-30] + b"\xff" + tail[-30:], rng.randbytes(99)]
        )
        prefix = b"".join(records[:index])
        blocks, gaps = recover_blocks_and_gaps(
            prefix + corrupt + b"".join(records[index + 1 :])
        )
        assert blocks == BLOCKS[:index] + BLOCKS[index + 1 :]
        assert [gap[:2] for gap in gaps] == [(len(prefix), len(corrupt))]


def test_reports_reason_for_each_validation_failure():
    uncompressed = gzip.decompress(member(b"block"))
    cases = {
        "no version line": b"noise \x1f\x8b\x08 WARC/1.1\r\n" * 999,
        "broken header": uncompressed.replace(
            b"Content-Length: 5", b"Content-Length: -5"
        ),
        "wrong length": uncompressed.replace(
            b"Content-Length: 5", b"Content-Length: 50"
        ),
        "wrong digest": uncompressed.replace(b"block\r", b"black\r"),
        "broken member": member(b"block")[:-8] + bytes(8),
        "too long": member(bytes(5_000)),
        "empty member": gzip.compress(b""),
    }
    for reason, corrupt in cases.items():
        actual = recover_blocks_and_gaps(corrupt + member(b"next"), most_bytes=1_000)
        assert actual == ([b"next"], [Gap(0, len(corrupt), reason)])


def test_reads_archives_from_other_writers():
    nested_record = gzip.decompress(member(b"a record inside a record"))
    digest = base64.b32encode(hashlib.sha1(nested_record).digest())
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <b>\r\nWARC-Date: 2025\r\n"
        b"WARC-Block-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    ) % (digest, len(nested_record), nested_record)
    assert recover_blocks_and_gaps(record + gzip.compress(record * 2)) == (
        [nested_record] * 3,
        [],
    )
    assert recover_blocks_and_gaps(b"") == ([], [])


def test_size_limit_applies_per_record_within_gzip_member():
    blocks = [*BLOCKS, bytes(5_000), *BLOCKS]
    archive = gzip.compress(
        b"".join(gzip.decompress(member(block)) for block in blocks)
    )
    assert recover_blocks_and_gaps(archive, most_bytes=1_000) == (
        BLOCKS * 2,
        [Gap(0, len(archive), "too long")],
    )


def test_streams_large_gzip_member_and_resumes_after_corruption():
    block = random.Random(0).randbytes(1_000) * 100
    valid = gzip.decompress(member(block))
    corrupt = valid.replace(b"Content-Length: 100000", b"Content-Length: 5000001")
    archive = gzip.compress((valid * 70 + corrupt + valid * 130) * 4, 1) + member(
        b"next"
    )
    tracemalloc.start()
    counts = Counter(
        entry[-1] for entry in recover_records(pa.BufferReader(archive), 6_000_000)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counts == {block: 800, "wrong length": 4, b"next": 1}
    assert peak_bytes < 400 * len(block)


def test_pages_round_trip_despite_task_failures(spark, tmp_path):
    html_by_id = {
        9: "é" * 50,
        3: "é" * 50,
        4: "x" * 99,
        5: "x" * 99,
        6: None,
        7: "\r\n\r\n" * 2**21,
    }
    rows = [
        (n, [None, "http://a.example/\r\né"][n % 2], html)
        for n, html in html_by_id.items()
    ]
    rows += [rows[0], rows[1], (None, "", html_by_id[9])]
    pages_df = with_conflicting_columns(
        fail_each_task_once(spark.createDataFrame(rows, PAGE_SCHEMA))
    )
    archive_dir = str(tmp_path / "an archive")
    gaps_path = str(tmp_path / "gaps")
    archives_df = write_archives(pages_df, archive_dir, archive_bytes=300)
    assert_same_rows(archives_df, list_archives(spark, archive_dir))

    expected = [
        (n, len(payload), hashlib.sha256(payload).hexdigest())
        + (("revisit", 3) if n == 9 else ("response", None))
        for n, _, html in rows
        for payload in [(html or "").encode()]
    ]
    assert_same_rows(build_page_index(read_archives(archives_df), gaps_path), expected)
    assert spark.read.parquet(gaps_path).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


def test_logs_corrupt_response_and_keeps_its_revisit_record(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "u", prose(0)), (2, "v", prose(0))], PAGE_SCHEMA
    ).coalesce(1)
    archive_dir = str(tmp_path / "archives")
    gaps_path = str(tmp_path / "gaps")
    write_archives(pages_df, archive_dir)
    (archive,) = Path(archive_dir).glob("*.warc.gz")
    archive.write_bytes(archive.read_bytes()[40:])
    index_df = build_page_index(
        read_archives(list_archives(spark, archive_dir)), gaps_path
    )
    assert_same_rows(index_df, [(2, None, None, "revisit", None)])
    assert_same_rows(
        spark.read.parquet(gaps_path).select("offset", "fault"),
        [(0, "no version line")],
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives_df = write_archives(
        spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "archives")
    )
    assert build_page_index(
        read_archives(archives_df), str(tmp_path / "gaps")
    ).isEmpty()
