"""Write pages to WARC archives and recover valid records from possibly corrupt archives."""

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from moorline import filesystem
from moorline.llm.batches import BATCH_BYTES, Batches, map_text_batches, text_or_empty
from moorline.llm.tables import materialize_and_clean_shuffles
from moorline.llm.warc_records import Record, encode, recover_records
from moorline.scratch import ship_package
from moorline.session import parallelism
from moorline.sources.locations import open_file, open_location

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ARCHIVE_BYTES_PER_TASK = 256 << 20
_BYTES_PER_ENTRY = 512
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fault": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    crawled_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 256 << 20,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per page to ``output_dir``; return each archive's ``path`` and ``length``.

    ``pages`` must have ``page_id``, ``url`` and ``html``, and ``output_dir`` must be new or empty.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes the response record and the others become revisit records. Each archive is
    renamed to its final name only once complete, and a retried task writes the same archives.

    A null ``html`` becomes an empty payload, and a null or empty ``url`` becomes ``about:blank``.
    Every row is written regardless of size; duplicate rows produce identical records, and a row
    with a null id is always a response. Other columns are ignored, and empty input writes nothing.
    """
    spark = pages.sparkSession
    if filesystem.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    html = make_valid_utf8(text_or_empty("html"))
    hashed_pages = pages.select(
        "page_id", "url", html.alias("html"), sha2(html, 256).alias("digest")
    )
    is_candidate = col("page_id").isNotNull() & (
        octet_length("html") >= min_revisit_bytes
    )
    candidates = materialize_and_clean_shuffles(
        hashed_pages.where(is_candidate).select("page_id", "digest")
    )
    original_id = when(count("*") > 1, F.min("page_id")).alias("original")
    duplicate_digests = materialize_and_clean_shuffles(
        candidates.groupBy("digest").agg(original_id).dropna()
    )
    revisits = materialize_and_clean_shuffles(
        candidates.join(duplicate_digests, "digest")
        .where("page_id != original")
        .distinct()
    )
    sorted_pages = hashed_pages.join(
        revisits, ["page_id", "digest"], "left"
    ).sortWithinPartitions("page_id", "digest", "url")
    crawl_time = (crawled_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    writer = _ArchiveWriter(
        filesystem.qualify_path(spark, output_dir),
        f"{crawl_time:%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes,
        compression_level,
    )
    return materialize_and_clean_shuffles(
        map_text_batches(
            sorted_pages, writer.write, "path string, length long", column="html"
        )
    )


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of each archive under ``directory``."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.format("binaryFile").load(directory).select("path", "length")


def read_archives(archives: DataFrame, max_record_bytes: int = 512 << 20) -> DataFrame:
    """Read the listed archives into one row per valid record or quarantined gap.

    All rows have ``path``, ``offset`` and ``length``, and together they cover every byte. Records
    have ``headers`` with lowercase names and a ``payload`` stripped of any HTTP headers. Gaps
    instead have the ``fault`` found at their start: an invalid gzip member, version line, header,
    length or digest, or a record larger than ``max_record_bytes``. Archives are streamed and may be
    uncompressed or gzipped. An empty file or an empty list yields no rows.
    """
    ship_package(archives.sparkSession)
    num_files, total_bytes = archives.select(
        count("*"), zeroifnull(F.sum("length"))
    ).first()
    num_tasks = min(
        num_files,
        max(parallelism(archives.sparkSession), total_bytes // _ARCHIVE_BYTES_PER_TASK),
    )
    paths = archives.select("path").repartition(max(num_tasks, 1))
    return paths.mapInArrow(
        partial(_read, most_bytes=max_record_bytes), from_arrow_schema(_ENTRY_SCHEMA)
    )


def build_page_index(entries: DataFrame, gap_log: str) -> DataFrame:
    """Return each archived page's full payload size and digest, and for revisits the original page.

    ``entries`` is the output of ``read_archives``. Gaps are appended to the table at ``gap_log``. A
    revisit whose response record is missing is kept, with nulls in the columns from the response.
    """
    headers = col("headers")
    metadata = materialize_and_clean_shuffles(
        entries.select(
            struct("path", "offset", "length", "fault").alias("extent"),
            headers["warc-page-id"].try_cast("long").alias("page_id"),
            headers["warc-type"].alias("record_type"),
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response"
            ),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
        )
    )
    metadata.select("extent.*").where("fault IS NOT NULL").write.mode("append").parquet(
        gap_log
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = metadata.where("record_type = 'response'")
    originals = responses.select(
        "response", col("page_id").alias("refers_to"), *payload_cols
    )
    revisits = metadata.where("record_type = 'revisit'").drop(*payload_cols)
    return responses.unionByName(
        revisits.join(
            materialize_and_clean_shuffles(originals.distinct()), "response", "left"
        ),
        allowMissingColumns=True,
    ).select("page_id", *payload_cols, "record_type", "refers_to")


@dataclass(frozen=True)
class _ArchiveWriter:
    folder: str
    date: str
    archive_bytes: int
    level: int

    def write(self, batches: Batches) -> Batches:
        fs, output_dir = open_location(self.folder)
        task = TaskContext.get()
        members = (
            self._member(**page) for batch in batches for page in batch.to_pylist()
        )
        for archive_index, first_member in enumerate(members):
            name = f"pages-{task.partitionId():06d}-{archive_index:04d}.warc.gz"
            temp_path = posixpath.join(
                output_dir, f"_{name}.{task.taskAttemptId()}.open"
            )
            fs.create_dir(output_dir)
            with fs.open_output_stream(
                temp_path, None, buffer_size=BATCH_BYTES
            ) as archive:
                for member in chain([first_member], members):
                    archive.write(member)
                    if (length := archive.tell()) >= self.archive_bytes:
                        break
            fs.move(temp_path, posixpath.join(output_dir, name))
            yield pa.record_batch(
                {"path": [f"{self.folder}/{name}"], "length": [length]}
            )

    def _member(
        self,
        page_id: int | None,
        url: str | None,
        html: str,
        digest: str,
        original: int | None,
    ) -> bytes:
        payload = html.encode()
        http_head = _HTTP_HEAD % len(payload)
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": self._record_id(page_id, digest),
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
            "WARC-Page-ID": "" if page_id is None else page_id,
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if original is None:
            return encode(headers, http_head + payload, self.level)
        headers["WARC-Type"] = "revisit"
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = self._record_id(original, digest)
        return encode(headers, http_head, self.level)

    def _record_id(self, page_id: int | None, digest: str) -> str:
        name = f"{self.folder}#{self.date}/{page_id}/{digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _read(batches: Batches, most_bytes: int) -> Batches:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for row in _read_entries(path, most_bytes):
            rows.append(row)
            buffered_bytes += _BYTES_PER_ENTRY + len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _read_entries(path: str, most_bytes: int) -> Iterator[dict[str, Any]]:
    with open_file(path) as file:
        for entry in recover_records(file, most_bytes):
            content = (
                {"payload": _extract_payload(entry)}
                if isinstance(entry, Record)
                else {}
            )
            yield {"path": path, **entry._asdict(), **content}


def _extract_payload(record: Record) -> bytes:
    is_http = record.headers.get("content-type", "").startswith("application/http")
    return record.block.partition(b"\r\n\r\n")[2] if is_http else record.block
