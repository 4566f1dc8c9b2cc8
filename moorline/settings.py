"""Run timestamp and environment settings."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Settings:
    """A run's timestamp, plus the URIs and metadata written to its output records.

    ``now`` is a naive UTC datetime. It is fixed for the whole run, so retried tasks produce the
    same rows. The URIs are only recorded in statuses, requests and catalogs; no job accesses
    them. Their defaults are placeholders.
    """

    now: datetime = field(default_factory=_utc_now)
    live_root: str = "s3://live.example"
    staging_root: str = "s3://staging.example"
    flags_root: str = "s3://flags.example"
    requests_root: str = "s3://harvest-cache.example/requests"
    source_api_root: str = "https://source.example/inv"
    source_files_root: str = "https://source.example/files"
    instrument_pages_root: str = "https://gear.example"
    owner: str = "Example Sea Network"
    notes: str = "Working copy."
    comment: str = "Metadata adjusted."
    extra_attributes: Mapping[str, str] = field(default_factory=dict)
    bucket_roots: Mapping[str, str] = field(default_factory=dict)

    def root_of(self, bucket: str) -> str:
        """Return a bucket's URI from ``bucket_roots`` or its root field, else ``s3://<bucket>``."""
        default_roots = {
            "live": self.live_root,
            "staging": self.staging_root,
            "flags": self.flags_root,
        }
        return {**default_roots, **self.bucket_roots}.get(bucket, f"s3://{bucket}")
