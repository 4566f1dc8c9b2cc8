"""Structured Streaming versions of the nightly jobs.

Instrument data can arrive arbitrarily late, so these jobs never drop late rows. Without a
watermark, Spark's state store would grow without bound, so state is kept in workspace tables
alongside the checkpoints used to resume after a restart.
"""
