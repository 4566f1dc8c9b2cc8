"""Sinks that persist state as plain Parquet and JSON using Spark appends and overwrites."""
