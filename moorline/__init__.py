"""Moorline harvests, stores, validates and catalogs a fleet of ocean sensor streams on Spark."""

__version__ = "0.1.0"
