"""Readers that parse the source's tables, documents and files into typed rows."""
