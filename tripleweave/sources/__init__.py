"""Locations, schemas and readers for the platform's metadata tables."""

from tripleweave.sources.reader import Files, MissingColumnsError, Sources, open_sources

__all__ = ["Files", "MissingColumnsError", "Sources", "open_sources"]
