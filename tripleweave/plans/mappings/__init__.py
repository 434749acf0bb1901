"""Mapping definitions for the platform, with a standalone job for each mapping."""
