"""Spark jobs that ingest, archive, clean, serve and analyse content-post events."""

__version__ = "0.1.0"
