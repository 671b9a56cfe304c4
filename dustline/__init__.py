"""Ingest, store and analyse hourly air-quality measurements with Apache Spark."""

__version__ = "0.1.0"
