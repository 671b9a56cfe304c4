"""Readers and writers for feed XML, staged CSV, Parquet tables and job state."""
