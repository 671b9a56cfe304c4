"""Structured Streaming jobs.

Each ``start_*`` function takes a stream, its outputs and a checkpoint location, and returns the
running query. All writes are idempotent, so micro-batches can be replayed safely.
"""
