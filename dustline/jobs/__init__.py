"""Batch jobs that take storage locations, write tables and are safe to rerun after a failure."""
