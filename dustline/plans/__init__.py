"""Predefined queries over a data directory.

Each public function in this package takes ``(spark, data_dir)`` and returns a DataFrame. The
directory holds the standard tables as ``<name>.parquet`` (see ``sources.tables.DECLARED_SCHEMAS``)
and is treated as read-only. Plans that run a job use a new workspace under ``spark.checkpoint.dir``.
"""
