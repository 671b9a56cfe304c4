"""Analyses and data quality checks as plain ``DataFrame -> DataFrame`` functions.

Unless documented otherwise, ``measurements`` is a DataFrame of raw measurements containing the
feed's string columns and ``collected_at``.
"""
