"""Operators that turn a text corpus into training data: extraction, search, dedup, scans, packing.

Every operator takes and returns DataFrames; the ``*_job(spark, folder)``
functions read their input tables as Parquet from ``folder``.
"""
