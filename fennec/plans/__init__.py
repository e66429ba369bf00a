"""End-to-end jobs.  Each job takes ``(spark, base)`` where ``base`` is the folder
holding the raw ``<table>.parquet`` datasets, and returns a DataFrame.

Jobs with a fixed answer carry expected-result SQL beside them (``*_SQL``
constants, written for DuckDB over the raw tables as views of the same name),
which the test suite compares against.
"""
