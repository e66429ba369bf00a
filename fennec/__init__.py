"""fennec: trip-duration and shelter-outcome analytics on Spark DataFrames.

Subpackages:

* ``sources``   -- typed readers for the raw tables, CSV/Parquet sinks, ingest jobs
* ``functions`` -- Column-level date, text, array and geodesic functions
* ``operators`` -- DataFrame operators: filters, joins, profiles, encoders,
                   splits, peaks, models and evaluation
* ``plans``     -- the end-to-end jobs built from those operators
* ``streaming`` -- incremental jobs on Structured Streaming
"""

__version__ = "0.1.0"
