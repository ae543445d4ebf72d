"""Spark-native analytics and recommendation jobs for live events and their audiences.

Subpackages:

- ``sources``: typed ingest of the raw tables and the writers that persist results.
- ``functions``: column-level building blocks (ranking, geodesy, text, sampling).
- ``operators``: ``DataFrame -> DataFrame`` analyses, each a distributed Spark plan.
- ``plans``: ready-made jobs of ``(spark, table_dir)`` that read the tables and run an analysis.
- ``streaming``: Structured Streaming jobs over arriving hourly click files.
"""

__version__ = "0.1.0"
