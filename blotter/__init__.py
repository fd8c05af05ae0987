"""Incident analytics and arrest prediction on Spark.

Subpackages:

* ``functions`` - column expressions (strict date parsing, flags, draws).
* ``sources`` - readers: CSV scan, export-line ingest, synthetic incidents.
* ``operators`` - DataFrame-in / DataFrame-out building blocks: preparation,
  aggregates, top-k, data quality, versioning, features and metrics.
* ``plans`` - whole jobs over a folder of tables: the descriptive report,
  model training and comparison, tuning, ingest and upserts.
* ``streaming`` - the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
