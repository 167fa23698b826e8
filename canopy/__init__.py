"""Street-tree inventory analytics on Spark.

The package cleans raw survey records into a typed inventory, derives age
classes and health scores, and builds the summaries, map layers, dashboard
views, audits and incremental tables a city's tree team works with. Every
operator takes and returns lazy DataFrames built from Spark's own
expressions, so Catalyst plans the work and the same code runs on a laptop
or a cluster.

Layout:

* ``functions`` - column expressions (recodes, unit parsing, map cells).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``sources``   - table, CSV and Parquet readers and writers.
* ``plans``     - whole queries and jobs over a folder of tables.
* ``streaming`` - Structured Streaming versions of the ingest and counts.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
