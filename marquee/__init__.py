"""marquee: a Spark-native toolkit for the film catalogue's data work.

The library replicates operational tables into an analytical destination,
validates and ingests JSON requests in batches or as a stream, publishes
staging and mart models as views, and audits the results with declarative
data-quality checks.  Every job is a DataFrame / Spark SQL plan; nothing is
computed on the Spark driver.

Sub-packages:

* ``functions``  -- column expressions (score buckets, strict date and decimal
  coercion, JSON request fields).
* ``operators``  -- generic DataFrame operators (joins with hot-key handling,
  ordered string aggregation, constraints, dense id assignment, checks).
* ``sources``    -- table specs, scans, snapshots, replication and loads.
* ``plans``      -- the film models, ingest jobs, analytics and the pipeline.
* ``streaming``  -- micro-batch ingest with exactly-once target writes.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
