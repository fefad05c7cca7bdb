"""drivepulse: hard-drive SMART telemetry analytics on Apache Spark.

Sub-packages:

* ``sources``   – typed readers and writers for readings, batch envelopes,
  centroids, feature ranges, text, and versioned centroid sets.
* ``functions`` – Column expressions (UTC days, range scaling, vectors,
  word splitting) that stay inside Spark's code generation.
* ``operators`` – DataFrame-to-DataFrame building blocks (clean readings,
  failure windows, nearest centroid, Lloyd rounds, envelopes, ...).
* ``plans``     – end-to-end jobs that read a folder of tables and return a
  result DataFrame; one function per named query.
* ``streaming`` – Structured Streaming jobs (failure windows with a
  watermark, running word count, scaled readings, per-batch answers).
"""

__all__ = ["schema", "session"]
