"""tallystream: keyed rating-stream analytics on Apache Spark.

The package turns a raw, keyed log of JSON rating records into typed
ratings, per-movie running and all-time summaries, tumbling-window update
counts and a family of audit and reporting queries.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code runs on a laptop and on a large cluster.

Layout:

* ``sources``   -- explicit schemas and readers for the input tables.
* ``functions`` -- column expressions: JSON codecs, wire time, binary keys.
* ``operators`` -- the DataFrame operators (decode, event time, summaries,
  changelog, windows, exports, audits, statistics).
* ``plans``     -- named end-to-end queries and jobs that read tables from a
  folder and return or write results.
* ``streaming`` -- Structured Streaming forms of the ingest, table,
  changelog and window jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
