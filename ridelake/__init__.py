"""ridelake: taxi-trip analytics as Spark jobs.

The package turns raw monthly trip files, a zone lookup, for-hire CSV lines and
a ride-message log into staged tables, a star-schema fact table, revenue marts,
data-quality reports, a tip-prediction model and streaming ride counts.  Every
job is written with the DataFrame API so Catalyst plans the scans, shuffles and
joins; Python runs inside tasks only where Spark has no built-in expression.

Layout:

* ``sources``   -- reading raw tables with declared schemas, CSV and JDBC.
* ``functions`` -- column expressions (trip ids, payment labels, casts, codecs).
* ``operators`` -- reusable DataFrame operators (dedup, checked broadcast joins,
  quality checks, sinks, prefix maxima, sketches, PageRank).
* ``plans``     -- the jobs themselves: warehouse models, reports, audits,
  table layouts, ingestion and the tip model.
* ``streaming`` -- Structured Streaming jobs over the ride-message log.
"""

__all__ = ["session"]
