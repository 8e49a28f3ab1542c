"""clicktide: event-time clickstream and web-access analytics on Apache Spark.

The library ingests raw behaviour CSV lines and web-access log lines, and computes
windowed rankings (hot items, hot pages), hourly page views and exact unique
visitors, late-data audits and changelogs, in batch over tables and as
Structured Streaming jobs over file streams.

Layout:

* ``sources``   - table loaders, line parsers with quarantine, file streams.
* ``functions`` - column expressions: parsing, window arithmetic, report text.
* ``operators`` - reusable DataFrame operators: windowed counts, top-N,
  first-arrival dedup, arrival-order watermarks, lateness, changelogs, sketches.
* ``plans``     - the analyses, one function per query, each taking
  ``(spark, base_dir)`` and returning a DataFrame.
* ``streaming`` - Structured Streaming jobs with checkpoints and idempotent sinks.
"""

__version__ = "0.1.0"
