"""eventlens: event-log analytics on Spark DataFrames and Structured Streaming.

The package is organised by role:

* ``sources``   – fixed-schema readers for the raw feeds (tables, text, topics).
* ``functions`` – column expressions shared by the jobs (parsing, hashing, epochs).
* ``operators`` – ``DataFrame -> DataFrame`` building blocks (dedup, sliding
  windows, top-k, chunked sequential scans) and the analyses built from them.
* ``sinks``     – writers for result tables and external stores.
* ``plans``     – end-to-end jobs: read a feed, run an analysis, write results.
* ``streaming`` – the continuous forms of the jobs.
"""

__version__ = "0.1.0"
