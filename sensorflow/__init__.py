"""sensorflow: keyed sensor-event and text-stream processing on Apache Spark.

The library is a set of plain ``DataFrame -> DataFrame`` functions (usable with
``df.transform``) plus a handful of jobs that write tables or run Structured
Streaming queries.  Order-dependent operators carry arrival order explicitly in
a ``seq`` column and processing time in an ``arrival_ms`` column, so every
result can be recomputed exactly from stored data.

Packages
--------
sources    typed readers for the raw feeds (files, landing folders, topic records)
functions  column expressions: line parsing, tokenizing, JVM-style number text
operators  batch operators: ingest, routing, rolling aggregates, windows,
           watermarks, alerts, word counts
sinks      writers for labelled outputs, message topics, JDBC, key-value hashes
           and search indexes
streaming  Structured Streaming forms of the order-dependent operators
plans      named end-to-end jobs over a folder of tables
"""

__all__ = ["session"]
