"""kestrel: batch and streaming retail, point-of-sale, feed and text analytics on Spark.

The library is a set of plain functions from DataFrame to DataFrame.  Everything
runs as Spark jobs declared with the DataFrame API, so Catalyst prunes columns,
pushes filters into scans and chooses join strategies.

Sub-packages:

* ``sources``   -- readers for files, JDBC, Cassandra and the shop's Parquet tables.
* ``sinks``     -- writers: text, CSV, Parquet, JSON, sequence files, JDBC, topics.
* ``functions`` -- column expressions: dates, parsing, formatting, tokenising.
* ``operators`` -- relational, text, layout and user-function operators.
* ``plans``     -- the named jobs that bind operators to the shop's tables.
* ``streaming`` -- Structured Streaming sources, windowed counts and sinks.
"""

from kestrel.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
