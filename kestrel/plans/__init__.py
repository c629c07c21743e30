"""Named jobs over the shop's tables.

Each job is a function ``(spark, base_dir, **params) -> DataFrame`` that reads
the tables it needs from ``base_dir`` and returns its result.  Jobs that must
write (snapshots, exports, round trips) write under the session's shared
checkpoint folder and return what they wrote, read back.  SQL constants beside
a job state the same result in plain SQL over tables named like the Parquet
files; the tests compare the two.
"""
