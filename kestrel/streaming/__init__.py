"""Structured Streaming: sources, windowed and running counts, and exactly-once sinks.

Streams are cut by time columns, not by arrival batches: windowed operators
take the timestamp to window on (event time, or arrival time for per-interval
results), so the same operator gives the same answer however the input is
split into micro-batches.  Watermarks bound the state kept for windows.
"""
