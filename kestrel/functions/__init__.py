"""Column expressions: dates and periods, parsing and defaults, formatting, tokens.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Time functions read and render instants in the session time
zone; :func:`kestrel.session.build_session` pins it to UTC.
"""
