"""DataFrame operators: relational, text, layout, and caller-supplied functions."""
