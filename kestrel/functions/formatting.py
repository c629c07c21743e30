"""Rows rendered as labelled text lines and as name-to-value maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def labelled_line(columns: Sequence[str], null: str = "null") -> Column:
    """``name: value, name: value`` with nulls written as ``null``."""
    parts = []
    for i, c in enumerate(columns):
        if i:
            parts.append(F.lit(", "))
        parts.append(F.lit(f"{c}: "))
        parts.append(F.coalesce(F.col(c).cast("string"), F.lit(null)))
    return F.concat(*parts)


def name_value_map(columns: Sequence[str]) -> Column:
    """A map from column names to their values as text; nulls stay null."""
    args = []
    for c in columns:
        args += [F.lit(c), F.col(c).cast("string")]
    return F.create_map(*args)


def format_rows(df, columns: Sequence[str], key: str | None = None):
    """Each row as a labelled ``line`` and a name-to-value map ``fields``."""
    keep = [key] if key else []
    return df.select(*keep, labelled_line(columns).alias("line"), name_value_map(columns).alias("fields"))
