"""Field extraction, safe number parsing and zero defaults for all-text tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^-?[0-9]+$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def whole_number(text, type_: str = "bigint") -> Column:
    """Trimmed text read as a whole number; anything else (or overflow) is null."""
    t = F.trim(_c(text))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(type_))


def as_decimal(text, precision: int = 18, scale: int = 2) -> Column:
    """Decimal text parsed exactly; null, empty or unparsable text is null."""
    return F.trim(_c(text)).try_cast(f"decimal({precision},{scale})")


def as_integer(text, type_: str = "bigint") -> Column:
    """Integer text; null, empty or unparsable text is null."""
    return F.trim(_c(text)).try_cast(type_)


def strip_one_trailing(text, sep: str) -> Column:
    """Remove one trailing separator, if present."""
    t = _c(text)
    return F.when(t.endswith(sep), F.substring(t, F.lit(1), F.length(t) - F.lit(len(sep)))).otherwise(t)


def regex_literal(text: str) -> str:
    """A Java regular expression matching ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_fields(text, sep: str) -> Column:
    """Split on a literal separator, keeping empty fields."""
    return F.split(_c(text), regex_literal(sep), -1)


def extract_fields(text, sep: str, spec: Sequence[tuple[str, int, str]]) -> list[Column]:
    """Pick fields by 0-based position, trim them and cast them.

    ``spec`` lists ``(name, position, type)``; a missing field is null, and a
    field that is not a whole number is null for integer types.
    """
    parts = split_fields(text, sep)
    cols = []
    for name, pos, type_ in spec:
        raw = F.trim(F.get(parts, pos))
        if type_ in ("int", "bigint", "smallint", "tinyint"):
            value = whole_number(raw, type_)
        elif type_ == "string":
            value = raw
        else:
            value = raw.try_cast(type_)
        cols.append(value.alias(name))
    return cols


def fill_zero(col, type_: str | None = None) -> Column:
    """Null becomes 0 of the column's type."""
    c = _c(col)
    return F.coalesce(c, F.lit(0).cast(type_) if type_ else F.lit(0))


def json_object_with_keys(text, schema: str, allowed_keys=None) -> tuple[Column, Column]:
    """Parse JSON text to a struct under ``schema`` and say whether it is good.

    Good means one valid JSON object; with ``allowed_keys`` its top-level keys
    must also be among them (unknown keys are otherwise ignored by parsing).
    ``schema`` must contain a ``_corrupt_record STRING`` field, which holds the
    text of records that fail to parse.
    """
    t = _c(text)
    parsed = F.from_json(t, schema, {"mode": "PERMISSIVE"})
    keys = F.json_object_keys(t)
    # Parsing stops at the end of the object.  Text with anything after it is caught as the only
    # element of a list or the only member of an object: it breaks or closes one of the two.
    alone = (F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1) \
        & (F.size(F.json_object_keys(F.concat(F.lit('{"v":'), t, F.lit("}")))) == 1)
    good = parsed.isNotNull() & parsed["_corrupt_record"].isNull() & keys.isNotNull() & alone
    if allowed_keys is not None:
        extra = F.array_except(keys, F.array(*[F.lit(k) for k in allowed_keys]))
        good = good & (F.size(extra) == 0)
    return parsed, F.coalesce(good, F.lit(False))


def parse_json_records(df, col: str, schema: str, allowed_keys=None):
    """Adds ``parsed`` (the struct) and ``is_good`` to rows holding JSON text;
    see :func:`json_object_with_keys`.  Keep ``is_good`` rows, and count or
    quarantine the others in the same pass that writes them."""
    parsed, good = json_object_with_keys(col, schema, allowed_keys)
    return df.withColumn("parsed", parsed).withColumn("is_good", good)
