"""Column expressions shared by the jobs: validity checks, numeric parsing and
header-name cleaning.  All of them are built-in Spark expressions, so they run
inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Plain decimal number: optional sign, digits, optional '.' fraction; no
# exponent, no thousands separator, no decimal comma.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col_of(name: str) -> Column:
    """A column reference that tolerates spaces and dots in the name."""
    return F.col(f"`{name}`")


def is_missing(c: Column) -> Column:
    """True when a value is null or NaN (NaN only exists for floating types)."""
    return c.isNull() | F.isnan(c)


def all_present(names: Iterable[str]) -> Column:
    """True when none of the named columns is null or NaN."""
    cond = F.lit(True)
    for name in names:
        cond = cond & ~is_missing(col_of(name).cast("double"))
    return cond


def any_missing(names: Iterable[str]) -> Column:
    return ~all_present(names)


def clean_name(c: Column) -> Column:
    """Clean a raw header name: drop every double quote, trim, lower-case and
    join inner runs of spaces with one underscore."""
    stripped = F.lower(F.trim(F.regexp_replace(c, '"', "")))
    return F.regexp_replace(stripped, r"\s+", "_")


def clean_name_text(name: str) -> str:
    """The same cleaning as :func:`clean_name`, for a Python string."""
    return re.sub(r"\s+", "_", name.replace('"', "").strip(" ").lower(), flags=re.ASCII)


def feature_columns(
    df: DataFrame,
    label: str | None = None,
    exclude: Sequence[str] = (),
    numeric_only: bool = True,
) -> list[str]:
    """Choose feature columns by exclusion, keeping the table's column order.

    The label, any excluded name, and (by default) every non-numeric column
    such as ids-as-text, free text and timestamps are left out.
    """
    skip = set(exclude) | ({label} if label else set())
    out = []
    for field in df.schema.fields:
        if field.name in skip:
            continue
        if numeric_only and not isinstance(field.dataType, T.NumericType):
            continue
        out.append(field.name)
    return out
