"""Text helpers: Unicode-aware trimming and the normalized name key."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_OUTER_SPACE = r"(?U)^\s+|\s+$"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def is_blank(c: Column) -> Column:
    """True when the text is empty after trimming white space (NULL stays NULL)."""
    return trim_ws(c) == F.lit("")


def name_key_text(name: str | None) -> str | None:
    """NFKC normalization, full case folding, then trimmed and collapsed white space."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


@F.pandas_udf(StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(name_key_text, na_action="ignore")


def name_key(c: Column) -> Column:
    """The name key of a product name; equal keys mean names equal up to case, width and spacing.

    Spark has no NFKC normalization or full case folding, so this one step runs as an
    Arrow-batched pandas UDF.
    """
    return _name_key_udf(c)


def trigrams(column: str) -> Column:
    """The distinct character 3-grams of a text column (empty for texts shorter than three)."""
    return F.expr(
        f"CASE WHEN length({column}) < 3 THEN CAST(array() AS array<string>) "
        f"ELSE array_distinct(transform(sequence(1, length({column}) - 2), i -> substring({column}, i, 3))) END"
    )
