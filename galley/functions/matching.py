"""Text as it is compared when looking for the same person."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def comparable(name: str) -> Column:
    """A text column without surrounding white space, in lower case; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+\z", "")), F.lit(""))
