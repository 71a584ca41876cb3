"""Group-list parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_group_list(col: Column) -> Column:
    """Split a comma-separated group list into distinct, trimmed, non-empty names.

    NULL or empty input gives an empty array. Names are compared exactly.
    """
    parts = F.transform(F.split(F.coalesce(col, F.lit("")), ","), lambda s: F.trim(s))
    return F.array_distinct(F.filter(parts, lambda s: s != F.lit("")))
