"""Money aggregates. Amounts are BIGINT minor units, so sums are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(c: Column | str) -> Column:
    """Sum where nulls add nothing and a group of only nulls gives 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0).cast("bigint"))
