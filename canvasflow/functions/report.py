"""Plain-text report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def report_line(key: Column | str, count: Column | str) -> Column:
    """``key,count`` without quoting; null when the key is null (``concat`` keeps the null)."""
    k = F.col(key) if isinstance(key, str) else key
    n = F.col(count) if isinstance(count, str) else count
    return F.concat(k, F.lit(","), n.cast("string"))
