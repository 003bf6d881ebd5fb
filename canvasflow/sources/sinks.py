"""Writers.  Every sink replaces its target as a whole, so a rerun after a stop
leaves no partial or doubled output (Spark's file commit protocol writes to a
staging folder and publishes on job commit)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Long random ids take most of a log's room; zstd stores their letters in six bits each, snappy in eight.
PARQUET_CODEC = "zstd"


def write_text_lines(df: DataFrame, path: str, line: str = "line", order: list[str] | None = None) -> None:
    """One line per row, no header, in ``order`` across the part files; replaces ``path``."""
    out = df.orderBy(*order) if order else df
    out.select(F.col(line)).write.mode("overwrite").text(path)


def write_headed_csv(df: DataFrame, path: str, order: list | None = None) -> None:
    """Headed CSV under ``path``, ordered when ``order`` is given; replaces ``path``.

    A global sort range-partitions the rows, so part files are in order and
    together form the ordered table without funnelling it through one task.
    """
    out = df.orderBy(*order) if order else df
    (out.write.mode("overwrite").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Columnar table, optionally partitioned (a null key gets its own default partition)."""
    writer = df.write.mode("overwrite").option("compression", PARQUET_CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_per_date(df: DataFrame, path: str, date_col: str = "date") -> None:
    """One output folder per date (``date=yyyy-MM-dd``) under ``path``; replaces the whole run's output.

    Rows of one date go to one task unless they are many.
    """
    df.hint("rebalance", date_col).write.mode("overwrite").partitionBy(date_col).parquet(path)
