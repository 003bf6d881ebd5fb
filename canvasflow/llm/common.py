"""Helpers shared by the corpus operators: tables, stored steps and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvasflow.session import scratch_path

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
#: ``bytes.split()`` splits UTF-8 text at exactly these bytes.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder, and read from there.

    Cuts the lineage: a lost executor costs later steps only a re-read.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str, purpose: str) -> DataFrame:
    """``df`` stored with a column ``name`` that tells its rows apart, whatever ids they have."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()), purpose)


def as_field(docs: DataFrame, name: str = "doc") -> DataFrame:
    """``docs`` as one struct column, so that none of its columns can clash with added ones."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(name))


def whole_text(text: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def running_total(df: DataFrame, value: str, order: list[Column], groups: list[str], name: str,
                  purpose: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before this one within its group.

    ``order`` must be a total order within a group.  Rows are range-sorted by
    (groups, order), so a group of any size spreads over many tasks; each range
    is summed on its own and then shifted by the sum of the ranges before it.
    """
    ranged = stored(
        df.repartitionByRange(*[F.col(g) for g in groups], *order).withColumn("_range", F.spark_partition_id()),
        purpose)
    within = Window.partitionBy("_range", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range", *groups).agg(F.sum(value).alias("_sum"))
    shifts = sums.select("_range", *groups, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_shift"))
    shifts = shifts.select(F.col("_range").alias("_r"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
                           "_shift")
    same = F.col("_range") == F.col("_r")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    summed = ranged.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return (summed.join(shifts, same)
            .withColumn(name, F.col("_within") + F.col("_shift"))
            .drop("_range", "_within", "_r", "_shift", *[f"_g{i}" for i in range(len(groups))]))
