"""Counting and ranking building blocks.

* ``count_by`` is a plain grouped count: Spark plans a partial (map-side)
  aggregate before the shuffle, which absorbs hot keys.
* ``global_top_k`` keeps ``orderBy`` and ``limit`` adjacent so Spark plans a
  ``TakeOrderedAndProject`` (each task keeps k rows); positions are numbered over
  the k survivors only.
* ``top_k_per_group`` / ``dense_rank_cut`` compare a rank with a literal, which
  lets Spark insert a ``WindowGroupLimit`` before the shuffle so each group
  ships at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def global_top_k(df: DataFrame, k: int, order: Sequence[Column], position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order), numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    position: str = "position") -> DataFrame:
    """At most ``k`` rows per group, numbered 1..k in ``order`` (cut falls through ties)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w).cast("int")).where(F.col(position) <= k)


def dense_rank_cut(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int | None,
                   rank: str = "rank") -> DataFrame:
    """Dense rank within ``group``; with ``k`` set, only ranks 1..k are kept (ties all kept)."""
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn(rank, F.dense_rank().over(w).cast("int"))
    return out if k is None else out.where(F.col(rank) <= k)


def value_at_share(counts: DataFrame, groups: list[str], value: str, n: str, percent: int, width: int) -> DataFrame:
    """Per group, the least ``value`` that at least ``percent`` of the ``n`` do not exceed.

    A histogram of slots of ``width`` finds the slot that holds it, so only that slot's values are sorted.
    """
    slotted = counts.withColumn("_slot", F.floor(F.col(value) / F.lit(width)))
    slots = slotted.groupBy(*groups, "_slot").agg(F.sum(n).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*groups).orderBy("_slot"))
    reached = (slots.withColumn("_upto", upto).withColumn("_all", F.sum("_n").over(Window.partitionBy(*groups)))
               .withColumn("_below", F.col("_upto") - F.col("_n"))
               .where((F.col("_upto") * 100 >= F.col("_all") * percent) & (F.col("_below") * 100 < F.col("_all") * percent)))
    within = F.sum(n).over(Window.partitionBy(*groups).orderBy(value)) + F.col("_below")
    return (slotted.join(reached.select(*groups, "_slot", "_below", "_all"), [*groups, "_slot"])
            .withColumn("_upto", within).where(F.col("_upto") * 100 >= F.col("_all") * percent)
            .groupBy(*groups).agg(F.min(value).alias(value)))
