"""Exact duplicates with a heavy-hitter split.

Texts are equal when they are identical after every run of white space is
replaced by one blank; of equal texts the smallest id stays.  A digest that a
large share of all rows carries would fill a single task, so:

1. Misra-Gries summaries, one per task, find every digest that could hold more
   than one row in ``SHARE``.
2. An aggregation with partial sums verifies them: exact size and winner.
3. The winners, at most ``2 * SHARE`` rows, are broadcast, and the copies they
   beat are settled on the map side.  All other digests take an ordinary shuffle
   in which no group is large.

Null text counts as empty.  Null ids sort last.  Rows that repeat an id and a
text are copies of each other too: one of them stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvasflow.llm.common import BLANKS, as_field, read_table, stored, whole_text

#: A key is frequent from one row in so many.
SHARE = 1000


def text_digest(text: str | Column) -> Column:
    """Lower-case hex SHA-256 of the text with each run of white space as one blank."""
    return F.sha2(F.regexp_replace(whole_text(text), BLANKS, " "), 256)


def merge_counts(keys: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Misra-Gries merge: add up equal keys, then subtract what the (size + 1)-th largest holds."""
    keys, where = np.unique(keys, return_inverse=True)
    counts = np.bincount(where, weights=counts, minlength=len(keys)).astype(np.int64)
    if len(keys) > size:
        counts = counts - np.partition(counts, -size - 1)[-size - 1]
        keys, counts = keys[counts > 0], counts[counts > 0]
    return keys, counts


def _summaries(size: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False)
            keys, counts = merge_counts(np.concatenate([keys, new]),
                                        np.concatenate([counts, np.ones(len(new), np.int64)]), size)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["h", "n"])

    return summarise


def frequent_keys(rows: DataFrame, key: str, doc_id: str, share: int = SHARE) -> DataFrame:
    """(heavy_key, heavy_keep, heavy_size) for every key held by at least one row in ``share``.

    ``rows`` is read twice and should be a stored table.  A summary undercounts
    a key by at most total / (2 * share), so the cut at that value misses no
    frequent key and passes at most ``2 * share`` hashes.
    """
    hashed = rows.select(F.xxhash64(key).alias("h"))
    least = rows.count() / (2 * share)
    found = (hashed.mapInArrow(_summaries(2 * share), "h long, n long")
             .groupBy("h").agg(F.sum("n").alias("n")).where(F.col("n") >= F.lit(max(least, 2.0))).select("h"))
    winners = (rows.select(F.col(key).alias("heavy_key"), F.col(doc_id).alias("_id"), F.xxhash64(key).alias("h"))
               .join(F.broadcast(found), "h")
               .groupBy("heavy_key").agg(F.min("_id").alias("heavy_keep"), F.count(F.lit(1)).alias("heavy_size")))
    return stored(winners, "frequent-keys")


def _settle(rows: DataFrame, key: str, doc_id: str) -> DataFrame:
    group = Window.partitionBy(key)
    place = F.row_number().over(group.orderBy(F.col(doc_id).asc_nulls_last()))
    return (rows.withColumn("keep_id", F.min(doc_id).over(group))
            .withColumn("group_size", F.coalesce("heavy_size", F.count(F.lit(1)).over(group)))
            .withColumn("kept", place == 1))


def mark_copies(rows: DataFrame, key: str, doc_id: str, share: int = SHARE) -> DataFrame:
    """Every row with ``keep_id``, ``group_size`` and ``kept`` for its ``key``; null keys are equal.

    ``rows`` should be a narrow stored table, as it is read several times.
    """
    heavy = frequent_keys(rows, key, doc_id, share)
    joined = rows.join(F.broadcast(heavy), F.col(key).eqNullSafe(F.col("heavy_key")), "left")
    beaten = F.col("heavy_size").isNotNull() & ~F.col(doc_id).eqNullSafe(F.col("heavy_keep"))
    settled = _settle(joined.where(~beaten), key, doc_id)
    copies = (joined.where(beaten).withColumn("keep_id", F.col("heavy_keep"))
              .withColumn("group_size", F.col("heavy_size")).withColumn("kept", F.lit(False)))
    return settled.unionByName(copies).drop("heavy_key", "heavy_keep", "heavy_size")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", share: int = SHARE) -> DataFrame:
    """``docs`` with all its columns, without the rows whose text an earlier id already has."""
    rows = as_field(docs).withColumn("digest", text_digest(F.col(f"doc.`{text}`"))).withColumn("id", F.col(f"doc.`{doc_id}`"))
    heavy = frequent_keys(stored(rows.select("id", "digest"), "digests"), "digest", "id", share)
    joined = rows.join(F.broadcast(heavy), F.col("digest") == F.col("heavy_key"), "left")
    left = joined.where(F.col("heavy_size").isNull() | F.col("id").eqNullSafe(F.col("heavy_keep")))
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last()))
    return left.withColumn("place", place).where("place = 1").select("doc.*")


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: the id that stays for its text, the group's size, and whether this row stays."""
    docs = read_table(spark, folder, "documents")
    digests = stored(docs.select("doc_id", text_digest("text").alias("text_sha256")), "text-digests")
    return mark_copies(digests, "text_sha256", "doc_id").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
