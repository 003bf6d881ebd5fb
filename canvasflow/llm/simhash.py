"""SimHash near-duplicates, with candidates from pigeonring chains.

A document's fingerprint is the bitwise majority over the XXH64 hashes of its
word shingles.  Fingerprints link when at most ``MAX_BITS`` bits differ, and
documents that chains of links connect form one group.

Two linked fingerprints cut into five segments on a ring share at most four
differing bits, so some segment starts a chain whose running count of
differences stays within the proportional budget everywhere: 0 bits in the first
segment, at most 1 in the first two, 2 in three, 3 in four.  The index stores,
for every start, the first segment with two of the four halves of the next two
segments that such a chain must leave unchanged.  Candidates that share an index
key are pruned by the chain's budgets before the full Hamming check.

Equal fingerprints are one node of the search, however many documents share it.
A document without words has fingerprint zero and links like any other; null text
has no words.  Documents with a null id get their group's component but never
name one.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvasflow.llm.common import as_field, numbered, read_table, stored
from canvasflow.llm.exact_dedup import mark_copies
from canvasflow.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: More fingerprints than this under one key are linked through the values between them, not pair by pair.
DENSE = 4000

#: Bits of the five segments, most significant first.
SEGMENTS = (13, 13, 13, 13, 12)
#: Pairs of unchanged halves among (first, second) of the next segment and (third, fourth) of the one after.
HALF_PAIRS = ((0, 1), (0, 2), (0, 3), (1, 2), (1, 3))

_BIT_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_COLUMN = np.arange(8) * 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint of one text; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, count = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = list(accumulate(words, lambda end, word: end + 1 + len(word), initial=-1))
    last = ends[min(shingle_words, len(words)):]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a + 1:b], HASH_SEED) for a, b in zip(ends, last)), "<u8", count)
    byte_counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_COLUMN).ravel(), minlength=2048)
    ones = byte_counts.reshape(8, 256) @ _BIT_OF_BYTE
    return int.from_bytes(np.packbits(ones.ravel() * 2 > count, bitorder="little").tobytes(), "little")


def fingerprints(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit column."""

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return of_batch(text)


def _bits(start: int, width: int) -> Column:
    """``width`` bits of ``fp`` from bit ``start``, counted from the most significant."""
    return F.shiftrightunsigned("fp", 64 - start - width).bitwiseAND(F.lit((1 << width) - 1))


def _ring() -> list[tuple[int, int]]:
    starts = list(accumulate(SEGMENTS, initial=0))[:-1]
    return list(zip(starts, SEGMENTS))


def chain_keys() -> Column:
    """Array of index keys: one for each start on the ring and pair of unchanged halves."""
    ring, keys = _ring(), []
    for i, (start, width) in enumerate(ring):
        halves = []
        for at, size in (ring[(i + 1) % 5], ring[(i + 2) % 5]):
            halves += [(at, size // 2), (at + size // 2, size - size // 2)]
        for j, (a, b) in enumerate(HALF_PAIRS):
            packed = F.lit(i * len(HALF_PAIRS) + j).cast("long")
            for at, size in ((start, width), halves[a], halves[b]):
                packed = F.shiftleft(packed, size).bitwiseOR(_bits(at, size))
            keys.append(packed)
    return F.array(*keys)


def _chain_fits(difference: Column, start: Column, max_bits: int) -> Column:
    """Whether the chain from segment ``start`` keeps every running count of differing bits within its budget."""
    masks = [((1 << width) - 1) << (64 - at - width) for at, width in _ring()]
    fits = F.lit(False)
    for first in range(5):
        chain, within = 0, F.lit(True)
        for length in range(1, 5):
            chain |= masks[(first + length - 1) % 5]
            signed = chain - (1 << 64) if chain >> 63 else chain
            within = within & (F.bit_count(difference.bitwiseAND(F.lit(signed))) <= length * max_bits // 5)
        fits = F.when(start == first, within).otherwise(fits)
    return fits


def _around(nodes: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst): links that connect all of ``nodes(id, fp)`` that chains of links connect, in proportion to their number.

    Two linked fingerprints have a value between them that differs from one in at most half of the
    bits allowed, from the other in at most the rest.  All fingerprints around such a value link to
    the first of the nearer ones; few can lie around one value.
    """
    first, second = F.col("i"), F.col("j")  # 64 leaves the fingerprint as it is
    flips = (first < 64).cast("int") + (second < 64).cast("int")
    around = (nodes.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(64))))
              .withColumn("j", F.explode(F.sequence(F.least(first + 1, F.lit(64)), F.lit(64))))
              .where(flips <= (max_bits + 1) // 2)
              .select("id", (flips <= max_bits // 2).alias("near"),
                      F.expr("fp ^ if(i < 64, shiftleft(1L, i), 0L) ^ if(j < 64, shiftleft(1L, j), 0L)").alias("value")))
    stars = around.groupBy("value").agg(F.min(F.when(F.col("near"), F.col("id"))).alias("centre"), F.collect_set("id").alias("ids"))
    return (stars.where(F.size("ids") > 1).select("centre", F.explode("ids").alias("id")).where(F.col("centre") != F.col("id"))
            .select(F.least("centre", "id").alias("src"), F.greatest("centre", "id").alias("dst")))


def links(nodes: DataFrame, max_bits: int = MAX_BITS, dense: int = DENSE) -> DataFrame:
    """(src, dst) for the distinct fingerprints ``nodes(id, fp)`` at most ``max_bits`` apart.

    The index is exact for up to four differing bits.  Where more than ``dense`` fingerprints share
    a key, only as many links are returned as connect them.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the index finds fingerprints up to {MAX_BITS} bits apart, not {max_bits}")
    index = stored(nodes.select("id", "fp", F.posexplode(chain_keys()).alias("entry", "key")), "fingerprint-index")
    crowded = stored(index.groupBy("key").count().where(F.col("count") > dense).select("key"), "crowded-keys")
    stars = None
    if not crowded.isEmpty():
        stars = _around(index.join(crowded, "key", "left_semi").select("id", "fp").distinct(), max_bits)
        index = index.join(crowded, "key", "left_anti")
    left = index.select("key", "entry", F.col("id").alias("src"), F.col("fp").alias("a"))
    right = index.select("key", F.col("id").alias("dst"), F.col("fp").alias("b"))
    difference = F.col("a").bitwiseXOR(F.col("b"))
    start = F.floor(F.col("entry") / len(HALF_PAIRS))
    found = (left.join(right, "key").where(F.col("src") < F.col("dst"))
             .where(_chain_fits(difference, start, max_bits))
             .where(F.bit_count(difference) <= max_bits).select("src", "dst"))
    return (found if stars is None else found.union(stars)).distinct()


def _grouped(printed: DataFrame, max_bits: int) -> DataFrame:
    """The stored rows ``printed(doc_id, fp, ...)`` with ``component_id`` and ``stays``, true for one row of each group."""
    marked = stored(mark_copies(printed, "fp", "doc_id"), "same-fingerprint")
    nodes = marked.where("kept").select(F.col("fp").alias("id"), "fp", "keep_id")
    edges = stored(links(nodes, max_bits), "fingerprint-links")
    linked = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    components = stored(connected_components(linked, edges).join(nodes, "id").select("id", "component", "keep_id"),
                        "fingerprint-components")
    first = F.min(F.struct(F.col("keep_id").isNull(), "keep_id", "id")).alias("first")
    firsts = stored(components.groupBy("component").agg(first), "first-of-components")
    named = components.join(firsts, "component").select(
        F.col("id").alias("_fp"), F.col("first.keep_id").alias("_component"),
        (F.col("first.id") == F.col("id")).alias("_first"))
    return (marked.join(named, marked["fp"] == named["_fp"], "left")
            .withColumn("component_id", F.coalesce("_component", "keep_id"))
            .withColumn("stays", F.col("kept") & F.coalesce("_first", F.lit(True))))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id): every row's fingerprint in hex and its group's smallest id."""
    printed = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle_words).alias("fp")),
                     "fingerprints")
    return _grouped(printed, max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with all its columns, one row for each group: the one with the smallest id.

    Every row is judged by its own text, also where ids are null or repeated.
    """
    rows = numbered(as_field(docs), "row", "numbered-documents")
    printed = stored(rows.select("row", F.col(f"doc.`{doc_id}`").alias("doc_id"),
                                 fingerprints(F.col(f"doc.`{text}`"), shingle_words).alias("fp")), "fingerprints")
    gone = _grouped(printed, max_bits).where(~F.col("stays")).select("row")
    return rows.join(gone, "row", "left_anti").select("doc.*")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
