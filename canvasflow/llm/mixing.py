"""Mixing sources to target weights.

Every document gets a hash-random key.  Documents are range-sorted by key within
their source, distributed running totals give each one its place, and each
source is cut where its budget ends; a budget above the source's size repeats
the source in whole epochs first.  The cut falls inside one document of each
source: ``taken`` counts its words up to the exact budget, and ``copies`` rounds
that to whole documents for writing the mix out.

Null sources form one source; null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvasflow.llm.common import WORD, as_field, numbered, read_table, running_total, stored, whole_text

#: A source may be repeated up to so many times.
MAX_EPOCHS = 3


def targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """(source, source_size, target) from one row per source.

    Sources in code-point order, null last, get the weights in turn.  Together
    the targets equal the sum of all sizes.  No target exceeds ``max_epochs``
    times its source; what is above is shared out among the others by weight.
    That ends at target = min(cap, level * weight) with one level for all, which
    running totals over the sources in order of cap / weight find.
    """
    ordered = running_total(sizes.withColumn("_one", F.lit(1)).withColumn("_null", F.col("source").isNull()), "_one",
                            [F.col("_null"), F.col("source")], [], "_rank", "source-ranks")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    caps = (ordered.withColumn("_w", F.element_at(turn, (F.col("_rank") % len(weights) + 1).cast("int")))
            .withColumn("_cap", F.col("source_size").cast("double") * max_epochs)
            .withColumn("_full", F.col("_cap") / F.col("_w")).drop("_one", "_null"))
    caps = stored(caps, "source-caps")
    whole = caps.agg(F.sum("source_size"), F.sum("_w")).first()
    if not whole[0]:
        return caps.select("source", "source_size", F.lit(0.0).alias("target"))
    by_level = [F.col("_full"), F.col("_rank")]
    below = running_total(caps, "_cap", by_level, [], "_caps_below", "caps-below")
    below = running_total(below, "_w", by_level, [], "_w_below", "weights-below")
    level = (F.lit(float(whole[0])) - F.col("_caps_below")) / (F.lit(float(whole[1])) - F.col("_w_below"))
    # The first source that the level does not fill: every one before it is at its cap.
    reached = below.where(level <= F.col("_full")).agg(F.min_by(level, F.struct("_full", "_rank"))).first()[0]
    target = F.least(F.col("_cap"), F.lit(reached) * F.col("_w")) if reached is not None else F.col("_cap")
    return caps.select("source", "source_size", target.alias("target"))


def word_count(text: str | Column) -> Column:
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def plan_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, copies) for every document.

    ``taken`` is how many words the mix takes of the document, repeats counted,
    ``copies`` how many times the whole document goes into the written mix.
    """
    return _plan(docs, doc_id, text, source, weights, max_epochs, seed, [])


def _plan(docs: DataFrame, doc_id: str, text: str, source: str, weights: tuple[int, ...], max_epochs: int, seed: int,
          row: list[str]) -> DataFrame:
    """The plan, with the columns ``row`` of ``docs`` that tell equal ids apart."""
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"), *row)
    sized = stored(sized.withColumn("_key", F.xxhash64(F.lit(seed), "doc_id")), "document-sizes")
    sums = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    placed = running_total(sized, "size", [F.col("_key"), F.col("doc_id"), F.col("size"), *map(F.col, row)], ["source"],
                           "_before", "mix-order")
    # Spark broadcasts the targets only if their stored table is small.
    goals = stored(targets(sums, weights, max_epochs).withColumnRenamed("source", "_source"), "source-targets")
    joined = placed.join(goals, F.col("source").eqNullSafe(F.col("_source")))
    budget = F.round("target").cast("long")
    epochs = F.floor(budget / F.greatest(F.col("source_size"), F.lit(1)))
    last = F.greatest(F.lit(0), F.least(F.col("size"), budget - epochs * F.col("source_size") - F.col("_before")))
    return joined.select(
        "doc_id", "source", "size", "source_size", "target", (epochs * F.col("size") + last).alias("taken"),
        (epochs + (last * 2 > F.col("size")).cast("long")).cast("int").alias("copies"), *row)


def mixed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
          weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """The mix itself: ``docs`` with all its columns, each row as often as its source's budget asks."""
    rows = numbered(as_field(docs), "row", "numbered-documents")
    sized = rows.select("row", *[F.col(f"doc.`{c}`").alias(n) for n, c in (("id", doc_id), ("text", text), ("source", source))])
    copies = _plan(sized, "id", "text", "source", weights, max_epochs, seed, ["row"]).where("copies > 0").select("row", "copies")
    return (rows.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc.*"))


def run_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the weighted mix takes of every document."""
    mix = plan_mix(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
