"""Quality rules as a ledger of bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit for each rule; a policy is a named, versioned set of bits,
so applying another policy, or asking what each rule alone costs, reads the
ledger and never the texts.

Everything runs as built-in expressions in one pass without a shuffle.  Null text
is empty; a text without words fails ``too_short`` only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvasflow.llm.common import BLANKS, read_table, whole_text

WINDOW_WORDS = 5

#: Rule -> condition on the measurements under which a document fails.  The order gives the bits.
RULES: dict[str, str] = {
    "too_short": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > word_chars",
}

#: Versions of the policy: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_short", "repeated_words"),
    "v1": ("too_short", "repeated_words", "symbols", "repeated_lines", "capitals"),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_windows(hashes: Column) -> Column:
    """Sorted positions of the windows whose hash occurs more than once."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(placed, lambda p: F.array_sort(F.transform(
        F.filter(p, lambda w, k: (F.get(p, k - 1)["h"] == w["h"]) | (F.get(p, k + 1)["h"] == w["h"])),
        lambda w: w["i"])))


def _covered(starts: Column, width: int) -> Column:
    """How many words lie in windows of ``width`` words with these sorted starts."""
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + s + width - F.greatest(a["end"], s)).alias("n"), (s + width).alias("end")),
        lambda a: a["n"])


def repeated_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """Words in windows of ``width`` words that occur twice or more in the text, the first included."""
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashed, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - width), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)])))
    counted = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w),
                                            _covered(_repeated_windows(w), width)).otherwise(0))
    return F.when(F.size(words) > width, counted).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``measures``: a struct of all that the rules look at."""
    whole = whole_text(f"`{text}`")
    words = F.filter(F.split(whole, BLANKS), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def removed(characters: str) -> Column:
        return F.length(whole) - F.length(F.translate(whole, characters, ""))

    measures = let(words, lambda w: let(lines, lambda ls: F.struct(
        F.size(w).cast("long").alias("n_words"),
        (F.length(whole) - removed(" \t\n\x0b\x0c\r")).cast("long").alias("word_chars"),
        removed("#*$%&|<>").cast("long").alias("n_symbols"),
        F.size(ls).cast("long").alias("n_lines"),
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        F.regexp_count(whole, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))))
    return docs.withColumn("measures", measures)


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def failures() -> Column:
    """The bits of the rules that a row of measurements fails."""
    failed = F.lit(0)
    for bit, condition in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(F.expr(condition), 1 << bit).otherwise(0))
    return failed


def ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, all measurements and the bits of the rules that it fails."""
    measured = measure(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")))
    return measured.select("doc_id", "measures.*").withColumn("failed", failures())


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """(rule, rejected, only_this): documents that each rule rejects, and those it alone rejects.

    Aggregates the ledger to one row for each pattern of bits first.
    """
    of_policy = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits")).agg(
        F.count(F.lit(1)).alias("n"))
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit"))
                               for r in POLICIES[policy]]))
    fails = F.col("r.bit").bitwiseAND(F.col("bits")) != 0
    return (of_policy.select("bits", "n", each.alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(fails, F.col("n")).otherwise(0)).alias("rejected"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this")))


def keep_passing(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """``docs`` with all its columns, without the documents that the policy rejects."""
    names = [f.name for f in measure(docs.select(text), text).schema["measures"].dataType]
    measured = measure(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                                   F.col(f"`{text}`").alias("text")))
    flat = measured.select("row", *[F.col(f"measures.{n}").alias(n) for n in names])
    return flat.withColumn("failed", failures()).where(passes(policy)).select("row.*")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    rows = ledger(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed")
