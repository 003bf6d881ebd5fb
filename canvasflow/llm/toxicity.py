"""Toxicity by maximum-scoring segments.

Each word has a score: its log-odds between toxic and clean text under an
informative Dirichlet prior, if these are significant, and a small loss
otherwise.  One linear scan finds every maximal segment of a text, so a toxic
passage stands out however long the rest is.  The best segments of clean texts
follow an extreme-value distribution whose location grows with the logarithm of
the length; fitted on texts that the word scores have not seen, it turns a
segment's score into the chance that a clean text holds one like it.  The
logarithms of these chances, summed over the text's segments, give the
document's score by a logistic curve.

Evidence for a word counts its distinct contexts (the words beside it), so
copies of one text count once.  A word without a score of its own takes that of
its longest known beginning, which catches new endings of a known stem.

The word table is learned from at most ``MAX_LABELLED`` labelled documents, those
with the smallest hashes of their ids; their number bounds its size.  Only the text enters the score.  Null and
empty texts get the score of a text without any toxic word.  Without toxic or
without clean labels, all scores are 0.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvasflow.llm.common import read_table, stored, whole_text

MAX_LABELLED = 20_000
#: Contexts that the prior spreads over the words by their share of all.
PRIOR_CONTEXTS = 1000.0
TOXIC_FROM = 0.7

#: Lengths of the beginnings that stand in for unknown words, longest first.
STEMS = (6, 5, 4)
#: Log-odds in standard errors that a word needs, and a beginning.
WORD_Z, STEM_Z = 3.0, 5.0
#: Log-odds, less one standard error, that a word needs besides; common words can be significant with less.
LEAST_GAIN = 1.5
#: What a word without evidence takes from a segment.
LOSS = 0.5

_WORD = re.compile(r"\w+")


def maximal_segments(scores: list[tuple[int, float]], loss: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, last, score) of a text in which words lose ``loss``.

    ``scores`` has the position and the gain of each word that differs from that,
    in order.  Linear in their number: each stacked segment keeps the total before
    it and after it, and joins an earlier one when that makes a higher score.
    """
    stack: list[tuple[int, int, float, float]] = []
    total, last = 0.0, -1
    for at, gain in scores:
        before = total - loss * (at - last - 1)
        total, last = before + gain, at
        segment = (at, at, before, total)
        while stack:
            under = len(stack) - 1
            while under >= 0 and stack[under][2] >= segment[2]:
                under -= 1
            if under < 0 or stack[under][3] >= segment[3]:
                break
            segment = (stack[under][0], at, stack[under][2], total)
            del stack[under:]
        stack.append(segment)
    return [(a, b, high - low) for a, b, low, high in stack]


class _Gains(dict):
    """Gain of each word, worked out when first asked for; 0 without evidence."""

    def __init__(self, words: dict[str, float], stems: dict[str, float], most: int = 500_000):
        super().__init__()
        self.words, self.stems, self.most = words, stems, most

    def __missing__(self, word: str) -> float:
        if len(self) >= self.most:
            self.clear()
        gain = self.words.get(word)
        if gain is None:
            gain = next((self.stems[word[:n]] for n in STEMS if len(word) > n and word[:n] in self.stems), 0.0)
        self[word] = gain
        return gain


@dataclass
class ToxicityModel:
    """Word gains with the extreme-value distribution of clean texts.

    A clean text of n words holds a segment of score s or more with the chance
    1 - exp(-rate * n * exp(-decay * s)).
    """

    words: dict[str, float]
    stems: dict[str, float]
    toxic_share: float
    rate: float = 1e-6
    decay: float = 1.0
    curve: tuple[float, float] = (0.0, 1.0)
    _gains: _Gains | None = field(default=None, repr=False)

    def segments(self, text: str) -> tuple[list[tuple[int, int, float]], int]:
        """Maximal segments by word position, and the number of words."""
        if self._gains is None:
            self._gains = _Gains(self.words, self.stems)
        gains = [self._gains[w] for w in _WORD.findall(text.lower())]
        return maximal_segments([(i, g) for i, g in enumerate(gains) if g], LOSS), len(gains)

    def chance(self, score: float, words: int) -> float:
        return -math.expm1(-self.rate * words * math.exp(-self.decay * score))

    def score(self, text: str) -> float:
        """Between 0 and 1: how likely the text is toxic."""
        if not self.toxic_share:
            return 0.0
        found, words = self.segments(text)
        return float(self.curve_at(self.evidence([s for *_, s in found], words)))

    def evidence(self, scores: Iterable[float], words: int) -> float:
        """Sum over all segments of minus the logarithm of their chance; 0 without any, 50 at most."""
        return min(sum(-math.log(max(self.chance(s, words), 1e-20)) for s in scores), 50.0)

    def curve_at(self, evidence: float | np.ndarray) -> float | np.ndarray:
        return 1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * evidence)))

    def passages(self, text: str, most_chance: float = 0.01) -> list[tuple[int, int, float]]:
        """(start, end, score) in characters of every significant passage."""
        found, words = self.segments(text)
        kept = [s for s in found if self.chance(s[2], words) <= most_chance]
        spans = [m.span() for m in _WORD.finditer(text.lower())] if kept else []
        return [(spans[a][0], spans[b][1], score) for a, b, score in kept]

    def calibrate(self, segments: list[np.ndarray], words: np.ndarray, toxic: np.ndarray) -> None:
        """Fits the distribution to all segments of the clean texts, then the curve to all texts.

        One more segment at the decay that log-odds have by theory, which is also
        the steepest allowed, keeps the distribution finite when clean texts hold
        none.  The curve is drawn towards the one that takes the chance at its word.
        """
        clean = np.concatenate([np.empty(0), *[s for s, t in zip(segments, toxic) if not t]])
        least = float(clean.min()) if len(clean) else LEAST_GAIN
        self.decay = min(1.0, (len(clean) + 1) / (float((clean - least).sum()) + 1))
        self.rate = (len(clean) + 1) * math.exp(self.decay * least) / max(int(words[toxic == 0].sum()), 1)
        usual = np.array([math.log(self.toxic_share / (1 - self.toxic_share)), 1.0])
        x = np.array([[1.0, self.evidence(s, int(n))] for s, n in zip(segments, words)])
        curve = usual.copy()
        for _ in range(50 if len(x) else 0):
            self.curve = tuple(curve)
            p = self.curve_at(x[:, 1])
            slope = x.T @ (toxic - p) - (curve - usual)
            bend = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2)
            curve = curve + np.clip(np.linalg.solve(bend, slope), -1, 1)
        self.curve = (float(curve[0]), max(float(curve[1]), 0.0))


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of the labelled texts with a hash of the words beside it."""
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = _WORD.findall(text.lower())
            beside = [xxhash.xxh3_64_intdigest(f"{a} {b}") >> 1 for a, b in zip(["", *words], [*words[1:], ""])]
            seen = set(zip(words, beside))
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w for w, _ in seen], pa.string()), pa.array([b for _, b in seen], pa.int64()),
                     pa.array([toxic] * len(seen), pa.int32())], names=["word", "beside", "toxic"])


def word_gains(counts: DataFrame, key: str, totals: tuple[int, int], z: float) -> dict[str, float]:
    """Gains of the keys whose log-odds, less one standard error, speak for toxic text.

    ``totals`` are the toxic and clean contexts of all words.  The prior gives each key half a context
    and its part of ``PRIOR_CONTEXTS``, and both classes the sum of that.
    """
    part = PRIOR_CONTEXTS / float(sum(totals))
    keys, contexts = counts.agg(F.count("*"), F.coalesce(F.sum(F.col("toxic") + F.col("clean")), F.lit(0))).first()
    mass = 0.5 * keys + part * contexts
    prior = 0.5 + part * (F.col("toxic") + F.col("clean"))
    toxic, clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(toxic / clean) + math.log((totals[1] + mass) / (totals[0] + mass))
    error = F.sqrt(1 / toxic + 1 / clean)
    found = (counts.select(key, odds.alias("odds"), error.alias("error"))
             .where((F.col("odds") > z * F.col("error")) & (F.col("odds") - F.col("error") >= LEAST_GAIN)).toPandas())
    return dict(zip(found[key], (found["odds"] - found["error"]).astype(float)))


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
          max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """The model from the labelled documents; a quarter of them only calibrates it."""
    known = (labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_doc"), F.col(label).alias("_toxic"))
             .withColumn("_order", F.xxhash64("_doc")).orderBy("_order", "_doc", "_toxic").limit(max_labelled))
    texts = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    sample = stored(
        texts.join(F.broadcast(known), F.col("id") == F.col("_doc"))
        .select(whole_text("text").alias("text"), F.col("_toxic").cast("int").alias("toxic"),
                (F.pmod("_order", F.lit(4)) == 0).alias("calibrates")), "toxicity-sample")
    shares = sample.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not shares[1] or shares[1] == shares[0]:
        return ToxicityModel({}, {}, 0.0)
    contexts = sample.where(~F.col("calibrates")).select("text", "toxic").mapInArrow(
        _contexts, "word string, beside long, toxic int")
    counts = stored(contexts.distinct().groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")), "word-contexts")
    sums = counts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("clean"), F.lit(0))).first()
    words = word_gains(counts, "word", tuple(sums), WORD_Z)
    stems: dict[str, float] = {}
    for size in STEMS:
        by_stem = (counts.where(F.length("word") > size).groupBy(F.substring("word", 1, size).alias("stem"))
                   .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
        stems |= word_gains(by_stem, "stem", tuple(sums), STEM_Z)
    model = ToxicityModel(words, stems, shares[1] / shares[0])

    @F.pandas_udf("struct<scores: array<double>, words: long>")
    def segments(texts: pd.Series) -> pd.DataFrame:
        found = [model.segments(t) for t in texts]
        return pd.DataFrame({"scores": [[s for *_, s in segments] for segments, _ in found],
                             "words": [n for _, n in found]})

    unseen = sample.where("calibrates").select(segments("text").alias("s"), "toxic").select("s.*", "toxic").toPandas()
    model.calibrate([np.array(s, float) for s in unseen["scores"]], unseen["words"].to_numpy(),
                    unseen["toxic"].to_numpy())
    return model


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    @F.pandas_udf("double")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return of_batches(whole_text(text))


def toxic_passages(text: str | Column, model: ToxicityModel) -> Column:
    """Array of (start, end, score) of every significant passage, in characters."""

    @F.pandas_udf("array<struct<start: int, end: int, score: double>>")
    def of_batch(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(start=a, end=b, score=s) for a, b, s in model.passages(t)])

    return of_batch(whole_text(text))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of all ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, folder, "documents")
    model = learn(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", toxicity_score("text", model).alias("score"))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
