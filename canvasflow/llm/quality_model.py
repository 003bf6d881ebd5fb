"""Quality classifier: regularised quadratic discriminant over document statistics.

Every whole text gives a vector of transformed statistics.  Each class has a
mean and a covariance, shrunk towards its own diagonal and towards the pooled
covariance.  A document's score is the posterior of the good class, from the
difference of the two Mahalanobis log-densities; the Cholesky factors are
computed once and travel with the scoring function.

The model is fitted on at most ``MAX_LABELLED`` labelled documents, those with the
smallest hashes of their ids.  Only the text enters the score.  Null text is
empty.  With a class missing among the labels, every score is the share of good
labels, or 0.5 without any label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvasflow.llm.common import read_table, stored, whole_text

MAX_LABELLED = 20_000
GOOD_FROM = 0.3

_CLASSES = np.zeros((6, 256), np.int64)
_CLASSES[0, list(b" \t\n\v\f\r")] = 1
_CLASSES[1, list(range(65, 91))] = 1
_CLASSES[2, list(b"#*$%&|<>@^~=+_{}[]\\")] = 1
_CLASSES[3, list(b".,;:!?")] = 1
_CLASSES[4, list(b"!")] = 1
_CLASSES[5, list(b"0123456789")] = 1


def statistics(text: str) -> list[float]:
    """Transformed statistics of one text; all bounded or on a log scale."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    blank, upper, symbols, stops, shouts, digits = _CLASSES @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    # Short texts vary most; the added constants keep their ratios near those of usual text.
    n, letters = len(words) + 10, len(data) - int(blank) + 50
    same = sum(a == b for a, b in zip(words, words[1:]))
    return [
        np.log(n),
        np.log(letters / n),
        np.sqrt(upper / letters),
        np.sqrt(symbols / letters),
        np.sqrt(stops / letters),
        np.sqrt(shouts / letters),
        np.sqrt(digits / letters),
        np.sqrt(same / n),
        np.log(n / (len(set(words)) + 10)),
        np.log((len(lines) + 3) / (len(set(lines)) + 3)),
        np.sqrt(words.count(b"|") / n),
    ]


def statistics_column(text: str | Column) -> Column:
    @F.pandas_udf("array<double>")
    def of_batch(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [float(v) for v in statistics(t)])

    return of_batch(whole_text(text))


@dataclass(frozen=True)
class Discriminant:
    """Two Gaussian classes, bad (0) and good (1), with inverted Cholesky factors of their covariances."""

    means: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray
    log_odds: float

    @classmethod
    def fit(cls, x: np.ndarray, good: np.ndarray, to_diagonal: float = 0.1, to_pooled: float = 0.3,
            least_variance: float = 1e-4) -> Discriminant | None:
        """None if a class has no rows."""
        groups = [x[good == 0], x[good == 1]]
        if not all(map(len, groups)):
            return None
        spread = [np.cov(g, rowvar=False, bias=True) for g in groups]
        pooled = sum(s * len(g) for s, g in zip(spread, groups)) / len(x)
        factors = []
        for s in spread:
            shrunk = (1 - to_pooled) * s + to_pooled * pooled
            shrunk = (1 - to_diagonal) * shrunk + to_diagonal * np.diag(np.diag(shrunk))
            factors.append(np.linalg.cholesky(shrunk + least_variance * np.eye(x.shape[1])))
        return cls(np.array([g.mean(0) for g in groups]), np.array([np.linalg.inv(f) for f in factors]),
                   np.array([2 * np.log(np.diag(f)).sum() for f in factors]),
                   float(np.log(len(groups[1]) / len(groups[0]))))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Posterior of the good class."""
        density = [-0.5 * (((x - m) @ w.T) ** 2).sum(1) - 0.5 * d
                   for m, w, d in zip(self.means, self.whiten, self.log_det)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + self.log_odds, -50, 50)))


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", max_labelled: int = MAX_LABELLED) -> DataFrame:
    """(doc_id, score) for every document; ``labels`` has the rows to learn from."""
    known = (labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_doc"), F.col(label).alias("_good"))
             .orderBy(F.xxhash64("_doc"), "_doc", "_good").limit(max_labelled))
    measured = stored(docs.select(F.col(doc_id).alias("doc_id"), statistics_column(text).alias("statistics")),
                      "text-statistics")
    sample = measured.join(F.broadcast(known), F.col("doc_id") == F.col("_doc")).select("statistics", "_good").toPandas()
    good = sample["_good"].to_numpy(np.int64)
    model = Discriminant.fit(np.stack(sample["statistics"]), good) if len(sample) else None
    constant = float(good.mean()) if len(sample) else 0.5

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        if model is None or not len(rows):
            return pd.Series([constant] * len(rows), dtype="float64")
        return pd.Series(model.score(np.stack(rows)))

    return measured.select("doc_id", score("statistics").alias("score"))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of all ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = score_quality(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
