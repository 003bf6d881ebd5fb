"""Token counts: batches balanced by bytes, long texts cut at safe boundaries, only lengths returned.

A boundary is safe where one blank stands between two words: the tokens of both
sides are then those of the whole text.  Each tokenizer is asked once whether
that holds for it and whether the blank belongs to the right side; if neither
form holds, its texts stay whole.

Null and empty texts have no tokens of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvasflow.llm.common import read_table, whole_text
from canvasflow.llm.tokenizers import TokenizerFile

#: Characters in a piece of a long text, and bytes in the texts encoded at once.
PIECE_CHARS = 16_384
BATCH_BYTES = 1_048_576
TOKEN_LIMIT = 4096

_PROBES = ("one two", "a, b", "Über uns", "x y1")


def encoder(file: TokenizerFile) -> Callable[[list[str]], list[int]]:
    """A function from texts to their numbers of tokens."""
    tokenizer = file.load()
    if file.kind == ".model":
        return lambda texts: [len(ids) for ids in tokenizer.encode(texts, num_threads=1)]
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def safe_cut(count: Callable[[list[str]], list[int]]) -> int | None:
    """1 if the right side of a cut drops the blank, 0 if it keeps it, None if no cut is safe."""
    for dropped in (1, 0):
        at = [p.index(" ") for p in _PROBES]
        left, right = count([p[:i] for p, i in zip(_PROBES, at)]), count([p[i + dropped:] for p, i in zip(_PROBES, at)])
        if [a + b for a, b in zip(left, right)] == count(list(_PROBES)):
            return dropped
    return None


def pieces(text: str, dropped: int | None, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` cut at safe boundaries into pieces of about ``size`` characters, longer where none is near."""
    start = 0
    while dropped is not None and len(text) - start > size:
        at = text.find(" ", start + size)
        while at > 0 and (at + 1 >= len(text) or not (text[at - 1].isalnum() and text[at + 1].isalnum())):
            at = text.find(" ", at + 1)
        if at < 0:
            break
        yield text[start:at]
        start = at + dropped
    yield text[start:]


def token_counts(text: str | Column, file: TokenizerFile, piece_chars: int = PIECE_CHARS,
                 batch_bytes: int = BATCH_BYTES) -> Column:
    """Number of tokens of every whole text."""

    @F.pandas_udf("long")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = encoder(file)
        dropped = safe_cut(count)
        for texts in batches:
            totals, owners, waiting, size = [0] * len(texts), [], [], 0
            for row, text in enumerate(texts):
                for piece in pieces(text, dropped, piece_chars):
                    owners.append(row)
                    waiting.append(piece)
                    size += len(piece.encode("utf-8", "replace"))
                    if size >= batch_bytes:
                        for owner, n in zip(owners, count(waiting)):
                            totals[owner] += n
                        owners, waiting, size = [], [], 0
            for owner, n in zip(owners, count(waiting) if waiting else []):
                totals[owner] += n
            yield pd.Series(totals, dtype="int64")

    return of_batches(whole_text(text))


def count_tokens(docs: DataFrame, file: TokenizerFile, doc_id: str = "doc_id", text: str = "text",
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every document."""
    counted = docs.select(F.col(doc_id).alias("doc_id"),
                          F.octet_length(whole_text(text)).cast("long").alias("n_bytes"),
                          token_counts(text, file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    return count_tokens(read_table(spark, folder, "documents"), TokenizerFile.read("piece_bpe_32k.model"))
