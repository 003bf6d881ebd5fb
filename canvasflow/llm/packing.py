"""Packing documents into training sequences along a space-filling curve.

Each document's hashed pairs of bytes form a vector, which a fixed random
projection brings to three dimensions.  Its place on a Hilbert curve through them
is the sort key, so neighbours in a sequence have similar text.  Documents are
range-sorted by key; each range is one stream of tokens, cut every
``SEQUENCE_TOKENS``.  A range's last tokens go into sequences whose lengths are
powers of two, so nothing needs padding.

Null text is empty: such a document is its end token alone.  Ranges are split by
(key, id), so any number of equal texts spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvasflow.llm.common import read_table, whole_text
from canvasflow.llm.tokenizers import TokenizerFile

SEQUENCE_TOKENS = 4096
END_TOKEN = 2

_BUCKETS = 4096
_DIMENSIONS, _BITS = 3, 20
#: Coordinates have a standard deviation under one; those beyond the reach count as on the border.
_REACH = 4.0
_PROJECTION = np.random.default_rng(5).standard_normal((_BUCKETS, _DIMENSIONS)) / np.sqrt(_DIMENSIONS)


def project(text: str) -> np.ndarray:
    """Three coordinates of a text; near texts are near each other."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if len(data) < 2:
        return np.zeros(_DIMENSIONS)
    hashed = data[:-1].astype(np.uint16)
    hashed <<= 8
    hashed |= data[1:]
    hashed *= 40503
    hashed >>= 4
    weights = np.log1p(np.bincount(hashed, minlength=_BUCKETS))
    return weights @ _PROJECTION / np.linalg.norm(weights)


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of cells: rows of coordinates from 0 to 2 ** bits - 1."""
    axes = [c.astype(np.int64) for c in cells.T]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(len(axes)):
            high = (axes[i] >> level & 1).astype(bool)
            swapped = np.where(high, 0, (axes[0] ^ axes[i]) & below)
            if i:
                axes[i] = axes[i] ^ swapped
            axes[0] = np.where(high, axes[0] ^ below, axes[0] ^ swapped)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turned = np.where(axes[-1] >> level & 1, turned ^ ((1 << level) - 1), turned)
    key = np.zeros_like(turned)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turned) >> level & 1)
    return key


def curve_key(text: str | Column) -> Column:
    """Sort key of a text on the Hilbert curve."""

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        points = np.array([project(t) for t in texts]).reshape(-1, _DIMENSIONS)
        side = 1 << _BITS
        return pd.Series(hilbert_key(np.clip((points + _REACH) / (2 * _REACH) * side, 0, side - 1), _BITS))

    return of_batch(whole_text(text))


class WordTokens:
    """Token ids of texts, for tokenizers that drop white space: each distinct word is encoded once.

    Words in the same letters share their encoding with and without capitals or
    a closing comma or full stop, as far as the tokenizer treats them alike.
    Holds up to ``most`` words and then starts anew.
    """

    def __init__(self, file: TokenizerFile, most: int = 1_000_000):
        self.tokenizer, self.most = file.load(), most
        self.model = self.tokenizer.model
        self.marks = {mark: self._full([mark])[0] for mark in (b",", b".")}
        word, name, spoken = self._full([b"word", b"Word", b"word,"])
        self.ignores_case = name == word
        self.splits_marks = spoken == word + self.marks[b","]
        self.takes_letters = self._letters(b"word") == word
        self._clear()

    def _full(self, words: list[bytes]) -> list[list[int]]:
        encoded = self.tokenizer.encode_batch_fast([w.decode("utf-8") for w in words], add_special_tokens=False)
        return [e.ids for e in encoded]

    def _letters(self, word: bytes) -> list[int]:
        """Ids straight from the model, for lower-case ASCII letters, which nothing normalises or splits."""
        return [token.id for token in self.model.tokenize(word.decode("ascii"))]

    def _clear(self) -> None:
        self.codes: dict[bytes, int] = {}
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _bare(self, word: bytes) -> bytes:
        """The word without its closing mark, if all the rest is letters."""
        if self.splits_marks and word[-1:] in self.marks and word[:-1].decode("utf-8").isalpha():
            return word[:-1]
        return word

    def _learn(self, words: list[bytes]) -> None:
        bare = [self._bare(w) for w in words]
        distinct = set(bare)
        letters = {w for w in distinct if self.takes_letters and w.isalpha() and w.islower()}
        rest = list(distinct - letters)
        known = dict(zip(rest, self._full(rest))) | {w: self._letters(w) for w in letters}
        ids = [known[b] if b is w else known[b] + self.marks[w[-1:]] for w, b in zip(words, bare)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, flat])
        self.codes.update(zip(words, range(len(self.codes), len(self.codes) + len(words))))

    def _split(self, text: str) -> list[bytes]:
        data = text.encode("utf-8", "replace")
        # Special tokens are written in brackets with a bar and keep their case.
        return (data.lower() if self.ignores_case and b"<|" not in data else data).split()

    def _codes(self, words: list[bytes]) -> np.ndarray:
        """The number of every word; -1 for those not in the table."""
        return np.fromiter(map(self.codes.get, words, repeat(-1)), np.int64, len(words))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self._split(t) for t in texts]
        coded = [self._codes(ws) for ws in split]
        gaps = [np.flatnonzero(codes < 0).tolist() for codes in coded]
        missing = {ws[i] for ws, places in zip(split, gaps) for i in places}
        if missing and len(self.codes) + len(missing) > self.most:
            self._clear()
            self._learn(list(set().union(*split)))
            coded = [self._codes(ws) for ws in split]
        elif missing:
            self._learn(list(missing))
            for ws, codes, places in zip(split, coded, gaps):
                codes[places] = [self.codes[ws[i]] for i in places]
        return [self._ids(codes) for codes in coded]

    def _ids(self, codes: np.ndarray) -> np.ndarray:
        lengths = self.lengths[codes]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(self.starts[codes] - ends + lengths, lengths) + np.arange(total)]


@lru_cache(maxsize=1)
def _words_of(file: TokenizerFile) -> WordTokens:
    """The word table of a tokenizer; one for each Python worker, which keeps it from task to task."""
    return WordTokens(file)


def _in_groups(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts in groups of about ``chars`` characters."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= chars:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def cut(documents: Iterator[tuple[object, np.ndarray]], length: int) -> Iterator[tuple]:
    """Pieces (doc, start, ids, doc_tokens, sequence, offset) of a stream of documents."""
    sequence, held, filled = 0, [], 0
    for doc, ids in documents:
        start = 0
        while start < len(ids):
            piece = ids[start:start + length - filled]
            held.append((doc, start, piece, len(ids)))
            start, filled = start + len(piece), filled + len(piece)
            if filled == length:
                yield from _placed(held, sequence)
                sequence, held, filled = sequence + 1, [], 0
    while filled:  # the rest, in the largest powers of two
        size, part, taken = 1 << (filled.bit_length() - 1), [], 0
        while taken < size:
            doc, start, piece, tokens = held.pop(0)
            now = piece[:size - taken]
            part.append((doc, start, now, tokens))
            taken += len(now)
            if len(now) < len(piece):
                held.insert(0, (doc, start + len(now), piece[len(now):], tokens))
        yield from _placed(part, sequence)
        sequence, filled = sequence + 1, filled - size


def _placed(pieces: list[tuple], sequence: int) -> Iterator[tuple]:
    offset = 0
    for doc, start, ids, tokens in pieces:
        yield doc, start, ids, tokens, sequence, offset
        offset += len(ids)


def pack(docs: DataFrame, file: TokenizerFile, doc_id: str = "doc_id", text: str = "text",
         length: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """One row for each piece of a document in a sequence, with its tokens.

    (doc_id, start, length, tokens, doc_tokens, sequence_id, offset); ``tokens``
    holds little-endian unsigned 32-bit ids.  The tokenizer must drop white space.
    """
    id_type = docs.select(F.col(doc_id)).schema[0].dataType.simpleString()
    fields = f"doc_id {id_type}, start long, length long, tokens binary, doc_tokens long, " \
             "sequence_id long, offset long"

    def pack_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words_of(file)
        opening = next(batches, None)
        if opening is None:
            return
        id_type, batches = opening.column(0).type, chain([opening], batches)
        first = TaskContext.get().partitionId() << 32
        end = np.array([end_token], np.uint32)

        def encoded() -> Iterator[tuple[object, np.ndarray]]:
            for ids, texts in _in_groups(batches, 2_000_000):
                for doc, tokens in zip(ids, words.encode(texts)):
                    yield doc, np.concatenate([tokens, end])

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            doc, start, ids, tokens, sequence, offset = zip(*rows)
            return pa.RecordBatch.from_arrays([
                pa.array(doc, id_type), pa.array(start, pa.int64()), pa.array(map(len, ids), pa.int64()),
                pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()), pa.array(tokens, pa.int64()),
                pa.array([first + s for s in sequence], pa.int64()), pa.array(offset, pa.int64()),
            ], names=["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])

        rows: list[tuple] = []
        for piece in cut(encoded(), length):
            rows.append(piece)
            if len(rows) == 2000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    keyed = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"), curve_key(text).alias("key"))
    ranged = keyed.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id", "text")
    return ranged.select("doc_id", "text").mapInArrow(pack_range, fields)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its tokens."""
    packed = pack(read_table(spark, folder, "documents"), TokenizerFile.read("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
