"""Phrases whose words stand together more often than chance, by a vertically partitioned suffix tree.

Phrases are counted in a suffix tree over the words of a corpus, cut off at the
longest phrase's depth.  The whole tree fits no memory, so it is built in parts:

1. Passes over the text count words, then pairs, then triples, in a fixed number of
   hash buckets.  A bucket below the least count proves its phrases rare, and no
   branch is grown through them.  The buckets of a large corpus fill up, which costs
   work, not results.
2. A last pass cuts the text into suffixes of at most five words and adds up equal
   ones.  These are the leaves.  Every task has leaves for most frequent phrases, so
   the pass runs in few tasks with much text each, whatever files the text came in.
3. Leaves are grouped by their first word.  Where a word has more leaves than the
   memory budget allows, its group is split by the next word, and so on.  Each group
   becomes a subtree of its own, whose counts are the totals of its leaves.

Texts are cut into pieces at punctuation and line ends; no phrase crosses a cut.
Every language has its own tree; a null language is ``und``.  Null and empty texts
have no words.  Repeated rows count each time, and rows need no id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvasflow.llm.common import read_table, stored

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000

#: Leaves of one subtree that a task holds at a time.
GROUP_LEAVES = 4_000_000
#: Text that a task counts at a time, in bytes.
CHUNK_BYTES = 2_000_000
#: Leaves that a task holds to add up equal ones.
HELD_LEAVES = 800_000
#: Tasks for each core that cut the text into leaves.
CUTTING_TASKS = 2
#: Filters are made for phrases of up to so many words, each with two to the power of ``FILTER_BITS`` buckets: 16 MiB.
FILTERED_WORDS = 3
FILTER_BITS = 27
PART_BUCKETS = 1 << 17

#: A byte that UTF-8 never uses stands for every cut between pieces.
_CUT = b"\xff"
_CUTS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _CUT * 10)
_STEP, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: What each byte adds to a word's hash; blanks and cuts add nothing.
_VALUES = np.random.default_rng(13).integers(1, 1 << 63, 256, np.uint64)
_VALUES[[0x20, 0x09, 0xFF]] = 0


class _Chunk:
    """The words of some texts, each with a hash, its language and whether its piece goes on.

    Every text ends with a cut.
    """

    def __init__(self, langs: list[bytes], texts: list[bytes]) -> None:
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        values = _VALUES[self.data]
        edges = np.flatnonzero(np.diff(values != 0, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.langs = list(dict.fromkeys(langs))
        numbers = {lang: i for i, lang in enumerate(self.langs)}
        text = np.searchsorted(np.cumsum([len(t) for t in texts]), self.starts, "right")
        self.lang = np.array([numbers[lang] for lang in langs])[text]
        self.hashes = np.zeros(len(self.starts), np.uint64)
        self.follows = np.zeros(len(self.starts) + 1, bool)
        if len(self.starts):
            piece = np.cumsum(self.data == _CUT[0])[self.starts]
            self.follows[:-2] = piece[1:] == piece[:-1]
            first, spans = self.starts[0], np.diff(self.starts, append=len(self.data))
            place = np.arange(len(self.data) - first) - np.repeat(self.starts - first, spans)
            weights = np.multiply.accumulate(np.full(int(spans.max()), _STEP))
            self.hashes = np.add.reduceat(values[first:] * weights[place], self.starts - first)
        self.keys = self.hashes ^ np.array([xxhash.xxh64_intdigest(lang) for lang in self.langs], np.uint64)[self.lang]

    def buckets(self, size: int, words: np.ndarray) -> np.ndarray:
        """The filter bucket of the phrases of ``size`` words that start at ``words``."""
        key = self.keys[words]
        for i in range(1, size):
            key = key * _STEP + self.keys[words + i]
        return ((key ^ key >> np.uint64(29)) * _SPREAD >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def longer(self, words: np.ndarray) -> np.ndarray:
        """Of the ascending ``words``, those followed in their piece by another one."""
        return words[:-1][(np.diff(words) == 1) & self.follows[words[:-1]]]

    def frequent(self, filters: list[np.ndarray]) -> list[np.ndarray]:
        """For each filter, where phrases of its length start that may be frequent."""
        words, found = np.arange(len(self.starts)), []
        for size, bits in enumerate(filters, 1):
            bucket = self.buckets(size, words)
            words = words[bits[bucket >> 3] >> (bucket & 7).astype(np.uint8) & 1 == 1]
            found.append(words)
            words = self.longer(words)
        return found

    def spelled(self, words: np.ndarray) -> list[bytes]:
        data = self.data.tobytes()
        return [data[a:b] for a, b in zip(self.starts[words].tolist(), self.ends[words].tolist())]

    def numbered(self, words: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
        """A number for each of ``words``, equal for equal ones, and the spelling of every number."""
        _, first, numbers = np.unique(self.hashes[words], return_index=True, return_inverse=True)
        same, size = words[first[numbers]], self.ends[words] - self.starts[words]
        letters = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        if (np.array_equal(size, self.ends[same] - self.starts[same])
                and np.array_equal(self.data[np.repeat(self.starts[words], size) + letters],
                                   self.data[np.repeat(self.starts[same], size) + letters])):
            return numbers, self.spelled(words[first])
        known: dict[bytes, int] = {}  # different words share a hash
        return np.array([known.setdefault(w, len(known)) for w in self.spelled(words)]), list(known)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
    """Texts in groups of about ``CHUNK_BYTES``; longer ones are divided at their cuts."""
    langs, texts, size = [], [], 0
    for batch in batches:
        for lang, text in zip(*(column.cast(pa.binary()).to_pylist() for column in batch.columns)):
            text, start = text.lower().translate(_CUTS) + _CUT, 0
            while start < len(text):
                end = text.find(_CUT, min(start + CHUNK_BYTES, len(text) - 1)) + 1
                langs.append(lang)
                texts.append(text[start:end])
                size, start = size + end - start, end
                if size >= CHUNK_BYTES:
                    yield _Chunk(langs, texts)
                    langs, texts, size = [], [], 0
    if texts:
        yield _Chunk(langs, texts)


def _filter(texts: DataFrame, filters: list[Broadcast], min_count: int) -> Broadcast:
    """Bits of the buckets that hold ``min_count`` phrases, one word longer than those of the last filter.

    The buckets are dealt out in parts; a row carries a chunk's counts for one part, four bytes each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [np.frombuffer(f.value, np.uint8) for f in filters]
        for chunk in _chunks(batches):
            words = chunk.longer(chunk.frequent(known)[-1]) if known else np.arange(len(chunk.starts))
            buckets, counts = np.unique(chunk.buckets(len(known) + 1, words), return_counts=True)
            packed = (buckets % PART_BUCKETS | np.minimum(counts, min_count) * PART_BUCKETS).astype("<u8" if wide else "<u4")
            parts, first = np.unique(buckets // PART_BUCKETS, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.int32()), pa.array([c.tobytes() for c in np.split(packed, first[1:])][:len(parts)], pa.binary())],
                names=["part", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sums = None, np.zeros(0)

        def full() -> pa.RecordBatch:
            bits = np.packbits(sums >= min_count, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bits], pa.binary())], names=["part", "bits"])

        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != part:
                    if part is not None:
                        yield full()
                    part, sums = number, np.zeros(PART_BUCKETS)
                packed = np.frombuffer(counts.as_buffer(), "<u8" if wide else "<u4")
                sums[packed % PART_BUCKETS] += packed // PART_BUCKETS
        if part is not None:
            yield full()

    wide = min_count * PART_BUCKETS >= 1 << 32
    counted = texts.mapInArrow(count, "part int, counts binary").repartition("part").sortWithinPartitions("part")
    bits = bytearray((1 << FILTER_BITS) // 8)
    for part, some in counted.mapInArrow(add_up, "part int, bits binary").collect():
        bits[part * len(some):(part + 1) * len(some)] = some
    return texts.sparkSession.sparkContext.broadcast(bytes(bits))


def _distinct(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The first place and the number of every distinct row of ``columns``."""
    key, room = np.zeros(len(columns[0]), np.int64), 1
    for column in columns:
        size = int(column.max(initial=0)) + 1
        if room * size >= 1 << 62:
            ranks, key = np.unique(key, return_inverse=True)
            room = len(ranks)
        key, room = key * size + column, room * size
    _, places, counts = np.unique(key, return_index=True, return_counts=True)
    return places, counts


def suffixes(texts: DataFrame, filters: list[Broadcast], max_words: int = MAX_WORDS) -> DataFrame:
    """(lang, phrase, n): suffixes of ``texts(lang, text)`` as far as they may be frequent.

    Equal ones are added up within a task.  The empty phrase has the number of all words.
    """
    tasks = CUTTING_TASKS * texts.sparkSession.sparkContext.defaultParallelism

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _added_up(windows(batches))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [np.frombuffer(f.value, np.uint8) for f in filters]
        for chunk in _chunks(batches):
            langs = chunk.langs
            numbers, counts = np.unique(chunk.lang, return_counts=True)
            yield _rows([langs[i] for i in numbers], [b""] * len(numbers), counts)
            found = chunk.frequent(known)
            length, last = np.zeros(len(chunk.starts) + 1, np.int8), np.zeros(len(chunk.starts) + 1, bool)
            for size, reach in enumerate(found, 1):
                length[reach] = size
            last[found[-1]] = True
            for size in range(len(found) + 1, max_words + 1):
                reach = reach[last[reach + size - len(found)]]
                length[reach] = size
            single = found[0]
            word = np.zeros(len(chunk.starts), np.int64)
            word[single], spelling = chunk.numbered(single)
            for size in range(1, max_words + 1):
                starts = np.flatnonzero(length == size)
                places, counts = _distinct([chunk.lang[starts], *(word[starts + j] for j in range(size))])
                first = starts[places]
                spelled = [map(spelling.__getitem__, word[first + j].tolist()) for j in range(size)]
                yield _rows([langs[k] for k in chunk.lang[first].tolist()], list(map(b" ".join, zip(*spelled))), counts)

    return texts.coalesce(tasks).mapInArrow(cut, "lang string, phrase string, n long")


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up equal phrases as long as those held stay few."""
    held: list[pa.RecordBatch] = []
    rows = 0

    def merged() -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(held).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
        return table.rename_columns(["lang", "phrase", "n"]).to_batches(max_chunksize=50_000)

    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows > HELD_LEAVES:
            held = merged()
            rows = sum(map(len, held))
            if rows > HELD_LEAVES // 2:
                yield from held
                held, rows = [], 0
    if held:
        yield from merged()


def _rows(langs: list[bytes], phrases: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(langs, pa.binary()).cast(pa.string()),
                                       pa.array(phrases, pa.binary()).cast(pa.string()),
                                       pa.array(counts, pa.int64())], names=["lang", "phrase", "n"])


def _subtrees(min_count: int):
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads sorted leaves; a branch is complete once a leaf outside it comes."""
        path: list[str] = []
        sums: list[int] = []
        top, found = 0, []

        def close(depth: int) -> None:
            while len(path) > depth:
                total = sums.pop()
                if total >= min_count and len(path) > top:
                    found.append((path[0], " ".join(path[1:]), total))
                path.pop()
                if sums:
                    sums[-1] += total

        for batch in batches:
            for lang, phrase, n, cut in zip(*(column.to_pylist() for column in batch.columns)):
                leaf = [lang, *phrase.split(" ")]
                shared = 0
                for a, b in zip(path, leaf):
                    if a != b:
                        break
                    shared += 1
                close(shared)
                top = cut
                path += leaf[shared:]
                sums += [0] * (len(leaf) - shared)
                sums[-1] += n
            if found:
                yield _found(found)
                found.clear()
        close(0)
        if found:
            yield _found(found)

    return totals


def _found(rows: list[tuple[str, str, int]]) -> pa.RecordBatch:
    lang, phrase, n = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(lang), pa.array(phrase), pa.array(n, pa.int64())],
                                      names=["lang", "phrase", "n"])


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = MAX_WORDS,
                  min_count: int = MIN_COUNT, group_leaves: int = GROUP_LEAVES) -> DataFrame:
    """(lang, phrase, n) for every phrase of at most ``max_words`` words found ``min_count`` times or more.

    The empty phrase stands for all words of its language.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    filters: list[Broadcast] = []
    for _ in range(min(FILTERED_WORDS, max_words)):
        filters.append(_filter(texts, filters, min_count))
    leaves = stored(suffixes(texts, filters, max_words), "phrase-leaves")

    # Words, then longer prefixes, with more leaves than a group may have; few, as each holds so many.
    grouped, rest, above = leaves.withColumn("cut", F.lit(1)), leaves, []
    for size in range(1, max_words):
        prefix = F.substring_index("phrase", " ", size)
        rest = rest.where(F.size(F.split("phrase", " ")) >= size)
        large = stored(rest.groupBy("lang", prefix.alias("prefix")).agg(F.count("*").alias("leaves"), F.sum("n").alias("n"))
                       .where(F.col("leaves") > group_leaves), "large-prefixes")
        if large.isEmpty():
            break
        above.append(large.where(F.col("n") >= min_count).select("lang", F.col("prefix").alias("phrase"), "n"))
        marks = large.select("lang", "prefix", F.lit(size + 1).alias("_deeper"))
        grouped = (grouped.withColumn("prefix", prefix).join(marks, ["lang", "prefix"], "left")
                   .withColumn("cut", F.coalesce("_deeper", "cut")).drop("prefix", "_deeper"))
        rest = rest.withColumn("prefix", prefix).join(marks, ["lang", "prefix"], "left_semi").drop("prefix")
    group = F.expr("substring_index(phrase, ' ', cut)")
    # With a blank at the end, the leaves below a phrase stand together whatever characters follow.
    subtrees = grouped.repartition("lang", group).sortWithinPartitions("lang", F.concat("phrase", F.lit(" ")))
    counts = subtrees.select("lang", "phrase", "n", "cut").mapInArrow(_subtrees(min_count),
                                                                       "lang string, phrase string, n long")
    for large in above:
        counts = counts.union(large)
    return counts


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = MAX_WORDS,
                 min_count: int = MIN_COUNT, top: int = TOP, group_leaves: int = GROUP_LEAVES) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase found ``a`` times is cut where its parts, found ``l`` and ``r`` times among ``n`` words,
    explain it best; ``score`` is 1000 * a * n / (l * r), rounded down.  A phrase that a longer one
    always contains is left out.
    """
    counts = stored(phrase_counts(docs, text, lang, max_words, min_count, group_leaves), "phrase-counts")
    words = F.size(F.split("phrase", " "))
    phrases = counts.where(F.col("phrase") != "").withColumn("words", words)
    found = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    shorter = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    longer = (found.where("words > 2").select("lang", F.explode(shorter).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    free = (found.join(longer, ["lang", "phrase"], "left")
            .where(F.col("_longer").isNull() | (F.col("_longer") < F.col("a"))))
    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("right"))
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    whole = counts.where("phrase = ''").select("lang", "n")
    # Decimals of 38 digits hold the products; ``div`` keeps the whole part.
    score = F.expr("(cast(a AS decimal(19, 0)) * n * 1000) div (cast(l AS decimal(19, 0)) * r)")
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(whole, "lang")
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best")))
    best = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's strongest phrases of two to five words."""
    return collocations(read_table(spark, folder, "documents"))
