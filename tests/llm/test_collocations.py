"""Phrase counts and scores against plain counting, on texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from canvasflow.llm.collocations import CUTTING_TASKS, FILTER_BITS, FILTERED_WORDS, collocations, phrase_counts, suffixes

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def _texts():
    rng = random.Random(8)
    common = ["the", "of", "New", "York", "city", "and", "été", "a\x01", "a", "b", "\x02"]
    rows = []
    for i in range(300):
        words = [rng.choice(common) if rng.random() < 0.8 else f"rare{rng.randrange(3000)}" for _ in range(60)]
        for at in (5, 20):
            words[at:at] = ["as", "far", "as", "I", "know"]
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", " ", ", ", ".\n", "\r"]) for w in words)
        rows.append((i, text, rng.choice(["en", "en", "de", None, "und"]), 0, "x"))
    return rows + [(None, None, "en", 0, "x"), (1, "", None, 0, "x"), (2, " . ", "de", 0, "x"), (3, "one", "fr", 0, "x")]


def _counts(rows):
    counts = Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang, ()] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    return counts


def _collocations(counts, least, top):
    found = {}
    for (lang, phrase), a in counts.items():
        if len(phrase) < 2 or a < least:
            continue
        longer = [(lang, p) for p in ([(*phrase, w) for w in WORDS] + [(w, *phrase) for w in WORDS]) if len(p) <= 5]
        if any(counts[p] >= a for p in longer if p in counts):
            continue
        n = counts[lang, ()]
        cuts = []
        for k in range(1, len(phrase)):
            left, right = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
            cuts.append((1000 * a * n // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right, n))
    return {(lang, rank, p.decode(), -a, left, right, n, -s) for lang, rows in found.items()
            for rank, (s, a, p, left, right, n) in enumerate(sorted(rows)[:top], 1)}


WORDS = {w for _, t, *_ in _texts() for w in re.findall(r"[^\x20\x09.,;:!?\x0A-\x0D]+", (t or "").lower())}


@pytest.mark.parametrize("group_leaves", [4_000_000, 3])
def test_counts_equal_plain_counting(spark, group_leaves):
    rows = _texts()
    found = phrase_counts(spark.createDataFrame(rows, SCHEMA).repartition(4), min_count=20, group_leaves=group_leaves)
    expected = {(lang, " ".join(p), n) for (lang, p), n in _counts(rows).items() if n >= 20}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_collocations_equal_plain_scores(spark):
    rows = _texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for top in (2000, 7):
        found = {tuple(r) for r in collocations(docs, min_count=20, top=top).collect()}
        assert found == _collocations(_counts(rows), 20, top)
    assert any(phrase == "as far as i know" for _, _, phrase, *_ in found)


def test_leaves_do_not_multiply_with_the_files_of_a_corpus(spark):
    """A text in many partitions has no more leaves than a few tasks for each core make."""
    tasks = CUTTING_TASKS * spark.sparkContext.defaultParallelism
    texts = spark.range(5 * tasks).selectExpr("'en' AS lang", "'as far as i know' AS text").repartition(5 * tasks)
    leaves = suffixes(texts, [spark.sparkContext.broadcast(b"\xff" * (1 << FILTER_BITS - 3))] * FILTERED_WORDS)
    assert leaves.where("phrase = 'as far as i know'").agg({"n": "sum"}).first()[0] == 5 * tasks
    assert leaves.count() <= 6 * tasks  # five suffixes and the number of words


def test_large_counts_stay_exact(spark):
    """Products beyond 64 bits, as whole numbers."""
    a, n, left, right = 9_007_199_254_740_993, 9_123_456_789_012_345, 9_007_199_254_740_995, 9_107_199_254_740_999
    score = spark.range(1).selectExpr(f"(cast({a}L AS decimal(19, 0)) * {n}L * 1000) div "
                                      f"(cast({left}L AS decimal(19, 0)) * {right}L)").first()[0]
    assert score == 1000 * a * n // (left * right)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
