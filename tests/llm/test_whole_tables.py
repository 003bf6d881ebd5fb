"""The functions that read whole tables, on odd and on empty ones, against plain restatements.  All rows are made up here."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from canvasflow.llm import license_scan, packing, quality_model, rule_ledger, token_counts, toxicity, warc
from canvasflow.llm.tokenizers import TokenizerFile

SCHEMAS = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
           "labels": "doc_id long, quality int, toxic int", "pages": "page_id long, url string, html string"}


def _texts():
    rng = random.Random(21)
    words = [f"word{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.choice([4, 9, 10, 11, 40, 5000]))) for _ in range(40)]
    phrase = "one two three four five "
    return [*texts, None, "", " \n\t", "é Ü ß 你好", phrase * 2 + " ".join(words[:40]), phrase * 2 + " ".join(words[:41]), "# * $ " * 20]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, None, "s", 0) for i, text in enumerate(_texts())]
    spark.createDataFrame(rows, SCHEMAS["documents"]).write.parquet(f"{path}/documents.parquet")
    return path


def test_verdicts_of_the_rules(spark, folder):
    found = {r.doc_id: r for r in rule_ledger.run_quality_rules(spark, folder).collect()}
    failed = set()
    for i, text in enumerate(_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if counts[window] > 1 for j in range(5)}
        if len(words) < 10 or 100 * len(repeated) > 20 * len(words):
            failed.add(i)
    assert {i for i, r in found.items() if r.base_failed} == failed
    assert failed and not any(found[i].kept for i in failed) and any(r.kept for r in found.values())


def test_token_checksums_of_packed_pieces(spark, folder):
    tokenizer, texts = TokenizerFile.read("word_bpe_49k.json").load(), _texts()
    covered: Counter = Counter()
    for r in packing.run_packing(spark, folder).collect():
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.doc_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids[r.start:r.start + r.length].tobytes()))
        covered[r.doc_id] += r.length
    assert len(covered) == len(texts)


def test_bytes_and_limit_of_token_counts(spark, folder):
    count = token_counts.encoder(TokenizerFile.read("piece_bpe_32k.model"))
    expected = {(i, len((t or "").encode()), n, n > 4096) for i, t in enumerate(_texts()) for n in count([t or ""])}
    assert {tuple(r) for r in token_counts.run_token_counts(spark, folder).collect()} == expected
    assert {over for *_, over in expected} == {False, True}


def test_quality_scores_are_the_posterior_of_two_gaussians(spark):
    """Restated with full covariance matrices, their determinants and inverses."""
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["Alpha", "beta,", "x1", "|", "gamma.", "#!"][:3 + 3 * (i % 2)]) for _ in range(rng.randint(5, 90)))
             for i in range(80)]
    docs = spark.createDataFrame([*enumerate(texts), (80, None), (81, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in quality_model.score_quality(docs, labels).collect()}

    x = np.array([quality_model.statistics(t) for t in [*texts, "", ""]])
    classes = [x[1:60:2], x[0:60:2]]
    spread = [np.cov(c.T, bias=True) for c in classes]
    density = []
    for mean, own in zip((c.mean(0) for c in classes), spread):
        shrunk = 0.7 * own + 0.3 * (spread[0] + spread[1]) / 2
        shrunk = 0.9 * shrunk + 0.1 * np.diag(np.diag(shrunk)) + 1e-4 * np.eye(len(mean))
        density.append([-0.5 * (row - mean) @ np.linalg.inv(shrunk) @ (row - mean) - 0.5 * np.linalg.slogdet(shrunk)[1] for row in x])
    expected = 1 / (1 + np.exp(-np.clip(np.subtract(density[1], density[0]), -50, 50)))
    assert [found[i] for i in range(len(x))] == pytest.approx(expected.tolist(), abs=1e-6)


@pytest.mark.parametrize("run", [toxicity.run_toxicity, quality_model.run_quality, rule_ledger.run_quality_rules,
                                 packing.run_packing, token_counts.run_token_counts, license_scan.run_license_scan,
                                 warc.run_page_archive])
def test_empty_tables_give_no_rows(spark, tmp_path, run):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert run(spark, str(tmp_path)).collect() == []
