"""Corpus operators against brute force, round trips and held-out labels, on small rows made up here."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from canvasflow.llm import (exact_dedup, license_scan, mixing, packing, quality_model, rule_ledger, simhash,
                            token_counts, toxicity, warc)
from canvasflow.llm.license_texts import TEXTS
from canvasflow.llm.tokenizers import TokenizerFile
from canvasflow.session import scratch_path
from tests.conftest import scale_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, kept int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: near and exact copies, odd white space, nulls, a long text, repeats."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.choice([3, 12, 80, 200]))) for _ in range(25)]
    near = [t.replace(" ", "  ", 1) for t in base[:5]]
    for t in base[5:15]:
        parts = t.split()
        parts[len(parts) // 2] = "changed"
        near.append(" ".join(parts))
    odd = [None, "", "", " \t\n", "a", "A\x0bb\x0cc", "Ünï, cödé. <|endoftext|> x", base[0], base[0], "z" * 3000,
           " ".join(rng.choices(words, k=9000)), "same line here\n" * 30]
    return [*enumerate(base + near + odd), (None, "no id"), (None, base[1]), (7, base[7])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i is None else f"s{i % 4}" if i % 4 else None, 0, "extra", 1) for i, t in _texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs):
    digests = docs.select("doc_id", exact_dedup.text_digest("text").alias("digest"))
    expected: dict[str, list] = {}
    for i, t in _texts():
        plain = re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
        expected.setdefault(hashlib.sha256(plain.encode()).hexdigest(), []).append(i)
    for share in (1000, 2):  # few and many digests count as frequent
        rows = exact_dedup.mark_copies(digests, "digest", "doc_id", share).collect()
        assert len(rows) == len(_texts())
        for r in rows:
            ids = expected[r.digest]
            assert r.group_size == len(ids)
            assert r.keep_id == min((i for i in ids if i is not None), default=None)
        assert Counter(r.digest for r in rows if r.kept) == Counter(list(expected))
    assert exact_dedup.drop_copies(docs, share=2).columns == docs.columns
    assert exact_dedup.drop_copies(docs, share=2).count() == len(expected)


def test_summaries_keep_frequent_keys():
    keys = np.array([1] * 50 + list(range(2, 90)))
    found, counts = exact_dedup.merge_counts(keys, np.ones(len(keys), np.int64), 4)
    assert 1 in found and len(found) <= 4 and counts.max() <= 50


def _fingerprint(text: str | None) -> int:
    import xxhash

    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = [(i, _fingerprint(t)) for i, t in _texts()]
    assert Counter((r.doc_id, r.fingerprint) for r in rows) == Counter((i, f"{f:016x}") for i, f in prints)
    group = {f: min((i for i, g in prints if g == f and i is not None), default=None) for _, f in prints}
    while True:
        new = {f: min((c for g, c in group.items() if (f ^ g).bit_count() <= 4 and c is not None), default=None)
               for f in group}
        if new == group:
            break
        group = new
    assert all(r.component_id == group[int(r.fingerprint, 16)] for r in rows)


def _linked_texts():
    """Made-up texts a, b, c: a and b, and b and c are near-duplicates, a and c are not."""
    rng = random.Random(11)
    while True:
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(200)]
        a, b, c = (" ".join(words[k:] + ["end"] * k) for k in (0, 1, 2))
        ab, bc, ac = ((_fingerprint(s) ^ _fingerprint(t)).bit_count() for s, t in ((a, b), (b, c), (a, c)))
        if 1 <= ab <= 4 and 1 <= bc <= 4 < ac:
            return a, b, c


def test_rows_without_id_link_others(spark):
    a, b, c = _linked_texts()
    docs = spark.createDataFrame([(5, a), (None, b), (9, c)], "doc_id long, text string")
    assert {r.component_id for r in simhash.near_duplicate_groups(docs).collect()} == {5}


def test_only_near_duplicate_rows_go(spark):
    a, b, _ = _linked_texts()
    alone = [" ".join(f"{k}{i}" for i in range(50)) for k in "pqr"]
    rows = [(5, a), (None, b), (None, alone[0]), (7, alone[1]), (7, alone[2]), (7, a)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted([a, *alone])


def test_chain_index_misses_no_link(spark):
    rng = random.Random(1)
    values = []
    for _ in range(60):
        value = rng.getrandbits(64)
        values.append(value)
        for _ in range(4):
            values.append(value ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    values = list(dict.fromkeys(values))
    nodes = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)],
                                  "id long, fp long")
    found = {tuple(r) for r in simhash.links(nodes).collect()}
    assert found == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
                     if (values[i] ^ values[j]).bit_count() <= 4}


def test_rules_equal_brute_force(docs):
    rows = {(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            for r in rule_ledger.ledger(docs).collect()}
    expected = set()
    for i, text in _texts():
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        expected.add((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                      len(lines) - len(set(lines)), len(covered)))
    assert rows == expected


def test_policies_read_the_ledger(docs):
    ledger = rule_ledger.ledger(docs)
    kept = rule_ledger.keep_passing(docs)
    assert kept.columns == docs.columns
    assert kept.count() == ledger.where(rule_ledger.passes("v1")).count()
    plan = kept._jdf.queryExecution().analyzed().toString()
    assert f"& {rule_ledger.mask(rule_ledger.POLICIES['v1'])}) = 0" in plan
    rejected = {r.rule: r.rejected for r in rule_ledger.ablation(ledger, "v1").collect()}
    assert rejected["too_short"] == ledger.where("n_words < 10").count()


def test_mix_meets_every_target(docs):
    rows = mixing.plan_mix(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.plan_mix(docs.repartition(5)).collect()))
    sources: dict = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        total = sources.setdefault(r.source, [r.source_size, r.target, 0])
        total[2] += r.taken
    assert all(abs(target - taken) <= 1 for _, target, taken in sources.values())
    names = sorted((s for s in sources if s is not None)) + [None]
    weights, whole = {s: 1 + k % 3 for k, s in enumerate(names)}, sum(v[0] for v in sources.values())
    low, high = 0.0, float(whole)
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(3 * sources[s][0], level * weights[s]) for s in names) < whole \
            else (low, level)
    assert all(abs(sources[s][1] - min(3 * sources[s][0], low * weights[s])) < 1e-3 for s in names)


def test_mix_counts_each_row(spark):
    rows = [(None if i % 2 else 1, f"{i} " + "word " * (i % 5), f"s{i % 3}") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = {r.source: r.n for r in mixing.plan_mix(docs).groupBy("source").agg(F.sum("copies").alias("n")).collect()}
    written = Counter(r.source for r in mixing.mixed(docs).collect())
    assert written == planned and min(planned.values()) > 0


def test_archive_round_trip(spark):
    rng = random.Random(5)
    html = [f"<p>{i % 7} é " + "x" * rng.randint(0, 4000) + "</p>" for i in range(40)]
    rows = [(i, f"http://a.example/{i}", html[i % 25]) for i in range(60)]
    rows += [(100, None, None), (101, "http://b.example/ x", "short"), (102, "u", "short"), (None, "n", html[0])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    folders = [scratch_path(spark, "test-warc") for _ in range(2)]
    manifests = [sorted(warc.write_archive(p, f, shard_bytes=20_000, file_bytes=2_000).collect())
                 for p, f in zip((pages, pages.repartition(2)), folders)]
    assert manifests[0] == manifests[1]
    assert len({m.shard for m in manifests[0]}) > 1 and max(m.part for m in manifests[0]) > 0
    read = {r.page_id: r for r in warc.read_archive(spark, folders[0]).collect()}
    assert len(read) == len(rows)
    for page_id, _, text in rows:
        payload = (text or "").encode()
        first = min(i for i, _, t in rows if i is not None and t == text)
        copy = page_id is not None and len(payload) >= 100 and first != page_id
        r = read[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", first) if copy else ("response", None))
        assert r.payload == (None if copy else payload)
    with pytest.raises(FileExistsError):
        warc.write_archive(pages, folders[0])
    name = os.path.join(folders[0].removeprefix("file://"), manifests[0][0].file)
    with gzip.open(name) as file:
        assert file.readline() == b"WARC/1.1\r\n"


def test_packing_keeps_every_token(docs):
    file = TokenizerFile.read("word_bpe_49k.json")
    rows = packing.pack(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), file, length=256).collect()
    tokenizer, texts = file.load(), dict(t for t in _texts() if t[0] is not None)
    sequences: dict = {}
    for doc_id, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        tokens = np.concatenate([np.frombuffer(r.tokens, "<u4") for r in pieces])
        assert tokens.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())


def test_hilbert_curve_moves_one_step_at_a_time():
    side = 8
    cells = np.array([(x, y, z) for x in range(side) for y in range(side) for z in range(side)])
    keys = packing.hilbert_key(cells, 3)
    ordered = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(side ** 3))
    assert (np.abs(np.diff(ordered, axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_of_cut_texts(docs, name):
    file = TokenizerFile.read(name)
    count = token_counts.encoder(file)
    rows = docs.select("text", token_counts.token_counts("text", file, piece_chars=40, batch_bytes=500).alias("n"))
    for text, n in rows.collect():
        assert n == count([text or ""])[0]


def test_licenses(spark):
    mit = TEXTS["MIT"]
    rows = [(1, "Copyright (c) 2020 A. Person\n" + mit.upper()), (2, mit.replace("sublicense", "sub-licence")),
            (3, "some words\nreleased under the MIT licence\nmore"), (4, mit + " more"), (5, None), (6, ""),
            (7, "© 2020 A. Person")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"),
                                       license_scan.known_licenses(spark)).collect()
    assert {(r.doc_id, r.unit, r.license) for r in found} == {
        (1, "text", "MIT"), (2, "text", "MIT"), (3, "line", "MIT")}


def _found_texts(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.scan_licenses(rows, license_scan.known_licenses(spark)).where("unit = 'text'").collect()
    return {(r.doc_id, r.license) for r in found}


def test_every_common_license_text(spark):
    names = ["MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "BSL-1.0", "CC0-1.0", "GPL-2.0",
             "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense", "Zlib"]
    assert _found_texts(spark, [TEXTS[n] for n in names]) == set(enumerate(names))
    mit = TEXTS["MIT"].removeprefix("MIT License")
    bsd = TEXTS["BSD-3-Clause"].replace("the copyright holder nor", "Example Inc. nor").replace("1. ", "* ")
    apache = TEXTS["Apache-2.0"].partition("APPENDIX")[0]
    copies = [mit, "The MIT License (MIT)\n\nCopyright (c) 2020 A. Person" + mit, apache,
              bsd.replace("2. ", "* ").replace("3. ", "* ")]
    assert _found_texts(spark, copies) == {(0, "MIT"), (1, "MIT"), (2, "Apache-2.0"), (3, "BSD-3-Clause")}


def test_license_texts_at_any_line_width(spark):
    texts, expected = [], []
    for name, text in TEXTS.items():
        title, _, rest = text.strip().partition("\n\n")
        notices = ["Copyright (c) 2020 A. Person", "Copyright Example, Inc. and contributors", "© 2020 A. Person"]
        copies = [text] + [f"{title}\n\n{n}\n\n{rest}" for n in notices if name in ("MIT", "ISC", "BSD-3-Clause")]
        for copy in copies:
            for width in (*range(20, 121, 1 if len(copy) < 3000 else 9), 10 ** 6):
                texts.append("\n\n".join(textwrap.fill(" ".join(p.split()), width, break_long_words=False)
                                         for p in copy.split("\n\n")))
                expected.append(name)
            texts.append(" ".join(copy.split()))
            expected.append(name)
    assert _found_texts(spark, texts) == set(enumerate(expected))
    mit = TEXTS["MIT"].removeprefix("MIT License").strip()
    assert _found_texts(spark, [f"Copyright 2020 A. Person. You must not sell it. {mit}"]) == set()


def test_segments_are_maximal():
    rng = random.Random(2)
    for _ in range(200):
        gains = [(i, rng.choice([-2.0, 1.0, 3.0])) for i in range(30) if rng.random() < 0.4]
        scores = dict(gains)
        totals = np.concatenate([[0.0], np.cumsum([scores.get(i, -0.5) for i in range(30)])])
        best = max((totals[b] - totals[a] for a in range(31) for b in range(a, 31)), default=0)
        found = toxicity.maximal_segments(gains, 0.5)
        assert max((s for *_, s in found if s > 0), default=0) == pytest.approx(best)
        assert all(a[1] < b[0] for a, b in zip(found, found[1:]))


@pytest.mark.parametrize("run, label, least", [(toxicity.run_toxicity, "toxic", 0.9),
                                               (quality_model.run_quality, "quality", 0.97)])
def test_held_out_accuracy(spark, run, label, least):
    folder = scale_folder("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = run(spark, folder).join(labels, "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > least and right[1] >= 0 and right[2] <= 1


def test_without_labels(docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality_model.score_quality(docs, none).collect()} == {0.5}
    assert toxicity.learn(docs, none).score("any text") == 0.0


def test_stages_on_odd_and_empty_tables(spark, docs, empty):
    for table in (docs, empty):
        rows = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, "").cache()
            assert rows.columns == table.columns
        packed = corpus_pipeline.STAGES[-1][1](spark, rows, "")
        assert packed.select("doc_id").distinct().count() == rows.select("doc_id").distinct().count()
    assert rows.count() == 0


def test_crowded_fingerprints_stay_connected(spark):
    """Made-up fingerprints around a few centres, linked by as few pairs as connect them."""
    rng = random.Random(9)
    values = [c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
              for c in (rng.getrandbits(64) for _ in range(4)) for _ in range(60)]
    values = list(dict.fromkeys(values))
    nodes = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)],
                                  "id long, fp long")
    for bits in (1, 2, 3, 4):
        found = {tuple(r) for r in simhash.links(nodes, bits, dense=3).collect()}
        pairs = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
                 if (values[i] ^ values[j]).bit_count() <= bits}
        assert found <= pairs
        assert _components(len(values), found) == _components(len(values), pairs)


def _components(count, pairs):
    group = list(range(count))
    for _ in range(count):
        new = group[:]
        for i, j in pairs:
            new[i] = new[j] = min(new[i], new[j])
        if new == group:
            return group
        group = new


def test_columns_of_any_name(spark):
    """Columns named like those that the stages add come back unchanged."""
    names = ["_row", "_copy", "_place", "_copies", "_digest", "heavy_size", "_order", "row", "copies", "digest", "id", "doc",
             "place", "copy", "_doc", "measures", "failed", "words", "key", "size"]
    texts = [" ".join(f"w{i}x{k}" for k in range(40)) + "." for i in range(12)]
    rows = [(i, t, f"s{i % 3}", *[f"{n} {i}" for n in names]) for i, t in enumerate([*texts, texts[0]])]
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in names)
    docs = table = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == ["doc_id", "text", "source", *names]
        assert {tuple(r) for r in docs.collect()} <= set(rows)
        assert docs.count() >= 9
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, toxic int")
    assert toxicity.learn(table, labels).toxic_share == 0.5


def test_word_gains(spark):
    """Log-odds under the Dirichlet prior, restated for each word."""
    rng = random.Random(7)
    counts = {f"w{i}": (rng.randint(0, 40), rng.randint(0, 4000)) for i in range(300)} | {"bad": (60, 3)}
    totals = [sum(c[k] for c in counts.values()) for k in (0, 1)]
    table = spark.createDataFrame([(w, *c) for w, c in counts.items()], "word string, toxic long, clean long")
    prior = {w: 0.5 + 1000 * sum(c) / sum(totals) for w, c in counts.items()}
    mass, expected = sum(prior.values()), {}
    for word, (toxic, clean) in counts.items():
        a, b = toxic + prior[word], clean + prior[word]
        odds, error = np.log(a / (totals[0] + mass)) - np.log(b / (totals[1] + mass)), np.sqrt(1 / a + 1 / b)
        if odds > 3 * error and odds - error >= toxicity.LEAST_GAIN:
            expected[word] = odds - error
    found = toxicity.word_gains(table, "word", tuple(totals), 3.0)
    assert found == pytest.approx(expected) and "bad" in found


def test_texts_without_signal_have_no_toxic_words(spark):
    rng = random.Random(12)
    texts = [(i, " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(120))) for i in range(1500)]
    labels = spark.createDataFrame([(i, int(i % 50 == 0)) for i, _ in texts], "doc_id long, toxic int")
    assert len(toxicity.learn(spark.createDataFrame(texts, "doc_id long, text string"), labels).words) < 5


def test_toxic_passages(spark):
    model = toxicity.ToxicityModel({"vile": 6.0, "awful": 5.0}, {}, 0.1, rate=1e-3)
    texts = ["all is well", "so it is, VILE, awful vile! and so on " + "well " * 30, None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r.i: r.p for r in rows.select("i", toxicity.toxic_passages("text", model).alias("p")).collect()}
    assert [texts[1][p.start:p.end] for p in found[1]] == ["VILE, awful vile"]
    assert found[1][0].score == pytest.approx(17.0) and not found[0] and not found[2] and not found[3]


def test_archive_sizes_follow_the_payload(spark):
    rng = random.Random(3)
    rows = [(i, f"http://a.example/{i}", rng.randbytes(60_000).hex()) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write_archive(pages, scratch_path(spark, "test-warc")).collect()
    assert {m.shard for m in manifest} == {0} and len(manifest) > 1
