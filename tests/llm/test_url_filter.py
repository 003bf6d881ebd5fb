"""URL rules and path templates against plain restatements, on URLs made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from canvasflow.llm.url_filter import RULES, filter_urls, judged_templates, path_templates

LANGUAGES = ["en", "de", "fr"]


def _split(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return ("".join(c.lower() if c.isascii() else c for c in found[1]), found[2]) if found else ("", "")


def _rule(host, path):
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fitting, key=lambda r: len(r.host + r.path), default=None)


def test_longest_rule_decides(spark):
    urls = [None, "", "no address", "http://a.net", "http://a.net/", "HTTP://A.Example.NET/en/1?x#y", "x://net/en/",
            "http://example.com/de/2", "http://badexample.com/de/2", "http://b.org/fr/://c.net/", "http://b.org/FR/",
            "http://É.NET/\n/x", "a://b://c.net/", "http://c.net?/en/", "http://c.example.net/en"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for r in filter_urls(pages).collect():
        host, path = _split(urls[r.page_id])
        rule = _rule(host, path)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.host + rule.path)
        assert r.verdict == (rule.verdict if rule else "allow")


def _labelled():
    rng = random.Random(6)
    rows = []
    for i in range(3000):
        host = rng.choice(["a.example", "b.example"])
        kind = rng.choice(["shop", "blog", "user"])
        name = f"{rng.choice('bcdfgh')}{rng.choice('aeiou')}{rng.choice('klmnp')}x"
        path = {"shop": f"/shop/item-{i}.html", "blog": f"/blog/20{i % 90:02}/{name}", "user": f"/user/{name}/photos"}[kind]
        label = None if rng.random() < 0.5 else "block" if rng.random() < {"shop": 0.97, "blog": 0.02, "user": 0.5}[kind] \
            else "allow"
        rows.append((host, path, label))
    return rows + [("a.example", "", None), ("", "", None), ("new.example", "/x", None)]


def _templates(rows, width=20):
    """The tree of every host as nested counts, one path at a time."""
    shapes = [(h, tuple(re.sub("[0-9]+", "*", p).split("/"))) for h, p, _ in rows]
    sizes = Counter((h, s[:k]) for h, s in shapes for k in range(len(s) + 1))
    whole = Counter()
    for (host, branch), n in sizes.items():
        if branch:
            whole[host, branch[:-1]] += n
    return {(h, "/".join(s)): "/".join("*" if sizes[h, s[:k + 1]] * width < whole[h, s[:k]] else s[k] for k in range(len(s)))
            for h, s in shapes}


def test_templates_equal_the_tree(spark):
    rows = _labelled()
    found = path_templates(spark.createDataFrame(rows, "host string, path string, label string")).collect()
    assert {(r.host, r["shape"]): r.template for r in found} == _templates(rows)
    assert sum(r.pages for r in found) == len(rows)
    assert {r.template for r in found if r.host == "a.example"} >= {"/shop/item-*.html", "/blog/*/*", "/user/*/photos"}


def test_blocked_templates(spark):
    rows = _labelled()
    templates = path_templates(spark.createDataFrame(rows, "host string, path string, label string"))
    judged = {(r.host, r.template): r for r in judged_templates(templates).collect()}
    own, names = defaultdict(list), _templates(rows)
    for host, path, label in rows:
        if label:
            own[host, names[host, re.sub("[0-9]+", "*", path)]].append(label == "block")
    assert judged.keys() == own.keys()
    for (host, template), labels in own.items():
        size, blocked, parts = len(labels), sum(labels), template.split("/")
        for depth in range(len(parts) - 1, -1, -1):
            branch = [v for (h, t), ls in own.items() for v in ls if h == host and t.split("/")[:depth] == parts[:depth]
                      and len(t.split("/")) > depth]
            share = sum(branch) / len(branch)
            if (blocked / size - share) ** 2 > 4 * share * (1 - share) / size:
                break
            size, blocked = len(branch), sum(branch)
        r = judged[host, template]
        assert (r.labelled, r.blocked) == (size, blocked)
        assert abs(r.share - (blocked + 1) / (size + 2)) < 1e-12
    assert {t for (_, t), r in judged.items() if r.share >= 0.8} == {"/shop/item-*.html"}


def test_templates_decide_without_a_rule(spark):
    """Rules that know only some of the shop's pages are carried over to the others."""
    from canvasflow.llm.url_filter import Rule

    rules = (Rule("a.example", "/shop/1", "block"), Rule("a.example", "/blog/", "allow"))
    urls = [f"http://a.example/shop/{i}" for i in range(1000)] + [f"http://a.example/blog/{i}" for i in range(100)] \
        + ["http://a.example/about", "http://b.example/shop/1"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = filter_urls(pages, rules=rules).groupBy(F.regexp_extract("path", "^/[a-z]*", 0).alias("start"), "host").agg(
        F.collect_set("verdict").alias("verdicts")).collect()
    assert {(r.host, r.start): r.verdicts for r in found} == {
        ("a.example", "/shop"): ["block"], ("a.example", "/blog"): ["allow"], ("a.example", "/about"): ["allow"],
        ("b.example", "/shop"): ["allow"]}


def test_no_pages(spark):
    assert filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
