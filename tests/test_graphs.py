"""Graph queries against brute force: flood fill for drawings, power iteration for ranks."""

from collections import defaultdict

import numpy as np

from canvasflow.operators.graph import pagerank
from canvasflow.sources.tables import read_placements


def _flood_fill(cells):
    """Components of equal-colour 4-neighbours by plain breadth-first search."""
    seen, out = set(), []
    for start in sorted(cells):
        if start in seen:
            continue
        colour, queue, comp = cells[start], [start], []
        seen.add(start)
        while queue:
            x, y = queue.pop()
            comp.append((x, y))
            for n in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                if n not in seen and cells.get(n) == colour:
                    seen.add(n)
                    queue.append(n)
        xs, ys = [c[0] for c in comp], [c[1] for c in comp]
        anchor = min(comp)
        out.append((anchor[0], anchor[1], colour, len(comp), min(xs), min(ys), max(xs), max(ys)))
    return out


def _power_iteration(edges, d=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for a, _, w in edges:
        out[a] += w
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w / out[a]
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = sum(s[idx[u]] for u in nodes if out[u] == 0)
        s = (1 - d) / n + d * (m @ s + dangling / n)
    return dict(zip(nodes, s))


def test_pagerank_with_a_sink(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 2.0), ("a", "c", 1.0)], "src string, dst string, weight double")
    got = {r.node: r.score for r in pagerank(edges).collect()}
    expected = _power_iteration([("a", "b", 1.0), ("b", "c", 2.0), ("a", "c", 1.0)])
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9
