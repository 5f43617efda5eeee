"""Operators on embeddings and web pages, against brute force on rows made here."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import lattice, main_text, neighbours


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters around some centres, equal vectors, and vectors that take no part."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 24))
    rows = [(i, (centres[i % 60] + rng.normal(size=24) * 0.12 * (i % 4)).tolist(), "x") for i in range(600)]
    rows += [(700 + i, rows[5][1], "x") for i in range(12)]
    odd = [None, [], [0.0] * 24, [1.0] * 23 + [None], [1.0] * 23 + [float("nan")], [1.0] * 3]
    return spark.createDataFrame([*rows, *((800 + i, v, None) for i, v in enumerate(odd))],
                                 "vec_id long, embedding array<double>, score string").repartition(4)


def usable(vectors):
    rows = sorted((r.vec_id, r.embedding) for r in vectors.where("vec_id < 800").collect())
    return np.array([i for i, _ in rows]), np.array([v for _, v in rows])


def test_neighbours_reach_the_wanted_recall(vectors):
    ids, points = usable(vectors)
    found: dict[int, dict[int, tuple]] = {}
    for row in neighbours.search_neighbours(vectors, F.col("vec_id") % 10 == 0).collect():
        found.setdefault(row.query_id, {})[row.rank] = (row.vec_id, row.score)
    hits = 0
    for query in ids[ids % 10 == 0]:
        gaps = np.sqrt(((points - points[ids == query]) ** 2).sum(axis=1))
        gaps[ids == query] = np.inf
        best = ids[np.lexsort((ids, gaps))][:10]
        assert sorted(found[query]) == list(range(1, 11))
        assert all(score == pytest.approx(gaps[ids == i][0]) for i, score in found[query].values())
        hits += len({i for i, _ in found[query].values()} & set(best.tolist()))
    assert hits >= 0.9 * 10 * (ids % 10 == 0).sum()


def test_links_equal_all_pairs(vectors):
    ids, points = usable(vectors)
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    rows = {r.vec_id: r for r in lattice.link_embeddings(vectors).collect()}
    assert len(rows) == vectors.count()
    assert [rows[i].n_links for i in ids.tolist()] == (linked.sum(axis=1) - 1).tolist()
    assert [rows[i].component_id for i in ids.tolist()] == ids[lattice._groups(linked)].tolist()
    assert all(rows[i].n_links == 0 and rows[i].component_id == i for i in range(800, 806))


def test_lattice_points_are_nearest():
    points = np.random.default_rng(1).normal(size=(200, 8)) * 2
    home = lattice.nearest_lattice_points(points)
    gaps = ((points - home) ** 2).sum(axis=1)
    assert len(lattice.STEPS) == 240 and all((((points - home - step) ** 2).sum(axis=1) >= gaps - 1e-9).all() for step in lattice.STEPS)


def test_labels_are_a_minimum_cut():
    rng = random.Random(2)
    for _ in range(60):
        size = rng.randint(1, 8)
        scores = [rng.uniform(-2, 2) for _ in range(size)]
        edges = {(a, b): rng.uniform(0, 2) for a, b in itertools.combinations(range(size), 2) if rng.random() < 0.5}

        def cost(labels, scores=scores, edges=edges):
            return (sum(abs(s) for s, content in zip(scores, labels, strict=True) if (s > 0) != content)
                    + sum(w for (a, b), w in edges.items() if labels[a] != labels[b]))

        best = min(map(cost, itertools.product((True, False), repeat=size)))
        assert cost(main_text.cheapest_labels(scores, edges)) == pytest.approx(best)


def test_main_text_of_pages(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "</p>";</script></head><body>
      <header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
      <article><header><h1>Fish &amp; chips</h1></header><p>A  long&nbsp;paragraph about <b>food</b> that goes on.<p>Short.
      <div class="ad">Buy now</div><p>Last &lt;line&gt; of the article.</p><section id="comments"><p>First! Great text, thanks a lot.</p></section>
      </article><aside>Related stories</aside><form><label>Mail</label></form><footer>&copy; us</footer></body></html>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>a<b"), (5, "u", "<" * 3000)],
                                 "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in main_text.extract_main_text(rows).collect()}
    assert texts[1] == "Fish & chips\nA long paragraph about food that goes on.\nShort.\nLast <line> of the article."
    assert texts[2] == texts[3] == ""


@pytest.mark.parametrize("page", [
    "<body><form id=aspnetForm>{menu}<article>{text}</article>{end}</form>",
    "<body><form id=aspnetForm>{menu}<div id=content>{text}</div>{end}</form>",
    "<body>{menu}<div class='has-sidebar'><article>{text}</article><aside>Other stories</aside></div>{end}",
    "<body>{menu}<main><h1></h1><div class='has-sidebar'>{text}</div></main>{end}",
    "<html><head><meta charset=utf-8><title>T</title><body>{menu}<article>{text}</article>{end}",
    "<head><title>T</title>{menu}<div class=post>{text}</div>{end}",
    "<body>{menu}<article>{text}</article><section id=comments><div class=text>{comment}</div></section>{end}",
])
def test_wrappers_do_not_hide_the_main_text(page):
    lines = [f"Paragraph {i} tells at some length how the fish was caught, cleaned, fried and finally eaten." for i in range(4)]
    page = page.format(menu="<nav><a href=/>Home</a></nav>", text="".join(f"<p>{line}</p>" for line in lines),
                       comment="I liked this text a lot and would read more of it. " * 20, end="<footer>All rights reserved</footer>")
    assert main_text.extract_text(page) == "\n".join(lines)
