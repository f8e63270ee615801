"""Tree matching against a plain recursive version, and main texts of pages made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ohlcforge.llm import tree_matching, wrapper_text
from ohlcforge.llm.tree_matching import Shapes, Wrapper, _Kind


def _random_tree(rng: random.Random, depth: int = 0) -> tuple:
    below = rng.randint(0, 4) if depth < 4 else 0
    return rng.randint(1, 2) if depth else 0, [_random_tree(rng, depth + 1) for _ in range(below)]


def _nodes(tree: tuple, depth: int = 1) -> list[_Kind]:
    return [n for child in tree[1] for n in [_Kind(child[0], depth), *_nodes(child, depth + 1)]]


def _plain_match(a: tuple, b: tuple) -> int:
    if a[0] != b[0]:
        return 0
    best = [[0] * (len(b[1]) + 1) for _ in range(len(a[1]) + 1)]
    for i, x in enumerate(a[1]):
        for j, y in enumerate(b[1]):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + _plain_match(x, y))
    return 1 + best[-1][-1]


def test_tree_matching_equals_the_plain_version():
    rng = random.Random(7)
    for _ in range(200):
        a, b = _random_tree(rng), _random_tree(rng)
        shapes, best = Shapes(), _plain_match(a, b)
        wrapper = Wrapper.merge(shapes, [_nodes(a)])
        assert sum(s is not None for s in wrapper.slots(shapes, _nodes(b))) == best - 1
        both = Wrapper.merge(shapes, [_nodes(a), _nodes(b)])
        assert len(both.nodes) == len(_nodes(a)) + len(_nodes(b)) - (best - 1)
        again = Shapes().wrapper(both.to_bytes())
        assert again.nodes == both.nodes


def test_long_lists_are_cut_without_loss(monkeypatch):
    rng = np.random.default_rng(3)
    for _ in range(50):
        weights = rng.integers(0, 5, (4, 4))
        rows, columns = rng.integers(0, 4, rng.integers(0, 20)), rng.integers(0, 4, rng.integers(0, 20))
        totals = []
        for cells in (1 << 20, 4):
            monkeypatch.setattr(tree_matching, "_CELLS", cells)
            pairs = tree_matching.best_order(weights, rows, columns)
            assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:], strict=False))
            totals.append(sum(weights[rows[i], columns[j]] for i, j in pairs))
        assert totals[0] == totals[1]


def test_template_of_pages_without_telling_names():
    """No main element and no class names: only the comparison of the pages tells what is content.
    Some pages lack the second box, and stories have different lengths."""
    texts, pages = [], []
    for i in range(12):
        story = [f"Part {k} of story {i}" for k in range(1 + i % 4)]
        box = "<section>Our offices are open on weekdays</section>" if i % 3 else ""
        parts = "".join(f"<p>{p}</p>" for p in story)
        pages.append(f"<body><div>The Daily Test</div>{box}<div>{parts}<p>Write to us</p></div><div>All rights reserved</div></body>")
        texts.append("\n".join(story))
    assert wrapper_text.main_texts(pages) == texts


def test_constant_text_inside_the_main_element():
    page = "<article><h1>Title {0}</h1><div>By our staff<p>Story {0}</p></div><div><div>Get our letter</div></div></article>"
    assert wrapper_text.main_texts([page.format(i) for i in range(6)]) == [f"Title {i}\nStory {i}" for i in range(6)]


def test_few_pages_have_no_template():
    assert wrapper_text.main_texts(["<p>Same</p>", "<p>Same</p><p>More</p>"]) == ["Same", "Same\nMore"]


def test_deeply_nested_pages():
    pages = ["<div>a" * 5000 + f"<p>{i}" for i in range(2)] + ["<div>" * 5000 + "b"]
    assert wrapper_text.main_texts(pages) == ["a\n" * 5000 + "0", "a\n" * 5000 + "1", "b"]


def test_tables_equal_lists_of_pages(spark):
    """The Spark job gives what the same pages give as a list, for hosts with and without templates,
    whatever other columns are called."""
    page = "<body><div>Site {1}</div><div><p>Story {0}</p><p>End</p></div></body>"
    hosts = {"a": 30, "b": 6, "c": 3}
    rows = [(f"http://{h}/{i}", page.format(i, h), i, "x") for h, n in hosts.items() for i in range(n)]
    rows += [rows[0], (None, None, None, None)]
    names = "url string, html string, page int, elements string"
    found = wrapper_text.extract_main_text(spark.createDataFrame(rows, names).repartition(5))
    assert found.columns == ["url", "html", "page", "elements", "text"]
    wanted = {(f"http://{h}/{i}", f"Story {i}" if n >= 5 else f"Site {h}\nStory {i}\nEnd") for h, n in hosts.items() for i in range(n)}
    assert {(r.url, r.text) for r in found.collect()} == wanted | {(None, "")}
    assert found.count() == len(rows) and found.where(F.col("page") == 0).count() == 4
    assert wrapper_text.extract_main_text(found.limit(0)).isEmpty()
