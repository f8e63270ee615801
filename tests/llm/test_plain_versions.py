"""Text operators against plain Python versions, over random rows made up for the tests."""

from __future__ import annotations

import random

import pytest

from ohlcforge.llm import archives, line_runs, redirects, suffix_search


def _passages(text: str | None, items: list[tuple], window: int) -> tuple:
    words, hit, names, longest = (text or "").split(), set(), set(), 0
    for name, item in items:
        item = (item or "").split()
        n = min(window, len(item))
        for i in range(len(words)):
            for j in range(len(item) - n + 1 if item else 0):
                size = 0
                while i + size < len(words) and j + size < len(item) and words[i + size] == item[j + size]:
                    size += 1
                if size >= n:
                    hit |= set(range(i, i + size))
                    names.add(name)
                    longest = max(longest, size)
    return len(words), len(hit), sorted(names - {None}), longest


@pytest.mark.parametrize("block_bytes", [20, 1_000_000])
def test_passages_of_random_texts(spark, block_bytes):
    rng = random.Random(5)

    def text(most: int) -> str:
        return " ".join(rng.choices("abcx", k=rng.randint(0, most)))

    items = [("i", "a b x b a"), ("i", "c c c"), ("j", "x"), (None, "a a a"), ("k", None)] + [(f"n{i}", text(7)) for i in range(4)]
    items = [(name, item) for name, item in items if item != "x"]
    rows = [(0, "x b x b x"), (1, None)] + [(i, text(25)) for i in range(2, 60)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    tests = spark.createDataFrame(items, "item_id string, text string")
    found = suffix_search.find_passages(docs, tests, window=3, block_bytes=block_bytes)
    found = found.select("doc_id", "passages", suffix_search.n_hit(found.passages).alias("n_hit")).collect()
    assert {r.doc_id: (r.passages.n_words, r.n_hit, sorted(r.passages["items"]), r.passages.longest) for r in found} == {
        i: _passages(text, items, 3) for i, text in rows
    }


def test_verdicts_of_random_links(spark):
    """Allow wins in a group of linked addresses, whatever other columns are called."""
    rng = random.Random(2)
    urls = [f"http://{host}/{i}" for i in range(20) for host in ("a.net", "b.org", "c.net")]
    urls += [f"http://d.com/de/{i}" for i in range(20)] + [None, None, "no address"]
    links = [(rng.choice(urls[:80]), rng.choice(urls[:80])) for _ in range(45)]
    group = {u: {u} for u in urls}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for u in group[a]:
                group[u] = group[a]

    def verdict(url: str | None) -> str:
        if url and "d.com" in url:
            return "block"
        around = [u for u in group[url] if u]
        return "block" if not any(".org" in u for u in around) and any("d.com" in u for u in around) else "allow"

    pages = spark.createDataFrame([(u, i, i, i) for i, u in enumerate(urls)], "url string, node int, root int, group int")
    found = redirects.judge_urls(pages, spark.createDataFrame(links, "url string, target string"))
    assert found.columns == ["url", "node", "root", "group", "host", "path", "rule", "verdict"]
    assert sorted((r.group, r.node, r.verdict) for r in found.collect()) == [(i, i, verdict(u)) for i, u in enumerate(urls)]


def test_archived_records_of_random_pages(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, f"http://a/{i}", rng.choice(["", None, "é", "short", "a longer page " * 9, str(i)])) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    written = archives.write_archives(pages, f"file://{tmp_path}/a", min_revisit_bytes=3)
    found = {int(r.page): r for r in archives.read_records(archives.archive_index(written)).collect()}
    first: dict[str, int] = {}
    for i, url, html in rows:
        payload = (html or "").encode()
        holder = first.setdefault(html or "", i) if len(payload) >= 3 else i
        r = found.pop(i)
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), archives.payload_digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if holder == i else ("revisit", str(holder)))
        assert r.payload == (payload if holder == i else None)
    assert not found


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_shared_lines_of_random_texts(spark, batches):
    """Some lines are in most documents, some reach the limit only with the last batch. Other columns may have any name."""
    rng = random.Random(batches)
    lines = ["", "short", *(f"line number {i} is long enough" for i in range(40))]
    weights = [3, 3, *(30 / (i + 1) for i in range(40))]
    rows = [(i, "\n".join(rng.choices(lines, weights, k=rng.randint(1, 9)))) for i in range(-20, 60)]
    rows += [rows[3], (61, None), (None, lines[2]), (None, f"{lines[2].upper()} \n{lines[3]}")]
    holders: dict[str, set] = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(line.strip().lower(), set()).add(i)

    def kept(i: int | None, text: str | None) -> str | None:
        if text is None:
            return None

        def stays(line: str) -> bool:
            of = holders[line.strip().lower()]
            return len(line.strip()) < 20 or len(of) < 5 or i == max(x for x in of if x is not None)

        return "\n".join(line for line in text.split("\n") if stays(line))

    frame = spark.createDataFrame([(i, text, 1, 2) for i, text in rows], "doc_id long, text string, positions int, last_doc int")
    found = line_runs.dedup_lines(frame, min_chars=20, batches=batches)
    assert found.columns == frame.columns
    expected = [(i, kept(i, text)) for i, text in rows]
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(expected, key=str)
    assert sum(a != b for a, b in zip(expected, rows)) > 20
