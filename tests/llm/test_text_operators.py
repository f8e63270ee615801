"""The text operators against plain Python versions, over small rows with odd cases.

All texts and pages here are made up for the tests.
"""

from __future__ import annotations

import os
import re
import zipfile
from collections import defaultdict
from fractions import Fraction

import pyarrow as pa
import pyarrow.fs as fs
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ohlcforge.llm import (
    archives,
    class_ngrams,
    length_histogram,
    line_runs,
    packing,
    parity_join,
    quality_rules,
    redirects,
    suffix_search,
    wrapper_text,
)
from ohlcforge.llm.encoding import default_tokenizer, encode

LINE = "A line of more than forty characters, shared by all."
TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "Two words",
    LINE,
    f"  {LINE.upper()}\t\nown",
    f"{LINE}\nother\n{LINE}",
    "the cat sat on the mat and the cat sat on the rug " * 400,
    "x" * 300_000,
    "Übung  macht\n\n den  Meister 漢字 🙂 <|endoftext|>",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Each text once, then all again with the id of the last row repeated."""
    rows = [(i, text, 1, "a") for i, text in enumerate(TEXTS * 2)]
    rows.append(rows[-1])
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, row string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_encoding_equals_the_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    found = encode(pa.array(TEXTS), default_tokenizer())
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found.ids[found.first[i] : found.first[i + 1]].tolist() == ids


def test_context_limits(docs, empty):
    lengths = [len(encode(pa.array([t]), default_tokenizer()).ids) for t in (r.text for r in docs.collect())]
    rows = length_histogram.context_limits(length_histogram.count_lengths(docs, default_tokenizer())).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.tokens_from == sum(n for n in lengths if n >= r.n_tokens)
        assert r.quantile == pytest.approx(sum(n <= r.n_tokens for n in lengths) / len(lengths))
    assert length_histogram.context_limits(length_histogram.count_lengths(empty, default_tokenizer())).isEmpty()


def test_packing_round_trip(docs, empty):
    pieces = packing.pack_documents(docs.where("doc_id < 21"), default_tokenizer()).collect()
    texts, windows = defaultdict(dict), defaultdict(list)
    for p in pieces:
        texts[p.doc_id][p.start] = p.ids
        windows[p.sequence_id, p.sequence_length].append((p.offset, p.length))
    for i, text in enumerate((TEXTS * 2)[:21]):
        ids = [*encode(pa.array([text]), default_tokenizer()).ids.tolist(), 0]
        packed = b"".join(texts[i][start] for start in sorted(texts[i]))
        assert packed == b"".join(n.to_bytes(4, "little") for n in ids)
    for (_, size), parts in windows.items():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] == size and size <= 1024 and size & (size - 1) == 0
    assert packing.pack_documents(empty, default_tokenizer()).isEmpty()


def test_quality_measures(docs):
    rows = docs.select("text", quality_rules.measures(F.col("text")).alias("m")).collect()
    for text, m in rows:
        words, runs = re.findall(r"[^\x20\x09-\x0D]+", text or ""), defaultdict(list)
        for i in range(len(words) - 2):
            runs[tuple(words[i : i + 3])].append(i)
        repeated = {k for at in runs.values() if len(at) > 1 for i in at for k in (i, i + 1, i + 2)}
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert quality_rules.keep_prose(docs).columns == docs.columns


def test_shared_lines(docs, empty):
    found = {r.doc_id: r.text for r in line_runs.dedup_lines(docs, batches=6).collect()}
    assert found[5] == "" and found[6] == "own" and found[7] == "other" and found[0] is None
    assert found[18] == TEXTS[7] and found[17] == "own"
    assert line_runs.dedup_lines(docs).count() == docs.count()
    assert line_runs.dedup_lines(empty).isEmpty()


def test_near_copies(spark, empty):
    base = [f"w{i}" for i in range(60)]
    texts = [base, [*base[:59], "new"], [*base[:30], "x", *base[31:]], ["a", "b"], ["A", "B"], ["a", "b", "c"], []]
    rows = [(10 + i, " ".join(t)) for i, t in enumerate(texts)] + [(20, None), (10, " ".join(base))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.id: (r.n_shingles, r.component_id) for r in parity_join.near_equal_groups(frame, 3, Fraction(9, 10)).collect()}
    # One changed word inside changes 3 of 58 shingles: 55 of 61 are common.
    assert found == {
        10: (58, 10), 11: (58, 10), 12: (58, 10), 13: (1, 13), 14: (1, 13), 15: (1, 15), 16: (0, 16), 20: (0, 20)
    }
    assert parity_join.near_equal_groups(empty).isEmpty()


def test_near_copy_links(spark, empty):
    """Every similar pair has its link, also inside a group that fewer links hold together."""
    texts = [[f"w{i}" for i in range(100)] for _ in range(6)]
    for k in range(1, 5):
        texts[k][20 * k] = "new"
    texts += [["a"], ["b"], []]
    sets = [{tuple(t[i : i + 3]) for i in range(max(1, len(t) - 2))} if t else set() for t in texts]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    like = {(i, j) for i, x in enumerate(sets) for j, y in enumerate(sets) if i < j and 10 * len(x & y) >= 8 * len(x | y) > 0}
    links, counts = parity_join.near_equal_links(frame, 3, Fraction(8, 10))
    assert sorted(map(tuple, links.collect())) == sorted((i, j) for i, j in like if j != 5 and i != 5)
    assert dict(map(tuple, counts.collect())) == {i: sum(i in pair for pair in like) for i in range(len(texts))}
    assert all(t.isEmpty() for t in parity_join.near_equal_links(empty))


@pytest.mark.parametrize("block_bytes", [1, 1_000_000])
def test_passages(spark, empty, block_bytes):
    frame = spark.createDataFrame(
        [(1, "a b c d x"), (2, None), (3, ""), (4, "B c! d a b"), (4, "B c! d a b")], "doc_id int, text string"
    )
    items = spark.createDataFrame([("i", "b c"), ("j", "c d a"), (None, "x"), ("k", None)], "item_id string, text string")
    rows = suffix_search.find_passages(frame, items, block_bytes=block_bytes).orderBy("doc_id").collect()
    assert [(r.passages.n_words, [tuple(s) for s in r.passages.spans], sorted(r.passages["items"])) for r in rows] == [
        (5, [(1, 3), (4, 5)], ["i"]), (0, [], []), (0, [], []), (5, [(0, 4)], ["i", "j"]), (5, [(0, 4)], ["i", "j"])
    ]
    assert suffix_search.find_passages(empty, items).isEmpty()
    assert suffix_search.drop_contaminated(frame, items.limit(0)).count() == 5


def test_class_model_beats_word_counts_on_held_out_text(spark, sf001, empty):
    rows = class_ngrams.document_scores(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[0] > rows[1]
    model = class_ngrams.train(empty.select("text"))
    scored = class_ngrams.score(spark.createDataFrame([(1, None), (None, "a b")], "doc_id int, text string"), model)
    assert sorted((r.n_tokens, r.n_known) for r in scored.collect()) == [(1, 0), (3, 0)]


@pytest.mark.parametrize("listed", [0, 2, 100])
def test_every_repeated_word_has_a_class(spark, listed):
    """However few words the exchange takes and tasks get, a text's probability is that of a plain class model."""
    texts = [f"the {a} {b} the {a} now" for a in ("cat", "dog", "cow") for b in ("sat", "ran", "ate")] * 2 + ["once"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string").repartition(3)
    model = class_ngrams.train(frame.select("text"), n_classes=3, clustered=4, contexts=2, listed=listed)
    kinds = {r.word: (r.n, r["class"]) for r in model.others.collect()}
    assert sorted(n for n, kind in kinds.values() if kind is not None) == [6, 6, 6, 12, 12]
    assert [n for n, kind in kinds.values() if kind is None] == [1]

    tokens, first = class_ngrams._tokens(pa.array(texts))
    known = dict(zip(model.words.tolist(), model.classes.tolist(), strict=False))
    kind = [known[t] if t in known else kinds[t - (t >> 63 << 64)][1] for t in tokens.tolist()]
    kind = [3 if k is None else k for k in kind]
    steps, sizes, n = defaultdict(lambda: 0.5), defaultdict(int), defaultdict(int)
    for i, t in enumerate(tokens.tolist()):
        steps[kind[i - 1], kind[i]] += 1
        sizes[kind[i]] += 1
        n[t] += 1
    for r in class_ngrams.score(frame, model).collect():
        chance = 1.0
        for i in range(first[r.doc_id], first[r.doc_id + 1]):
            before = kind[i - 1] if i > first[r.doc_id] else kind[-1]
            chance *= steps[before, kind[i]] / sum(steps[before, k] for k in range(4))
            t = int(tokens[i])
            chance *= (n[t] + 1) / (sizes[3] + 2) if kind[i] == 3 else n[t] / sizes[kind[i]]
        assert 10**r.score == pytest.approx(chance)
        assert r.n_known == r.n_tokens


def test_url_verdicts(spark):
    urls = ["http://Example.org/es/1", "http://a.net/x", "https://www.a.net/x/#y", "http://b.net/", None, "nothing",
            "http://b.example.org/en/2?q", "http://c.com/de/2"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id int, url string, other string")
    links = spark.createDataFrame([("http://a.net/x", "http://c.com/de/1"), ("http://b.net/", "http://c.com/de/2"),
                                   ("http://b.net", "http://x.org/")], "url string, target string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in redirects.judge_urls(pages, links).collect()}
    assert found == {
        0: ("example.org", "example.org/es/", "block"), 1: ("a.net", None, "block"), 2: ("www.a.net", None, "block"),
        3: ("b.net", None, "allow"), 4: ("", None, "allow"), 5: ("", None, "allow"),
        6: ("b.example.org", "org/", "allow"), 7: ("c.com", "com/de/", "block"),
    }


def test_relative_links(spark):
    canonical, refresh = "<link rel=canonical href='{}'>", '<meta http-equiv="refresh" content="0;url={}">'
    cases = [
        (canonical, "/de/1?a=1&amp;b=2", "http://a.com/de/1?a=1&b=2"), (refresh, "/new", "http://a.com/new"),
        (canonical, "//b.com/x", "http://b.com/x"), (canonical, "y", "http://a.com/p/y"), (refresh, "?r", "http://a.com/p/q?r"),
        (canonical, "../../de/./2/..", "http://a.com/de/"), (canonical, "https://c.com/a", "https://c.com/a"),
        ("<base href=/en/>" + canonical, "3", "http://a.com/en/3"), (canonical, "mailto:a", None), (canonical, "", None),
    ]
    rows = [(f"http://a.com/p/q?{i}#f", html.format(target)) for i, (html, target, _) in enumerate(cases)]
    rows += [("http://a.com", canonical.format("z")), ("nothing", canonical.format("/z")), (None, canonical.format("/z"))]
    pages = spark.createDataFrame(rows, "url string, html string")
    links = redirects.page_links(pages)
    wanted = {rows[i][0]: target for i, (_, _, target) in enumerate(cases) if target} | {"http://a.com": "http://a.com/z"}
    assert {r.url: r.target for r in links.collect()} == wanted
    # /de/ of any .com host is blocked, and so is the page that names an address there as its own.
    pages = spark.createDataFrame([("http://a.com/p", canonical.format("/de/1"))], "url string, html string")
    assert redirects.judge_urls(pages, redirects.page_links(pages)).first().verdict == "block"


def test_archives_round_trip(spark, tmp_path):
    rows = [(3, "http://a", "same"), (1, "http://b\n", "same"), (2, None, None), (4, "u", "é" * 70_000), (None, "v", "w")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = archives.read_records(archives.archive_index(archives.write_archives(pages, f"file://{tmp_path}/a")))
    found = {r.page: r for r in records.collect()}
    assert (found["3"].record_type, found["3"].refers_to, found["3"].payload_bytes) == ("revisit", "1", 4)
    assert {k: r.payload.decode() for k, r in found.items() if k != "3"} == {
        "1": "same", "2": "", "4": "é" * 70_000, None: "w"
    }


def test_archives_with_several_members(spark, tmp_path):
    records = {name: archives._record(name, "http://a", name.encode(), None, "2024-01-01T00:00:00Z") for name in "ab"}
    path = tmp_path / "a.wacz"
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("pages/pages.jsonl", "{}" * 100, zipfile.ZIP_DEFLATED)
        lines = []
        for name, record in records.items():
            archive.writestr(f"archive/{name}.warc.gz", record)
            lines.append(f'a)/ 2024 {{"offset": "0", "length": "{len(record)}", "filename": "{name}.warc.gz"}}')
        archive.writestr("indexes/all.cdx", "\n".join(lines), zipfile.ZIP_DEFLATED)
    index = archives.archive_index(spark.createDataFrame([(f"file://{path}",)], "path string"))
    assert {r.page: r.payload.decode() for r in archives.read_records(index).collect()} == {"a": "a", "b": "b"}


def test_zip64_directory(tmp_path):
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as archive, archive.open("m", "w", force_zip64=True) as member:
        member.write(b"inside")
    with fs.LocalFileSystem().open_input_file(str(path)) as file:
        (member,) = archives.stored_members(file)
        file.seek(member.start)
        assert file.read(member.size) == b"inside"


def test_main_text_without_marked_parts():
    page = "<body><div>Site name</div><ul><li><a href=a>L{0}</a><li><a href=b>M{0}</a></ul><div><p>Story {0} &amp;\n more"
    page += "<p>End {0}</div><div class='comments'>Reader {0}</div></body>"
    texts = wrapper_text.main_texts([page.format(i) for i in range(8)] + [""])
    assert texts == [f"Story {i} & more\nEnd {i}" for i in range(8)] + [""]


def test_page_texts_cover_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "http://a/b", "<article>x<br>y</article>")] * 2,
                                  "page_id int, url string, html string")
    found = wrapper_text.extract_main_text(pages).collect()
    assert sorted((r.page_id, r.text) for r in found) == [(1, ""), (1, ""), (2, "x y"), (2, "x y")]


def test_layout_names_around_the_main_part():
    page = "<body class='single-post has-sidebar'><div class='with-menu'><article>Story<div class='share'>Send</div>"
    page += "</article></div><div class='related'><article>More</article></div></body>"
    assert wrapper_text.main_texts([page, "<body class='no-sidebar'><p>Plain</body>"]) == ["Story", "Plain"]


def test_templates_come_from_all_distinct_pages_of_a_host(spark):
    page = "<body><div>Site name</div><div><p>Story {}</div></body>"
    rows = [(i, f"http://a/{i}", page.format(max(i, 30))) for i in range(36)]
    frame = spark.createDataFrame(rows, "page_id int, url string, html string")
    for parts in (1, 12):
        found = wrapper_text.extract_main_text(frame.repartition(parts)).collect()
        assert {r.page_id: r.text for r in found} == {i: f"Story {max(i, 30)}" for i in range(36)}


def test_boxes_repeated_inside_the_main_part():
    page = "<article><p>Story {0}</p><div>Get our letter</div><p>End {0}</p></article>"
    assert wrapper_text.main_texts([page.format(i) for i in range(6)]) == [f"Story {i}\nEnd {i}" for i in range(6)]
