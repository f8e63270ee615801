"""Periodic runs against a search by every period. All texts are made up for the tests."""

import random

import pytest

from ohlcforge.llm.repeats import find_runs, periodic_runs, word_codes


def runs_by_period(words, repeats, length):
    """Every longest stretch in which words q apart are equal, unless a shorter period holds it too."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            n = j - i + q
            if n > q and n >= max(length, repeats * q):
                run = words[i : i + n]
                if not any(run[d:] == run[:-d] for d in range(1, q)):
                    found.append((i, n, q))
            i = max(i + 1, j)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("repeats,length", [(4, 6), (2, 2), (2, 6), (3, 5), (4, 1)])
def test_runs_equal_search_by_period(repeats, length):
    rng = random.Random(repeats * 10 + length)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(0, 4)):
            words = [b"%d" % rng.randint(0, rng.choice([1, 3])) for _ in range(rng.randint(0, 30))]
            if words:
                at = rng.randrange(len(words))
                words += (words[at : at + rng.randint(1, 5)] * 10)[: rng.randint(0, 40)]
            texts.append(words)
        expected, at = [], 0
        for words in texts:
            expected += [(s + at, n, q) for s, n, q in runs_by_period(words, repeats, length)]
            at += len(words) + 1
        assert [tuple(r) for r in find_runs(word_codes(texts), repeats, length)] == expected


def test_rare_inputs(spark):
    rows = [
        (1, None, "x", 1),
        (2, "", "x", 1),
        (3, " \n\t", "x", 1),
        (4, "go " * 50_000, "x", 1),
        (5, "a\tb\nc  a b c a b c a b c a d", "x", 1),
        (5, "a\tb\nc  a b c a b c a b c a d", "x", 1),
        (None, "É é É é É é É é", "x", 1),
        (6, "no run  here", "x", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed int").repartition(3)
    got = {(r.doc_id, tuple(tuple(x) for x in r.runs), r.collapsed) for r in periodic_runs(docs).collect()}
    assert got == {
        (1, (), ""),
        (2, (), ""),
        (3, (), ""),
        (4, ((0, 50_000, 1),), "go"),
        (5, ((0, 13, 3),), "a b c d"),
        (None, ((0, 8, 2),), "É é"),
        (6, (), "no run here"),
    }
    assert periodic_runs(docs).count() == len(rows)
    assert periodic_runs(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="at least 2 periods"):
        periodic_runs(docs, repeats=1)
