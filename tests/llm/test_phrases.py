"""Phrases against counts of every phrase in plain Python. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ohlcforge.llm.phrases import collocations

WORDS = ["The", "the", "cat", "sat", "on", "mat", "Ünï", "É", "a.b", "x,y", "dog\n", "end.", "z\t", "漢"]


def plain(rows, min_count, max_words, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    counts["und" if lang is None else lang][tuple(words[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        n = sum(a for phrase, a in f.items() if len(phrase) == 1)
        frequent = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= min_count}
        found = []
        for phrase, a in frequent.items():
            size = len(phrase)
            if any(
                b >= a and len(longer) > size and any(longer[i : i + size] == phrase for i in range(len(longer)))
                for longer, b in frequent.items()
            ):
                continue
            cuts = [(f[phrase[:k]], f[phrase[k:]]) for k in range(1, size)]
            score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [
        " ".join(rng.choice(WORDS[: rng.randint(2, len(WORDS))]) for _ in range(rng.randint(0, 60))) for _ in range(150)
    ]
    return [(rng.choice(["en", "de", None, ""]), t) for t in [*texts, None, "", " \t", "hot hot " * 20_000]]


@pytest.mark.parametrize("min_count,max_words,top,bits", [(3, 5, 2000, 27), (2, 3, 10, 15), (4, 2, 50, 27), (3, 5, 40, 4)])
def test_equals_plain_counts(spark, rows, min_count, max_words, top, bits):
    # A table of few bits lets every phrase through; the result must not change.
    named = [(*row, "other", 1) for row in rows]
    docs = spark.createDataFrame(named, "lang string, text string, word string, n int").repartition(5)
    got = sorted(tuple(r) for r in collocations(docs, min_count, max_words, top, bits).collect())
    assert got == plain(rows, min_count, max_words, top)


def test_words_that_are_names_of_languages(spark):
    # "und" in a "de" text and "de" in a text without a language are two words.
    rows = [("de", "und und en en"), (None, "de de de en"), ("en", "de de und und"), ("und", "und de en")] * 3
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    assert sorted(tuple(r) for r in collocations(docs, 3, 4, 100, 15).collect()) == plain(rows, 3, 4, 100)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
