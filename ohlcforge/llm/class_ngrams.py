"""Log probabilities of texts under a class-based bigram model.

Words found often enough belong to classes. A text's probability is that of its classes, each given
the one before, times that of each word within its class. All other words, unseen ones included, form
one more class, in which a word's probability follows its count plus one.

The classes of the most frequent words are found by exchange: each word in turn moves to the class
where the frequent words before it predict the classes best. Every further word then joins the class
that the classes before it predict best. All counts come from every training text. What the exchange
holds is bounded by ``clustered`` and ``contexts``. Tasks get the counts and classes of the ``listed``
most frequent words; those of further words stay distributed and are joined to the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcforge.llm.staging import stage
from ohlcforge.llm.words import find_words, sliced
from ohlcforge.sources.tables import table

#: Stands for the end of a text.
END = np.uint64(0xE4D)


class ClassModel(NamedTuple):
    """``words`` is sorted and holds the most frequent ones, with each word's class and log10 of its
    count and probability in it. ``steps[a, b]`` is log10 of the chance that class b follows class a,
    ``sizes[a]`` of what counts in class a are divided by; the last class is that of words without
    their own. ``others`` (word, n, class) covers every word not in ``words``, and may cover more."""

    words: np.ndarray
    classes: np.ndarray
    log_counts: np.ndarray
    emissions: np.ndarray
    steps: np.ndarray
    sizes: np.ndarray
    n_tokens: int
    n_words: int
    others: DataFrame


#: Bytes of text whose words a task counts at once.
_COUNTED = 1 << 22


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words and ends of all texts in order, and where each text begins."""
    words = find_words(texts)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def _places(tokens: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Each token's place in the sorted ``words``, or their number for other tokens."""
    if not len(words):
        return np.zeros(len(tokens), np.int64)
    at = np.minimum(np.searchsorted(words, tokens), len(words) - 1)
    return np.where(words[at] == tokens, at, len(words))


def _count_words(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 0, _COUNTED):
            words, n = np.unique(_tokens(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _count_pairs(texts: DataFrame, number: Callable[[np.ndarray], tuple], rows: int, columns: int) -> np.ndarray:
    """How often token kinds follow each other in all texts, as a matrix. ``number`` gives the
    column of each token as the one before, and its row as the one after."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(rows * columns, np.int64)
        for batch in sliced(batches, 0, _COUNTED):
            before, after = number(_tokens(batch.column(0))[0])
            # A text's first word follows the end of the text before it.
            pair = after * columns + np.roll(before, 1) if len(after) else after
            if len(after):
                pair[0] = after[0] * columns + before[-1]
            total += np.bincount(pair, minlength=rows * columns)
        found = np.flatnonzero(total)
        for at in range(0, len(found), 100_000):
            part = found[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], ["pair", "n"])

    sums = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(rows * columns, np.int64)
    out[sums["pair"].to_numpy()] = sums["n"].to_numpy()
    return out.reshape(rows, columns)


def _class_pairs(texts: DataFrame, words: np.ndarray, classes: np.ndarray) -> DataFrame:
    """(before, after, n): how often tokens follow each other in all texts. ``~c`` stands for all
    of ``words`` in class c; other words stand for themselves."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 0, _COUNTED):
            tokens = _tokens(batch.column(0))[0]
            place = _places(tokens, words)
            kinds, after = np.unique(
                np.where(place < len(words), ~classes[place], tokens.view(np.int64)), return_inverse=True
            )
            # The last token ends a text, as does the one before the first.
            pairs, n = np.unique(np.roll(after, 1) * len(kinds) + after, return_counts=True)
            before, after = np.divmod(pairs, max(1, len(kinds)))
            yield pa.RecordBatch.from_arrays([*map(pa.array, (kinds[before], kinds[after], n))], ["before", "after", "n"])

    pairs = texts.mapInArrow(count, "before long, after long, n long")
    return pairs.groupBy("before", "after").agg(F.sum("n").alias("n"))


def _n_log_n(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(after: np.ndarray, n_classes: int, sweeps: int) -> np.ndarray:
    """Class of each word, from ``after[word, context]`` counts; words are in order of frequency.

    Maximises the sum of n log n over (context, class) less that over classes. Ends early when no
    word moves.
    """

    f = _n_log_n
    classes = np.arange(len(after)) % n_classes
    joint = np.zeros((n_classes, after.shape[1]))
    np.add.at(joint, classes, after)
    totals = joint.sum(axis=1)
    for _ in range(sweeps):
        moved = 0
        for word in range(len(after)):
            at = np.flatnonzero(after[word])
            n, old = after[word, at], classes[word]
            joint[old, at] -= n
            totals[old] -= n.sum()
            seen = joint[:, at]
            gain = (f(seen + n) - f(seen)).sum(axis=1) - f(totals + n.sum()) + f(totals)
            new = int(np.argmax(gain))
            new = new if gain[new] > gain[old] + 1e-9 else old
            joint[new, at] += n
            totals[new] += n.sum()
            classes[word] = new
            moved += new != old
        if not moved:
            break
    return classes


def _join_classes(pairs: DataFrame, joint: np.ndarray, min_count: int) -> DataFrame:
    """(word, n, class) of every word that stands for itself in ``pairs``. Those found ``min_count``
    times get the class that gains most in ``joint[class, class before]``, others null."""
    n_classes, f = len(joint), _n_log_n
    totals = joint.sum(axis=1, keepdims=True)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, lists = batch.column(1).to_numpy(), batch.column(2)
            best = []
            for at in range(0, len(batch), 1000):
                part, size = lists[at : at + 1000], n[at : at + 1000]
                before, times = (x.to_numpy() for x in part.flatten().flatten())
                first = np.cumsum(pc.list_value_length(part).to_numpy()) - pc.list_value_length(part).to_numpy()
                seen = joint[:, before]
                gain = np.add.reduceat(f(seen + times) - f(seen), first, axis=1) - f(totals + size) + f(totals)
                best.append(gain.argmax(axis=0))
            found = pa.array(np.concatenate([*best, np.empty(0, np.int64)]).astype(np.int32), mask=n < min_count)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["word", "n", "class"])

    before = F.when(_is_class("before", n_classes), -1 - F.col("before")).otherwise(n_classes)
    words = pairs.where(~_is_class("after", n_classes)).groupBy(F.col("after").alias("word"), before.alias("before"))
    words = words.agg(F.sum("n").alias("n")).groupBy("word")
    words = words.agg(F.sum("n").alias("n"), F.collect_list(F.struct("before", "n")).alias("seen"))
    return words.mapInArrow(choose, "word long, n long, class int")


def _is_class(side: str, n_classes: int) -> Column:
    return F.col(side).between(-1 - n_classes, -1)


def _matrix(pairs: DataFrame, size: int) -> np.ndarray:
    """Counts of class pairs, as ``[before, after]``."""
    found, out = pairs.toArrow(), np.zeros((size, size))
    np.add.at(out, (~found["before"].to_numpy(), ~found["after"].to_numpy()), found["n"].to_numpy())
    return out


def train(
    texts: DataFrame,
    n_classes: int = 64,
    clustered: int = 16_384,
    contexts: int = 128,
    min_count: int = 5,
    listed: int = 262_144,
    sweeps: int = 4,
    smoothing: float = 0.5,
) -> ClassModel:
    """A model of the first column of ``texts``. Words found ``min_count`` times or more get a
    class; those of the ``clustered`` most frequent ones are found first and decide about the others.
    Of these, the ``listed`` most frequent ones are sent to all tasks too, 28 bytes each, so that fewer
    words of the texts need a join. Null is an empty text."""
    counts = stage(_count_words(texts), "word-counts")
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The end of a text is always among them, so that the class before a text's first word is known.
    top = counts.where(F.col("n") >= min_count).orderBy(F.col("word") != int(END), F.desc("n"), "word").limit(clustered)
    top = top.toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    by_rank, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(by_rank)
    words, rank = by_rank[order], np.append(order, len(order))

    k, m = len(words), min(contexts, len(words))
    after = _count_pairs(texts, lambda t: (np.minimum(r := rank[_places(t, words)], m), r), k + 1, m + 1)
    classes = np.append(exchange(after[:k, :m], n_classes, sweeps)[order], n_classes)
    size = n_classes + 1

    pairs = stage(_class_pairs(texts, words, classes), "class-pairs")
    known = pairs.where(_is_class("after", n_classes))
    before = F.when(_is_class("before", n_classes), F.col("before")).otherwise(-1 - n_classes)
    joint = _matrix(known.groupBy(before.alias("before"), "after").agg(F.sum("n").alias("n")), size)
    others = stage(_join_classes(pairs, joint.T[:n_classes], min_count), "word-classes")
    for side in ("before", "after"):
        kind = others.select(F.col("word").alias(side), (-1 - F.coalesce("class", F.lit(n_classes))).alias("kind"))
        named = pairs.where(~_is_class(side, n_classes)).join(kind, side).withColumn(side, F.col("kind").cast("long"))
        pairs = pairs.where(_is_class(side, n_classes)).unionByName(named.drop("kind"))
        pairs = stage(pairs.groupBy("before", "after").agg(F.sum("n").alias("n")), "class-pairs")
    steps = _matrix(pairs, size)
    within = steps.sum(axis=0)
    within[n_classes] += n_words - k - others.where("class is not null").count() + 1
    steps += smoothing
    sizes = np.log10(np.maximum(within, 1))

    more = others.where("class is not null").orderBy(F.desc("n"), "word").limit(listed).toArrow()
    words = np.concatenate([words, more["word"].to_numpy().view(np.uint64)])
    n = np.concatenate([n[order], more["n"].to_numpy()])
    classes = np.concatenate([classes[:k], more["class"].to_numpy()])
    order = np.argsort(words)
    words, n, classes = words[order], n[order], classes[order]
    return ClassModel(
        words,
        np.append(classes, n_classes),
        np.append(np.log10(n + 1), 0.0),
        np.append(np.log10(n) - sizes[classes], 0.0),
        np.log10(steps / steps.sum(axis=1, keepdims=True)),
        sizes,
        int(n_tokens),
        int(n_words),
        others,
    )


def score(docs: DataFrame, model: ClassModel, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) for each row.

    ``score`` is log10 of the text's probability under the model, ``base_score`` that under single
    word counts plus one. Each text has one token more than words, for its end; null is an empty
    text. ``n_known`` counts tokens seen in training. Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model._replace(others=None))

    def score_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, row = shared.value, TaskContext.get().partitionId() << 36
        for batch in sliced(batches, 1):
            tokens, first = _tokens(batch.column(1))
            place = _places(tokens, m.words)
            other = place == len(m.words)
            kind = np.where(other, -1, m.classes[place])
            before = np.roll(kind, 1)
            before[first[:-1]] = m.classes[_places(np.array([END]), m.words)[0]]
            is_open = other | (before < 0)
            sums = [m.log_counts[place], m.emissions[place] + np.where(is_open, 0, m.steps[before, kind])]
            sums = [np.add.reduceat(x, first[:-1]) if len(x) else x for x in sums]

            def lists(chosen: np.ndarray, values: np.ndarray, first: np.ndarray = first) -> pa.Array:
                ends = np.concatenate([[0], np.cumsum(chosen)])[first]
                return pa.ListArray.from_arrays(ends.astype(np.int32), values[chosen])

            rows = np.arange(row, row + len(batch))
            row += len(batch)
            columns = [pa.array(rows), batch.column(0), pa.array(np.diff(first)), *map(pa.array, sums)]
            columns += [lists(other, tokens.view(np.int64)), *(lists(is_open, x.astype(np.int32)) for x in (before, kind))]
            yield pa.RecordBatch.from_arrays(columns, names)

    def score_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        base_size, last = np.log10(m.n_tokens + m.n_words + 1), len(m.sizes) - 1
        for batch in batches:
            ids, n_tokens, base, known, before, kind, seen, own, n_seen, found = batch.columns
            row, before, kind = pc.list_parent_indices(kind).to_numpy(), *(x.flatten().to_numpy() for x in (before, kind))
            other = np.flatnonzero(kind < 0)
            n_others = np.bincount(row[other], minlength=len(batch))
            at, classes = (x.to_numpy() for x in found.flatten().flatten())
            kind = np.where(kind < 0, last, kind)
            kind[other[(np.cumsum(n_others) - n_others)[pc.list_parent_indices(found).to_numpy()] + at]] = classes
            # A word that isn't in ``words`` is also the end of the pair in front.
            chance = m.steps[np.where(before < 0, np.roll(kind, 1), before), kind]
            chance[other] -= m.sizes[kind[other]]
            base = base.to_numpy() + seen.to_numpy() - n_tokens.to_numpy() * base_size
            own = known.to_numpy() + own.to_numpy() + np.bincount(row, chance, len(batch))
            n_known = n_tokens.to_numpy() - n_others + n_seen.to_numpy()
            yield pa.RecordBatch.from_arrays([ids, n_tokens, *map(pa.array, (n_known, base, own))], results)

    id_type = docs.schema[id_column].dataType.simpleString()
    names = ["row", id_column, "n_tokens", "base", "known", "others", "before", "kind"]
    results = [id_column, "n_tokens", "n_known", "base_score", "score"]
    schema = f"row long, `{id_column}` {id_type}, n_tokens long, base double, known double, others array<long>, "
    schema += "before array<int>, kind array<int>"
    rows = stage(docs.select(id_column, text_column).mapInArrow(score_known, schema), "known-scores")
    found = rows.select("row", F.posexplode("others").alias("at", "word")).join(model.others, "word")
    found = found.groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1)).alias("seen"),
        F.sum(F.log10(F.when(F.col("class").isNull(), F.col("n") + 1).otherwise(F.col("n")))).alias("own"),
        F.count("*").alias("n_seen"),
        F.collect_list(F.when(F.col("class").isNotNull(), F.struct("at", "class"))).alias("found"),
    )
    nothing = F.array().cast("array<struct<at:int,class:int>>")
    scored = rows.join(found, "row", "left").select(
        id_column, "n_tokens", "base", "known", "before", "kind",
        *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("seen", "own")),
        F.coalesce("n_seen", F.lit(0)).alias("n_seen"),
        F.coalesce("found", nothing).alias("found"),
    )
    schema = f"`{id_column}` {id_type}, n_tokens long, n_known long, base_score double, score double"
    return scored.mapInArrow(score_others, schema)


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed seventh of all documents, kept from training. Rows without an id are not in it."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under a model that has seen six sevenths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs.where(~held_out()).select("text"))
    return score(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
