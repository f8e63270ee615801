"""Quality rules for prose, held as a table of thresholds and compiled into one projection.

Every measure is built from Spark's own column functions, so texts never leave the JVM and the
rules add no shuffle. A rule keeps texts whose measure lies between its bounds.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcforge.sources.tables import table

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Very frequent words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was with as on be at by this are from or an not have "
    "der die das und in zu den von mit ist des im nicht ein eine als auch auf für sich "
    "le la les de des et un une du que qui dans pas est pour par sur au plus "
    "el los las y en del se por con no su al lo como una"
).split()


class Rule(NamedTuple):
    """Keep texts with ``low <= measure <= high``; None is no bound."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


BASE_RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repetitive", "repeat_ratio", high=0.5),
)
PROSE_RULES = (
    Rule("odd_word_length", "mean_word_length", low=1.5, high=25),
    Rule("symbols", "symbol_ratio", high=0.1),
    Rule("few_stop_words", "stop_word_ratio", low=0.02),
    Rule("repeated_lines", "dup_line_ratio", high=0.7),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    trimmed = F.trim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def _repeated(words: Column) -> Column:
    """Number of words inside runs of three words that occur twice or more."""
    runs = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at")),
    )

    def covered(runs: Column) -> Column:
        same = F.filter(
            runs,
            lambda x, i: F.coalesce(x["run"] == F.get(runs, i - 1)["run"], F.lit(False))
            | F.coalesce(x["run"] == F.get(runs, i + 1)["run"], F.lit(False)),
        )
        return _let(
            F.transform(same, lambda x: x["at"]),
            lambda at: F.size(
                F.array_union(at, F.array_union(F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2)))
            ),
        )

    return _let(F.sort_array(runs), covered)


def measures(text: Column) -> Column:
    """A struct of what the rules look at. Null is an empty text; ratios of nothing are 0."""

    def count(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(WHITE_SPACE)) != "")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias(
                "lines"
            ),
            _repeated(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda word: F.lower(word).isin(STOP_WORDS))).alias("n_stop_words"),
        )

    def ratios(n: Column) -> Column:
        def part(a: Column, b: Column) -> Column:
            return F.coalesce(F.try_divide(a, b), F.lit(0.0))

        dup_lines = n["lines"]["all"] - n["lines"]["distinct"]
        return F.struct(
            *[n[x].alias(x) for x in ("n_words", "word_chars", "n_symbols", "n_repeat_words")],
            dup_lines.cast("long").alias("n_dup_lines"),
            part(n["n_repeat_words"], n["n_words"]).alias("repeat_ratio"),
            part(n["word_chars"], n["n_words"]).alias("mean_word_length"),
            part(n["n_symbols"], n["word_chars"]).alias("symbol_ratio"),
            part(n["n_stop_words"], n["n_words"]).alias("stop_word_ratio"),
            part(dup_lines, n["lines"]["all"]).alias("dup_line_ratio"),
        )

    text = F.coalesce(text, F.lit(""))
    return _let(_let(_words(text), count), ratios)


def judge(text: Column, rules: tuple[Rule, ...] = BASE_RULES + PROSE_RULES) -> Column:
    """The measures of a text and ``broken``, the names of the rules that it breaks, as one struct.
    A text that breaks none is fit to keep."""

    def verdict(found: Column) -> Column:
        names = [
            F.when(
                (F.lit(False) if rule.low is None else found[rule.measure] < rule.low)
                | (F.lit(False) if rule.high is None else found[rule.measure] > rule.high),
                rule.name,
            )
            for rule in rules
        ]
        return F.struct(found.alias("measures"), F.array_compact(F.array(*names)).alias("broken"))

    return _let(measures(text), verdict)


def keep_prose(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + PROSE_RULES, column: str = "text") -> DataFrame:
    """The rows whose text breaks no rule, all columns as they are. Null and empty texts are too
    short under the default rules; repeated rows share their fate."""
    return docs.where(F.size(judge(docs[column], rules)["broken"]) == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document: whether it breaks a base rule (too short or
    repetitive), and whether it passes all rules."""
    judged = table(spark, folder, "documents").select("doc_id", judge(F.col("text")).alias("judged"))
    found, broken = F.col("judged.measures"), F.col("judged.broken")
    return judged.select(
        "doc_id",
        *[found[x].alias(x) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        F.arrays_overlap(broken, F.array(*[F.lit(rule.name) for rule in BASE_RULES])).alias("base_failed"),
        (F.size(broken) == 0).alias("kept"),
        broken.alias("broken_rules"),
    )
