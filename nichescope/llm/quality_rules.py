"""Rule-based quality filter, cheapest rejection first.

A document is kept if it passes every rule.  The verdict does not depend on the
order of the rules, the work does: a rule, and what it has to count, is only
evaluated for documents that passed all rules before it.  Each rule's run time
and rejection rate are therefore measured on a bounded sample, and the rules
run in the order of rejections per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescope.llm.stages import read_documents, whole_row

SEPARATORS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Rows whose run time and rejections set the order of the rules, and how many
#: runs the shortest is taken of.
SAMPLE_ROWS, RUNS = 500, 5
#: Rules that take less than this share of the slowest one's time count as
#: equally fast: differences between them are noise.
LEAST_COST = 0.1


@dataclass(frozen=True)
class Rule:
    """``rejects`` builds the condition from the text and its measures."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _letters(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


#: A document that fails one of these is too short or too repetitive to judge.
BASE_RULES = (
    Rule("few_words", lambda text, m: m["n_words"] < MIN_WORDS),
    Rule("repeated_words", lambda text, m: 100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"]),
)
#: Thresholds follow common practice for web text; each rejects only what is
#: plainly not prose.
RULES = (
    Rule("symbols", lambda text, m: m["n_symbols"] > 0.1 * m["n_words"]),
    Rule("word_length", lambda text, m: (m["word_chars"] < 3 * m["n_words"]) | (m["word_chars"] > 12 * m["n_words"])),
    Rule("repeated_lines", lambda text, m: m["n_dup_lines"] > 0.3 * m["n_lines"]),
    Rule("few_letters", lambda text, m: _letters(text, r"[^\p{L}]+") < 0.6 * m["word_chars"]),
    Rule("shouting", lambda text, m: _letters(text, r"[^\p{Lu}]+") > 0.5 * m["word_chars"]),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that the text holds twice or
    more; every occurrence counts."""
    def windows(w: Column) -> Column:
        grams = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
        return F.when(F.size(w) >= 4, _let(F.sort_array(grams), repeats)).otherwise(F.lit(0))

    def repeats(s: Column) -> Column:
        twice = F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        # Windows overlap: each adds the words after the end of the last one.
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"])

    return _let(words, windows)


def split_words(text: Column) -> Column:
    return F.filter(F.split(text, SEPARATORS), lambda x: x != "")


def measures(text: Column, words: Column, word_chars: Column) -> dict[str, Column]:
    """What the rules and the report count in a text.  Its words and their
    characters are given, as most rules share them."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.ltrim(x, F.lit(" \t\n\x0b\x0c\r")) != "")
    counts = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_lines": F.size(lines),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(words),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _measured(text: Column, body: Callable[[dict[str, Column]], Column]) -> Column:
    """``body`` of the measures of ``text``."""
    chars = lambda words: F.length(F.array_join(words, ""))
    return _let(split_words(text), lambda words: _let(chars(words), lambda n: body(measures(text, words, n))))


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))


def _passes(rules: Iterable[Rule], text: Column, m: dict[str, Column] | Column) -> Column:
    """Whether no rule rejects the text; the first that does ends the search."""
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        verdict = verdict.when(rule.rejects(text, m), F.lit(False))
    return verdict.otherwise(F.lit(True))


def rule_order(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = BASE_RULES + RULES,
               sample_rows: int = SAMPLE_ROWS) -> list[tuple[Rule, float, float]]:
    """The rules with the seconds that each takes on the sample, its own counts
    included, and the share it rejects; most rejections per second first, and
    as given where that is equal."""
    spark = docs.sparkSession
    # Taken by the driver, so that Spark opens only as many files as it needs.
    texts = docs.select(_text(text_col).alias("text")).limit(sample_rows).collect()
    sample = spark.createDataFrame(texts, "text string").coalesce(1).withColumn("words", split_words(F.col("text")))
    sample = sample.withColumn("chars", F.length(F.array_join("words", ""))).persist()
    text, m = F.col("text"), measures(F.col("text"), F.col("words"), F.col("chars"))
    hits = sample.agg(F.count(F.lit(1)), *[F.count_if(rule.rejects(text, m)) for rule in rules]).first()

    def seconds(condition: Column) -> float:
        began = time.perf_counter()
        sample.agg(F.count_if(condition)).first()
        return time.perf_counter() - began

    conditions = [F.size("words") < F.length("text") - F.length("text"), *[rule.rejects(text, m) for rule in rules]]
    runs = [[seconds(condition) for condition in conditions] for _ in range(RUNS)]
    idle, *taken = map(min, zip(*runs, strict=True))
    sample.unpersist()
    least = max(LEAST_COST * (max(taken, default=0) - idle), 1e-3)
    found = [(rule, max(t - idle, least), n / max(hits[0], 1)) for rule, t, n in zip(rules, taken, hits[1:], strict=True)]
    return sorted(found, key=lambda x: -x[2] / x[1])


def _ordered(docs: DataFrame, text_col: str, rules: tuple[Rule, ...], sample_rows: int) -> list[Rule]:
    return [rule for rule, _, _ in rule_order(docs, text_col, rules, sample_rows)]


def judge(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES,
          sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``row`` (all columns of a document), its measures ``q``, ``failed`` (too
    short or too repetitive) and ``kept``, for every row of ``docs``.

    A null text counts as empty and is not kept.  Repeated rows get the same
    verdict; an empty table gives an empty result.
    """
    order = _ordered(docs, text_col, rules, sample_rows)
    text, q = F.col("text"), F.col("q")
    counted = _measured(text, lambda m: F.struct(*[count.alias(name) for name, count in m.items()]))
    return (docs.select(whole_row(docs), _text(text_col).alias("text")).withColumn("q", counted)
            .withColumn("failed", ~_passes(BASE_RULES, text, q))
            .select("row", "q", "failed", (~F.col("failed") & _passes(order, text, q)).alias("kept")))


def keep_good(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES,
              sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, columns unchanged.  Only what
    the rules need up to the first rejection is counted."""
    order, text = _ordered(docs, text_col, BASE_RULES + rules, sample_rows), _text(text_col)
    return docs.where(_measured(text, lambda m: _passes(order, text, m)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    measured = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge(read_documents(spark, data_dir)).select(
        "row.doc_id", *[f"q.{c}" for c in measured], F.col("failed").alias("base_failed"), "kept")
