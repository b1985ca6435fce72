"""Rule-based quality filter with SQL functions only, run as a short-circuit cascade.

Counts over the whole text are columns. Rules on them, and on the text itself,
are conditions in a CASE expression, which stops at the first rule that
rejects. A sample tells how long each rule takes and how much it rejects, and
the rules run in the order of rejections per unit of time. The order changes
the speed, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.llm.rows import WORD_PATTERN

REPEAT_WINDOW = 8
#: The sample for ordering the rules: texts taken at most, their greatest length, and how often each is judged.
SAMPLE_TEXTS, SAMPLE_CHARS, SAMPLE_ROUNDS = 200, 20_000, 5


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a SQL condition over ``text`` and the columns of ``text_measures``."""

    name: str
    rejects: str


#: A document that breaks one of these has too few words, or says the same again and again.
BASE_RULES = (Rule("too few words", "n_words < 20"), Rule("repeats itself", "100 * n_repeat_words > 30 * n_words"))
RULES = (
    Rule("symbols instead of prose", "10 * n_symbols > n_words"),
    Rule("repeated lines", "n_dup_lines > 2 and n_dup_lines > 0.3 * (1 + length(text) - length(replace(text, '\\n', '')))"),
    Rule("words of odd length", "word_chars < 2.5 * n_words or word_chars > 15 * n_words"),
    # Vowel signs count as letters; texts with enough letters proper need no second count.
    # Letters are taken out a run at a time, since matching them one by one is slow.
    Rule(
        "few letters",
        r"length(text) - length(regexp_replace(text, '\\p{L}+', '')) < 0.6 * word_chars"
        r" and length(text) - length(regexp_replace(text, '[\\p{L}\\p{M}]+', '')) < 0.6 * word_chars",
    ),
    Rule("shouting", r"regexp_count(text, '\\p{Lu}') > 0.4 * word_chars"),
    Rule("exclamations", "5 * regexp_count(text, '[!?]') > n_words"),
)


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it any number of times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _without(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _covered(places: Column) -> Column:
    """How many words the windows at these places cover together; places ascend."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(
        places,
        start,
        lambda so_far, at: F.struct(
            (at + REPEAT_WINDOW).alias("end"),
            (so_far["n"] + F.least(F.lit(REPEAT_WINDOW), at + REPEAT_WINDOW - so_far["end"])).alias("n"),
        ),
    )["n"]


def _repeated_places(hashes: Column) -> Column:
    """Places, ascending, of the hashes that occur more than once."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def repeated(ordered: Column) -> Column:
        def place(entry: Column, k: Column) -> Column:
            neighbours = (F.get(ordered, k - 1)["hash"], F.get(ordered, k + 1)["hash"])
            return F.when((neighbours[0] == entry["hash"]) | (neighbours[1] == entry["hash"]), entry["at"])

        return F.sort_array(F.array_compact(F.transform(ordered, place)))

    return _named(ordered, repeated)


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of words which the text holds twice or more, the first included."""

    def windows(own: Column) -> Column:
        last = F.greatest(F.size(own) - REPEAT_WINDOW, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(own, i + k) for k in range(REPEAT_WINDOW)]))

    return _named(
        _named(F.transform(words, lambda word: F.xxhash64(word)), windows),  # each word's text is hashed once
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered(_repeated_places(h))),
    )


def text_measures(text: Column) -> dict[str, Column]:
    """Counts over a whole text, all long: words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(text, F.lit(""))
    counts = _named(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)),
        lambda words: F.struct(F.size(words).alias("n_words"), _repeat_words(words).alias("n_repeat_words")),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return {
        "counts": counts,
        "word_chars": F.length(_without(text, " \t\n\x0b\x0c\r")).cast("long"),
        "n_symbols": (F.length(text) - F.length(_without(text, "#*$%&|<>"))).cast("long"),
        "n_dup_lines": _named(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long"),
    }


def with_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc``, a struct of its own columns, ``id``, ``text`` and the measures."""
    measured = docs.select(
        F.struct("*").alias("doc"),
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        *[c.alias(name) for name, c in text_measures(F.col(text_col)).items()],
    )
    n_words, n_repeat_words = (F.col(f"counts.{n}").cast("long").alias(n) for n in ("n_words", "n_repeat_words"))
    return measured.select("doc", "id", "text", n_words, "word_chars", "n_symbols", "n_dup_lines", n_repeat_words)


def rejected(rules: tuple[Rule, ...]) -> Column:
    """Whether one of the rules rejects; later rules are not evaluated once one does."""
    verdict = F.when(F.lit(False), True)
    for rule in rules:
        verdict = verdict.when(F.expr(rule.rejects), True)
    return verdict.otherwise(False)


def order_rules(measured: DataFrame, rules: tuple[Rule, ...]) -> tuple[Rule, ...]:
    """The rules in the order of their rejections per second, estimated on a bounded sample of texts."""
    taken = measured.where(F.length("text") <= SAMPLE_CHARS).drop("doc", "id").limit(SAMPLE_TEXTS).collect()
    if not taken:
        return rules
    rows = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in row.asDict().items()]) for row in taken])
    sample = measured.sparkSession.range(SAMPLE_ROUNDS).select(F.inline(rows))

    def rejections_and_seconds(condition: str) -> tuple[int, float]:
        began = time.perf_counter()
        found = sample.agg(F.count_if(F.expr(condition))).first()[0]
        return found, time.perf_counter() - began

    rejections_and_seconds("text is null")  # starts what later runs find ready
    _, idle = rejections_and_seconds("text is null")
    value = {}
    for rule in rules:
        found, seconds = rejections_and_seconds(rule.rejects)
        value[rule] = found / max(seconds - idle, 1e-3)
    return tuple(sorted(rules, key=value.__getitem__, reverse=True))


def judge_quality(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Measure every whole text and decide whether to keep the document.

    Returns one row per input row: ``doc`` (a struct of the row's own columns,
    so no name can clash), ``id``, ``text``, the five measures,
    ``base_failed`` and ``kept``. A null text counts as empty and, having too
    few words, fails the base rules. Ids play no part, so they may be null or
    repeat. An empty table gives no rows. Rows are judged where they are read:
    nothing is shuffled, and no source or copy can make a task larger.
    """
    measured = with_measures(docs, id_col, text_col)
    ordered = order_rules(measured, rules)
    base_failed = rejected(BASE_RULES)
    return measured.withColumn("base_failed", base_failed).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(~rejected(ordered))
    )
