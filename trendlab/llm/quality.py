"""Quality rules as a short-circuit cascade.

A document is dropped by the first rule that rejects it, so the order of the
rules decides only how much work is done, never which documents stay. The
order is estimated: on a sample drawn from the whole table, each rule's work
and share of rejected documents are taken, and rules are sorted by rejections
per unit of work. Work is stated as an expression over the document (how many
characters a rule reads, how many list entries it handles) instead of taken by
a clock, so that reruns find the same order and name the same rule. The
cascade is one CASE expression: later rules are not evaluated for a document
that an earlier one rejects.

A null text counts as an empty one. Repeated rows are judged alike; an empty
table gives an empty result; further columns are carried along.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlab.llm.patterns import SPACE, WORD, let

#: Words in a window whose repetition counts.
REPEAT_WINDOW = 8
#: Rows, about, on which work and rejections are estimated; the verdicts do not depend on it.
SAMPLE_ROWS = 2_000
#: Work of handling one word or line of a list, where reading one character is 1.
ENTRY_WORK = 20


@dataclass(frozen=True)
class Rule:
    """A named condition under which a document is rejected."""

    name: str
    rejects: Column
    #: Estimated work of evaluating the rule for a document.
    work: Column


def _covered_by_repeats(hashes: Column, window: int) -> Column:
    """Words covered by windows whose hash occurs twice or more, from the window hashes in text order."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def positions(pairs: Column) -> Column:
        same = lambda p, k: F.coalesce(F.get(pairs, k - 1)["h"] == p["h"], F.lit(False)) | F.coalesce(F.get(pairs, k + 1)["h"] == p["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(pairs, same), lambda p: p["i"]))

    start = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
    return F.aggregate(
        let(ordered, positions),
        start,
        lambda a, i: F.struct((a["n"] + F.least(F.lit(window), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )


def _repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words inside windows that occur twice or more in the same text, the first occurrence included."""
    hashes = let(words, lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - (window - 1)), lambda i: F.xxhash64(F.slice(w, i, window))))
    repeated = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_covered_by_repeats(h, window)))
    return F.when(F.size(words) > window, repeated).otherwise(F.lit(0))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a)))


def text_measures(text: Column) -> dict[str, Column]:
    """What the rules look at, each computed from the text alone."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": _repeated_lines(text).cast("long"),
        "n_repeat_words": let(words, _repeated_words).cast("long"),
    }


def measure_work(text: Column) -> dict[str, Column]:
    """Estimated work of each of the text measures."""
    length = F.coalesce(F.length(text), F.lit(0)) + 1
    words = ENTRY_WORK * (length / 6)
    return {
        "n_words": length + words,
        "word_chars": 2 * length,
        "n_symbols": length,
        "n_dup_lines": 2 * length + ENTRY_WORK * F.regexp_count(F.coalesce(text, F.lit("")), F.lit("\n")),
        # Every window is cut out of the word list and hashed.
        "n_repeat_words": length + REPEAT_WINDOW * words,
    }


def base_rules(m: dict[str, Column], work: dict[str, Column]) -> list[Rule]:
    """Rules that every kept document must pass: length and repetition."""
    return [
        Rule("too_short", m["n_words"] < 20, work["n_words"]),
        Rule("repeated_passages", 100 * m["n_repeat_words"] > 30 * m["n_words"], work["n_repeat_words"] + work["n_words"]),
    ]


def measure_rules(m: dict[str, Column], work: dict[str, Column]) -> list[Rule]:
    """Limits on symbols, repeated lines and word length."""
    return [
        Rule("symbols", 10 * m["n_symbols"] > m["n_words"], work["n_symbols"] + work["n_words"]),
        Rule("repeated_lines", m["n_dup_lines"] * 20 > m["n_words"], work["n_dup_lines"] + work["n_words"]),
        Rule("word_length", (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]), work["word_chars"] + work["n_words"]),
    ]


def content_rules(text: Column) -> list[Rule]:
    """Rules that read the text again: few letters, a tiny vocabulary, mostly list items, mostly cut-off lines."""
    text = F.coalesce(text, F.lit(""))
    length = F.length(text) + 1
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    lines = count(r"(?md)^.*[^\x20\x09-\x0D]")
    characters = F.length(F.regexp_replace(text, SPACE, ""))
    vocabulary = F.size(F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))))
    return [
        Rule("few_letters", 2 * F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")) < characters, 4 * length),
        Rule("few_distinct_words", vocabulary < 10, length + 2 * ENTRY_WORK * (length / 6)),
        Rule("list_items", (lines >= 5) & (10 * count(r"(?md)^[\x20\t]*[-*•]") > 9 * lines), 2 * length),
        Rule("cut_off_lines", (lines >= 5) & (10 * count(r"(?md)(?:\.\.\.|…)[\x20\t\r]*$") > 3 * lines), 2 * length),
    ]


def default_rules(text: Column) -> list[Rule]:
    """All rules, each computed from the text alone."""
    measures, work = text_measures(text), measure_work(text)
    return base_rules(measures, work) + measure_rules(measures, work) + content_rules(text)


def ordered_by_yield(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules sorted by rejected documents per unit of work, estimated on a sample of the rows of ``docs``."""
    one_in = max(docs.count() // sample_rows, 1)
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(one_in)) == 0)
    rejected = [F.count_if(rule.rejects) for rule in rules]
    seen = sample.agg(*rejected, *(F.coalesce(F.sum(rule.work), F.lit(0)).cast("double") for rule in rules)).first()
    yields = [(seen[i] + 1) / (seen[len(rules) + i] + 1) for i in range(len(rules))]
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-yields[i], i))]


def rejecting_rule(rules: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects the document; null if none does."""
    cascade = F.when(F.coalesce(rules[0].rejects, F.lit(False)), F.lit(rules[0].name))
    for rule in rules[1:]:
        cascade = cascade.when(F.coalesce(rule.rejects, F.lit(False)), F.lit(rule.name))
    return cascade


def with_verdict(docs: DataFrame) -> DataFrame:
    """``docs`` with ``rejected_by``: the rule that drops the document, null for those to keep."""
    return docs.withColumn("rejected_by", rejecting_rule(ordered_by_yield(docs, default_rules(F.col("text")))))


def quality_report(docs: DataFrame) -> DataFrame:
    """Every document's measures and verdict: (doc_id, measures, base_failed, kept, rejected_by).

    The measures are part of the report, so rules on them take no further work
    and come first; the cascade then spares rejected documents the rules that
    read the text again.
    """
    measures, text = text_measures(F.col("text")), F.col("text")
    columns, nothing = {name: F.col(name) for name in measures}, dict.fromkeys(measures, F.lit(0))
    base = base_rules(columns, nothing)
    rules = base + measure_rules(columns, nothing)
    reading = ordered_by_yield(docs.select("doc_id", "text"), content_rules(text))
    measured = docs.select("doc_id", "text", *(c.alias(name) for name, c in measures.items()))
    verdict = rejecting_rule(rules + reading)
    return measured.select(
        "doc_id", *measures, (base[0].rejects | base[1].rejects).alias("base_failed"), verdict.alias("rejected_by")
    ).withColumn("kept", F.col("rejected_by").isNull())
