"""Quality rules run as a short-circuit cascade.

Some rules need no more than a count, others read the text again.  On a sample,
each rule's time and the share of documents that fail it are measured; the rules
then run in the order of most rejections for the time, and a document that fails
one is not tried on the others.  The order changes only the time, not the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.frames import hash_sample, read_table, staged

_SPACE = r"[\x20\x09-\x0D]"


@dataclass(frozen=True)
class Rule:
    """A named condition on which a document fails; nulls pass."""

    name: str
    fails: Column


def standard_rules() -> list[Rule]:
    """Rules for text that is no prose; they read ``text`` and the counts of :func:`with_text_counts`."""
    text, words = F.col("text"), F.col("n_words")
    return [
        Rule("word_length", ~F.col("word_chars").between(2 * words, 15 * words)),
        Rule("symbols", 10 * F.col("n_symbols") > words),
        Rule("repeated_lines", F.col("n_dup_lines") * 3 > F.regexp_count(text, F.lit("\n")) + 1),
        Rule("capitals", 2 * F.regexp_count(text, F.lit(r"\p{Lu}")) > F.regexp_count(text, F.lit(r"\p{L}"))),
        Rule("wordless", 10 * F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D\p{L}]*+\p{L}[^\x20\x09-\x0D]*+")) < 7 * words),
        Rule("shouting", 10 * F.regexp_count(text, F.lit("!!")) > words),
    ]


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add counts of ``text``: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    A null text counts as empty.  ``n_dup_lines`` counts lines with a word that
    equal an earlier line; ``n_repeat_words`` the words in runs of three that occur
    twice or more in the text.  Columns of ``docs`` with these names are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    text = F.coalesce("text", F.lit(""))
    hashed = F.transform(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda line: F.xxhash64(line))
    rows = docs.drop(*names).withColumns(
        {"_words": F.filter(F.split(text, _SPACE + "++"), lambda word: word != ""), "_lines": hashed}
    )
    word = F.col("_words")
    runs = F.when(
        F.size("_words") > 2,
        F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.xxhash64(word[i], word[i + 1], word[i + 2])),
    )
    rows = rows.withColumn("_runs", runs)
    numbered = F.sort_array(F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    rows = rows.withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), numbered))
    other = F.col("_sorted")
    again = F.filter(
        "_sorted",
        lambda own, i: F.get(other, i - 1)["run"].eqNullSafe(own["run"]) | F.get(other, i + 1)["run"].eqNullSafe(own["run"]),
    )
    inside = F.array_distinct(F.flatten(F.transform(again, lambda own: F.array(own["at"], own["at"] + 1, own["at"] + 2))))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.regexp_replace(text, _SPACE + "++", "")),
        "n_symbols": F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]++", "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(F.size(inside), F.lit(0)),
    }
    return rows.withColumns({name: count.cast("long") for name, count in counts.items()}).drop("_words", "_lines", "_runs", "_sorted")


def order_rules(counted: DataFrame, rules: list[Rule]) -> list[Rule]:
    """``rules`` by rejections for their time, measured on ``counted``, a sample with its text counts."""
    sample = staged(counted, "rule-sample")

    def measured(condition: Column) -> tuple[float, float]:
        started = time.perf_counter()
        share = sample.agg(F.avg(F.coalesce(condition, F.lit(False)).cast("int"))).first()[0] or 0.0
        return time.perf_counter() - started, share

    measured(F.lit(False))
    idle = measured(F.lit(False))[0]
    worth = {}
    for rule in rules:
        seconds, share = min(measured(rule.fails), measured(rule.fails))
        worth[rule.name] = share / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def passes(rules: list[Rule]) -> Column:
    """True if no rule fails; later rules are not evaluated after a failure."""
    verdict = F.when(rules[0].fails, False)
    for rule in rules[1:]:
        verdict = verdict.when(rule.fails, False)
    return verdict.otherwise(True)


def quality_checked_documents(spark: SparkSession, sf_dir: str, sample_rows: int = 2000) -> DataFrame:
    """Counts of every document's text and whether the quality rules keep it.

    The order of the rules is measured on about ``sample_rows`` documents.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    rules = order_rules(with_text_counts(hash_sample(docs, "doc_id", sample_rows)), standard_rules())
    counted = with_text_counts(docs)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", base_failed).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.when(F.col("base_failed"), False).otherwise(passes(rules)).alias("kept"),
    )
