"""Quality rules for texts, run as a short-circuit cascade.

Every rule is a condition under which a text is rejected, with whatever it has to compute
for that.  The rules are timed on a bounded sample, and the cascade asks the rule first
that rejects most texts per second of work, so costly rules only see what the cheap ones
let through.  The order never changes a verdict: a text is kept when no rule rejects it.

The measures that every text gets are computed before the cascade; rules may use them at
no cost, and only what they compute beyond them is saved.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import WORD, let, read_table, words_of

LEAST_WORDS = 50
MOST_REPEATED = 50
MEASURES = ("words", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


@dataclass(frozen=True)
class Rule:
    """``rejects``: a condition on the text column; null counts as not rejected."""

    name: str
    rejects: Column


@dataclass(frozen=True)
class Measured:
    """Seconds that ``rule`` took on the sample, and the share of it that it rejected."""

    rule: Rule
    seconds: float
    rejected: float


#: Bits that hold a word's place in a sort key; Spark's texts have fewer words than that.
PLACE_BITS = 31


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a run of three words that occurs at least twice.

    The first occurrence counts too.  Equal runs become neighbours by sorting, so a
    text costs n log n, whatever it repeats: first by a short hash that shares a long
    integer with the run's place, which sorts fast, then the few runs that are left
    by their whole hash.
    """
    def keys(w: Column) -> Column:
        count = F.size(w)
        runs = F.arrays_zip(w.alias("a"), F.slice(w, 2, F.greatest(count - 1, F.lit(0))).alias("b"),
                            F.slice(w, 3, F.greatest(count - 2, F.lit(0))).alias("c"))
        return F.sort_array(F.transform(
            F.slice(runs, 1, F.greatest(count - 2, F.lit(0))),
            lambda x, i: F.shiftleft(F.xxhash64(x["a"], x["b"], x["c"]), PLACE_BITS).bitwiseOR(i.cast("long"))))

    def neighbours(sorted_runs: Column, key) -> Column:
        return F.filter(sorted_runs, lambda x, i: (key(F.get(sorted_runs, i - 1)) == key(x))
                        | (key(F.get(sorted_runs, i + 1)) == key(x)))

    def whole(w: Column, likely: Column) -> Column:
        place = [likely.bitwiseAND((1 << PLACE_BITS) - 1).cast("int") + i for i in range(3)]
        return F.struct(F.xxhash64(*[F.get(w, p) for p in place]).alias("hash"), place[0].alias("at"))

    def places(w: Column) -> Column:
        likely = let(keys(w), lambda k: neighbours(k, lambda x: F.shiftright(x, PLACE_BITS)))
        found = let(F.sort_array(F.transform(likely, lambda x: whole(w, x))),
                    lambda r: neighbours(r, lambda x: x["hash"]))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    return F.aggregate(
        let(words, places), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda total, at: F.struct((total["n"] + F.least(F.lit(3), at - total["last"])).alias("n"), at.alias("last")),
        lambda total: total["n"])


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def default_rules(text: str = "text") -> list[Rule]:
    """Rules that prose of any language passes: bounds on word length, symbols,
    shouting and repeated lines.

    They may use the measures of ``judge_quality`` beside the text.
    """
    t, words = F.coalesce(F.col(text), F.lit("")), F.col("n_words")
    return [
        Rule("word_length", (F.col("word_chars") > 14 * words) | (F.col("word_chars") < 2 * words)),
        Rule("symbols", F.col("n_symbols") * 4 > words),
        Rule("shouting", F.regexp_count(t, F.lit("!!")) * 4 > words),
        Rule("repeated_lines", F.col("n_dup_lines") * 2 > F.size(F.split(t, "\n+"))),
    ]


def measure_rules(sample: DataFrame, rules: Sequence[Rule], least_seconds: float = 0.1,
                  copies: Sequence[int] = (8, 64, 512)) -> list[Measured]:
    """Time each rule on the rows of ``sample`` and count what it rejects.

    A small sample takes Spark longer to start on than to work on.  So each rule runs over
    several copies of it, and the time that the same copies take without a rule is taken
    off; there are more copies until at least ``least_seconds`` are left.
    """
    sample = sample.persist()
    rows = max(sample.count(), 1)

    def run(condition: Column, times: int) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(times)))).agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    idle = {n: min(run(F.col("_copy") < 0, n)[0] for _ in range(2)) for n in copies[:1]}
    measured = []
    for rule in rules:
        for n in copies:
            if n not in idle:
                idle[n] = run(F.col("_copy") < 0, n)[0]
            seconds, rejected = run(rule.rejects, n)
            if seconds - idle[n] >= least_seconds:
                break
        measured.append(Measured(rule, max(seconds - idle[n], 0.0) / n, rejected / n / rows))
    sample.unpersist()
    return measured


def order_rules(measured: Sequence[Measured]) -> list[Rule]:
    """The rules by rejections per second, best first; ties stay in the given order."""
    return [m.rule for m in sorted(measured, key=lambda m: -m.rejected / max(m.seconds, 1e-9))]


def first_rejection(rules: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects the row, else null.

    A CASE expression stops at the first condition that holds, so the later rules
    are not computed for that row.
    """
    name = F.lit(None).cast("string")
    for rule in reversed(rules):
        name = F.when(rule.rejects, F.lit(rule.name)).otherwise(name)
    return name


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures of its texts, in place of columns of the same names."""
    t = F.coalesce(F.col(text), F.lit(""))
    kept = [c for c in docs.columns if c not in MEASURES]
    return (docs.select(*kept, words_of(t).alias("words"))
            .select(*kept, F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    repeated_lines(t).cast("long").alias("n_dup_lines"),
                    repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))
            .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                        | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))))


def judge_quality(docs: DataFrame, text: str = "text", rules: Sequence[Rule] | None = None,
                  sample_rows: int = 1000) -> DataFrame:
    """``docs`` with the measures of its texts and the verdict ``kept``.

    Added columns: n_words, word_chars (characters in words), n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 50 words, or over half of them in repeated runs
    of three) and kept.  They replace columns of the same names.  A null text is an
    empty one and so is rejected.  ``rules`` default to ``default_rules``; they are timed on
    ``sample_rows`` texts, which pass through the driver.
    """
    rules = default_rules(text) if rules is None else rules
    measured = with_measures(docs, text)
    # take() reads no more partitions than it needs.
    some = docs.sparkSession.createDataFrame(docs.select(text).take(sample_rows), docs.select(text).schema)
    cascade = order_rules(measure_rules(with_measures(some, text), rules))
    return measured.withColumn("kept", F.when(F.col("base_failed"), False)
                               .otherwise(first_rejection(cascade).isNull()))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of each document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return judge_quality(docs).drop("text")
