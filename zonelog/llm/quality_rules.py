"""Heuristic quality rules, evaluated once and kept as a ledger of failure bits.

``rule_ledger`` measures every document and sets one bit for each rule that it
fails. Policies are sets of rules, so another policy, or the effect of leaving
a rule out, needs the ledger only and never the texts again. Everything is
built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelog.llm.tables import whole_rows
from zonelog.sources.tables import load_table

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Rules in bit order. A rule's bit never changes; new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "capitals": "2 * n_capitals > word_chars",
    "exclamations": "5 * n_exclamations > n_words",
}

#: Rules of each policy version. Versions stay as they are once used.
POLICIES = {
    "base-1": ("few_words", "repeated_windows"),
    # Repeated lines alone don't make a bad document; line dedup removes them.
    "full-1": tuple(x for x in RULES if x != "repeated_lines"),
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text holds more than once."""

    def covered(places: Column) -> Column:
        step = lambda x, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - x, F.lit(3)))
        return F.aggregate(F.transform(places, step), F.lit(0), lambda a, b: a + b)

    def repeated(windows: Column) -> Column:
        alike = lambda x, i: F.get(windows, i)["hash"].eqNullSafe(x["hash"])
        mark = lambda x, i: F.when(alike(x, i - 1) | alike(x, i + 1), x["place"])
        return F.array_sort(F.array_compact(F.transform(windows, mark)))

    def windows(hashes: Column) -> Column:
        window = lambda x, i: F.struct(
            F.xxhash64(x, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("hash"), i.alias("place")
        )
        whole = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
        return F.sort_array(F.transform(whole, window))

    hashes = F.transform(words, lambda x: F.xxhash64(x))
    return _let(hashes, lambda h: _let(windows(h), lambda w: _let(repeated(w), covered)))


def measures(text: Column) -> Column:
    """A struct of counts over a whole text; a null text counts as empty."""

    def of(text: Column) -> Column:
        chars = F.length(text)
        words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
        lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)
        counts = _let(words, lambda w: F.struct(F.size(w).alias("all"), _repeated_words(w).alias("repeated")))
        filled = _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
        return _let(
            F.struct(counts.alias("words"), filled.alias("lines")),
            lambda c: F.struct(
                c["words"]["all"].cast("long").alias("n_words"),
                _without(text, SPACE).cast("long").alias("word_chars"),
                (chars - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
                c["lines"]["all"].cast("long").alias("n_lines"),
                (c["lines"]["all"] - c["lines"]["distinct"]).cast("long").alias("n_dup_lines"),
                c["words"]["repeated"].cast("long").alias("n_repeat_words"),
                (chars - _without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long").alias("n_capitals"),
                (chars - _without(text, "!")).cast("long").alias("n_exclamations"),
            ),
        )

    return _let(F.coalesce(text, F.lit("")), of)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``ledger``: the measures and ``failed``, one bit per rule.

    Words are runs without ASCII white space. Null and empty texts have no
    words and fail ``few_words`` only. Rows stay as they are, repeated ones
    too; a column named ``ledger`` is replaced.
    """
    docs = docs.drop("ledger")
    # A generator keeps the optimizer from copying the measures into each use.
    measured = docs.select("*", F.explode(F.array(measures(F.col("text")))).alias("ledger"))
    failed = F.lit(0).cast("long")
    for bit, rule in enumerate(RULES.values()):
        names = {x: f"ledger.{x}" for x in rule.split() if x[0].isalpha() and x not in ("or", "and")}
        failed = failed + F.when(F.expr(" ".join(names.get(x, x) for x in rule.split())), 1 << bit).otherwise(0)
    return measured.withColumn("ledger", F.col("ledger").withField("failed", failed))


def policy_mask(rules: Iterable[str]) -> int:
    """The failure bits of some rules."""
    names = list(RULES)
    return sum(1 << names.index(x) for x in set(rules))


def passes_policy(policy: str = "full-1") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("ledger.failed").bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def rule_ablation(ledger: DataFrame, policy: str = "full-1") -> DataFrame:
    """``rule, failed, only``: for each rule of a policy, how many documents fail it.

    ``only`` counts those that fail no other rule of the policy, which are the
    ones that would stay without the rule. Equal sets of bits are counted
    first, so the work after one pass does not grow with the documents.
    """
    mask = policy_mask(POLICIES[policy])
    sets = ledger.groupBy(F.col("ledger.failed").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.array(*[
        F.struct(F.lit(x).alias("rule"), F.lit(policy_mask([x])).cast("long").alias("bit"))
        for x in POLICIES[policy]
    ])
    there = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (
        sets.select("bits", "count", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(there, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("only"),
        )
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures, failure bits and verdict under the full policy."""
    ledger = rule_ledger(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        *[f"ledger.{x}" for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~passes_policy("base-1")).alias("base_failed"),
        passes_policy().alias("kept"),
        F.col("ledger.failed").alias("failed_rules"),
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the full policy, with their own columns.

    Null and empty texts have too few words and go. Rows are judged one by
    one, repeated ones too.
    """
    return rule_ledger(whole_rows(docs, F.col("text"))).where(passes_policy()).select("row.*")
