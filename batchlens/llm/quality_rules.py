"""Quality rules whose verdicts are kept in a ledger.

Each rule is evaluated once. The ledger stores a document's measurements and
one bit per failed rule, so that another policy, or the effect of leaving a
rule out, needs no second look at the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.statistics import MEASURES, measures

#: A rule's bit is its place here; new rules go to the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "shouting": "2 * n_upper > word_chars",
    "exclamations": "2 * n_exclamations > n_words",
}
#: What a policy rejects: documents that fail any of its rules.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "2026-1": tuple(RULES),
}
LATEST = "2026-1"


def rule_bits(*names: str) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in names)


def fails(policy: str, failures: str = "failures") -> Column:
    """Whether a document fails a rule of the policy."""
    return F.col(failures).bitwiseAND(F.lit(rule_bits(*POLICIES[policy]))) != 0


def _judged(docs: DataFrame, text_col: str) -> DataFrame:
    """(row: the whole row of ``docs``, its measurements, failures)."""
    measured = docs.select(F.struct(*docs.columns).alias("row"), measures(text_col).alias("measured"))
    failures = sum((F.expr(rule).cast("long") * (1 << bit) for bit, rule in enumerate(RULES.values())),
                   F.lit(0).cast("long"))
    return measured.select("row", "measured.*").withColumn("failures", failures)


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, its measurements, and
    ``failures``, a long with one bit per failed rule. A null text has the
    measurements of an empty one and fails ``few_words``. A null id and
    repeated rows are judged like any others."""
    judged = _judged(docs.select(id_col, text_col), text_col)
    return judged.select(F.col("row")[id_col].alias(id_col), *MEASURES, "failures")


def drop_low_quality(docs: DataFrame, policy: str = LATEST, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that a policy keeps, with all their columns."""
    return _judged(docs, text_col).where(~fails(policy)).select("row.*")


def ablations(ledger: DataFrame, policy: str = LATEST) -> DataFrame:
    """(rule, n_failed, n_only): per rule of a policy, the documents that
    fail it, and those that fail no other rule and so would be kept without
    it. The ledger shrinks to one row per set of failed rules first."""
    sets = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(rule_bits(*POLICIES[policy]))).alias("failed")).count()
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(rule_bits(r)).alias("bit")) for r in POLICIES[policy]))
    each = sets.select("failed", "count", F.inline(rules))
    hit, only = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed") == F.col("bit")
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(only, F.col("count"))), F.lit(0)).alias("n_only"))
