"""Quality rules kept in a ledger, so that a change of policy never has to read the texts again.

One pass measures each text and sets a bit for every rule that it fails. A policy is a pair of masks
over those bits, and the effect of each rule on each policy follows from counting bit patterns.
Everything is a native expression over one row, so the texts are not shuffled.
"""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions.evaluation import with_pushdown_barrier
from stakelens.llm.tasks import to_valid_text
from stakelens.llm.words import WORD_PATTERN

# When a text fails each rule, in terms of its measurements. A rule's bit is its place here, so
# stored ledgers stay valid as long as rules are only added at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_long": "n_words > 100000",
    "odd_word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letters < 70 * word_chars",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "trailing_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
}


def mask_of(rules: Iterable[str]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps a text that fails none of the ``fatal`` rules and at most ``allowance`` of the ``minor`` ones."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    allowance: int = 0

    def keeps(self, failures: Column) -> Column:
        """Whether a text with these failure bits stays."""
        few_minor = (
            F.bit_count(failures.bitwiseAND(mask_of(self.minor))) <= self.allowance
        )
        return (failures.bitwiseAND(mask_of(self.fatal)) == 0) & few_minor


BASE_POLICY = QualityPolicy(1, fatal=("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "many_symbols", "few_letters", "mostly_capitals"),
    minor=(
        "too_long",
        "odd_word_length",
        "repeated_lines",
        "trailing_ellipses",
        "mostly_bullets",
    ),
    allowance=1,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def _sorted_trigrams(words: Column) -> Column:
    """Every run of three words as a struct of the ``phrase`` and its ``place``, equal phrases together."""
    count = F.greatest(F.size(words) - 2, F.lit(0))
    windows = F.transform(
        F.slice(words, 1, count),
        lambda word, place: F.struct(
            F.concat_ws(" ", word, words[place + 1], words[place + 2]).alias("phrase"),
            place.alias("place"),
        ),
    )
    return F.sort_array(windows)


def _count_repeated_words(windows: Column) -> Column:
    """How many words lie in a window that equals a neighbour in the sorted list."""
    repeated = F.filter(
        windows,
        lambda window, at: (window["phrase"] == F.get(windows, at - 1)["phrase"])
        | (window["phrase"] == F.get(windows, at + 1)["phrase"]),
    )
    covered = F.transform(
        repeated["place"], lambda place: F.array(place, place + 1, place + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id`` with the counts that the rules are stated in."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = (
        docs.select("doc_id", with_pushdown_barrier(to_valid_text()).alias("text"))
        .withColumn(
            "words",
            with_pushdown_barrier(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)),
        )
        .withColumn("lines", with_pushdown_barrier(lines))
        .withColumn("windows", with_pushdown_barrier(_sorted_trigrams(F.col("words"))))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_letters": F.length(
            F.regexp_replace(F.concat_ws("", "words"), r"[^\p{L}\p{M}]", "")
        ),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_ellipsis_lines": F.size(
            F.filter("lines", lambda line: line.endswith("...") | line.endswith("…"))
        ),
        "n_bullet_lines": F.size(
            F.filter(
                "lines",
                lambda line: F.left(F.ltrim(line), F.lit(1)).isin("-", "*", "•"),
            )
        ),
    }
    named = F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    return parts.select("doc_id", F.inline(F.array(named)))


def evaluate_quality_rules(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: its ``doc_id``, measurements and ``failures``, a bit for each rule.

    A null text counts as empty, and fails only ``too_short``. Null and repeated ids pass through,
    and other columns are left out. Store the ledger before applying several policies to it.
    """
    bits = [
        F.when(F.expr(fails), mask_of([rule])).otherwise(0).cast("long")
        for rule, fails in RULES.items()
    ]
    return compute_quality_metrics(docs).withColumn(
        "failures", reduce(operator.add, bits)
    )


def apply_quality_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """The ledger with whether each text is ``kept``, and under which ``policy_version``."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(F.col("failures")),
            "policy_version": F.lit(policy.version),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policies: Iterable[QualityPolicy] = POLICIES
) -> DataFrame:
    """For each policy and rule: the texts that fail it, and those that would come back without it.

    The ledger is first reduced to its distinct bit patterns. An empty ledger gives no rows.
    """
    failures = F.col("failures")
    patterns = ledger.groupBy(failures).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    trials = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            (failures.bitwiseAND(mask_of([rule])) != 0).alias("fails"),
            policy.keeps(failures).alias("kept"),
            policy.keeps(failures.bitwiseAND(~mask_of([rule]))).alias("kept_without"),
        )
        for policy in policies
        for rule in RULES
    ]
    return (
        patterns.select("docs", "words", F.inline(F.array(*trials)))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(if(kept, docs, 0)) as docs_kept"),
            F.expr("sum(if(fails, docs, 0)) as docs_failing"),
            F.expr("sum(if(kept_without and not kept, docs, 0)) as docs_regained"),
            F.expr("sum(if(kept_without and not kept, words, 0)) as words_regained"),
        )
    )
