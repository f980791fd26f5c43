"""Document quality rules, applied as a short-circuit cascade.

A document is dropped by the first rule it fails, and later rules are skipped. Running cheap rules
with high rejection rates first minimizes the work. Cost and rejection rate depend on the corpus, so
both are measured on a sample. Rule order affects only the cost, never which documents are kept.
"""

import math
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    size,
    try_divide,
    when,
)

from saltsieve.llm import text_measures as measures
from saltsieve.llm.support.columns import count_matches, null_to_empty, evaluate_once
from saltsieve.session import core_count
from saltsieve.storage.scratch import persisted

SAMPLE_ROWS = 2_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Timings are noisy, so floor each rule's cost at this fraction of the most expensive rule's cost.
_MIN_RELATIVE_COST = 0.02


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate. Its input text is never null; a null result counts as a pass."""

    name: str
    rejects: Callable[[Column], Column]


def too_few_words(min_words: int = MIN_WORDS) -> Rule:
    """Reject texts with fewer than ``min_words`` words."""
    return Rule("too_few_words", lambda text: ~measures.has_words(text, min_words))


def repeated_phrases(max_percent: int = MAX_REPEATED_PERCENT) -> Rule:
    """Reject texts with more than ``max_percent`` of their words in repeated three-word phrases."""

    def is_repetitive(words: Column) -> Column:
        return _exceeds_percent(
            measures.count_repeated_phrase_words(words), max_percent, size(words)
        )

    return Rule(
        "repeated_phrases",
        lambda text: evaluate_once(measures.words(text), is_repetitive),
    )


def repeated_lines(max_percent: int = 50) -> Rule:
    """Reject texts in which more than ``max_percent`` of the lines duplicate an earlier line."""

    def is_repetitive(lines: Column) -> Column:
        return _exceeds_percent(measures.repeats(lines), max_percent, size(lines))

    return Rule(
        "repeated_lines",
        lambda text: evaluate_once(measures.lines(text), is_repetitive),
    )


def character_ratio_rule(name: str, pattern: str, max_percent: int) -> Rule:
    """Reject texts with more than ``max_percent`` of their characters in the class ``pattern``."""
    return Rule(
        name,
        lambda text: _exceeds_percent(
            count_matches(text, pattern), max_percent, length(text)
        ),
    )


def line_ratio_rule(
    name: str, pattern: str, max_percent: int, min_lines: int = 5
) -> Rule:
    """Reject texts with ``min_lines`` or more lines if over ``max_percent`` match ``pattern``."""

    def exceeds_line_ratio(lines: Column) -> Column:
        num_matching = size(F.filter(lines, lambda line: line.rlike(pattern)))
        return (size(lines) >= min_lines) & _exceeds_percent(
            num_matching, max_percent, size(lines)
        )

    return Rule(
        name, lambda text: evaluate_once(measures.lines(text), exceeds_line_ratio)
    )


def odd_word_length(min_length: int = 2, max_length: int = 16) -> Rule:
    """Reject texts whose mean word length is out of range. Assumes space-delimited words."""

    def is_out_of_range(words: Column) -> Column:
        mean_length = try_divide(measures.count_characters(words), size(words))
        return ~mean_length.between(min_length, max_length)

    return Rule(
        "odd_word_length",
        lambda text: evaluate_once(measures.words(text), is_out_of_range),
    )


# Content rules check for enough non-repetitive text; style rules check that it looks like prose.
CONTENT_RULES = (too_few_words(), repeated_phrases())
STYLE_RULES = (
    character_ratio_rule("symbols", measures.SYMBOL, 7),
    character_ratio_rule("capitals", r"\p{Lu}", 40),
    character_ratio_rule("digits", "[0-9]", 40),
    repeated_lines(),
    line_ratio_rule("bullet_list", r"^\s*[-*•]\s", 90),
    line_ratio_rule("teasers", r"(\.\.\.|…)\s*$", 50),
    odd_word_length(),
)
RULES = (*CONTENT_RULES, *STYLE_RULES)


def fails_content_rules(n_words: str, n_repeat_words: str) -> Column:
    """Return whether a text fails ``CONTENT_RULES``, using two precomputed statistics columns."""
    is_repetitive = _exceeds_percent(
        col(n_repeat_words), MAX_REPEATED_PERCENT, col(n_words)
    )
    return (col(n_words) < MIN_WORDS) | is_repetitive


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its cost in seconds on the sample, and its rejection rate on rows that reach it."""

    rule: Rule
    cost: float
    selectivity: float


@dataclass(frozen=True)
class Cascade:
    """Quality rules in evaluation order."""

    steps: Sequence[CascadeStep]

    def rejected_by(self, text: Column | str) -> Column:
        """Return the name of the first failed rule, or null. Null text is treated as empty."""
        failures = (
            when(step.rule.rejects(null_to_empty(text)), step.rule.name)
            for step in self.steps
        )
        return coalesce(*failures, lit(None).cast("string"))

    def keeps(self, text: Column | str) -> Column:
        """Return whether the text passes every rule."""
        return self.rejected_by(text).isNull()


def filter_by_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Filter to rows whose ``text`` passes every rule, in a single pass without a shuffle.

    Null text is treated as empty, and long text is not truncated. Only ``text`` is evaluated, so
    duplicate rows get the same result. All columns are preserved, regardless of name or content.
    """
    return documents.filter(plan_cascade(documents, rules, sample_rows).keeps("text"))


def plan_cascade(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> Cascade:
    """Profile the rules on about ``sample_rows`` documents and order them to minimize cost.

    Rules that reject nothing in the sample (e.g. for an empty table) are ordered by cost alone.
    """
    texts = documents.select(null_to_empty("text").alias("text"))
    fraction = sample_rows / max(texts.count(), sample_rows)
    sampled_texts = texts.sample(fraction, seed=0).repartition(
        core_count(documents.sparkSession)
    )
    text = col("text")
    with persisted(sampled_texts) as sample:
        failures = array(*(when(rule.rejects(text), rule.name) for rule in rules))
        failure_counts = sample.groupBy(failures).count().collect()
        outcomes = {
            frozenset(failed_rules) - {None}: count
            for failed_rules, count in failure_counts
        }
        baseline = min(_time_predicate(sample, text == "") for _ in range(2))
        timings = {
            rule.name: _time_predicate(sample, rule.rejects(text)) - baseline
            for rule in rules
        }
    min_cost = max(_MIN_RELATIVE_COST * max(timings.values(), default=0), math.ulp(1.0))
    costs = {name: max(elapsed, min_cost) for name, elapsed in timings.items()}
    return order_rules(rules, costs, outcomes)


def order_rules(
    rules: Sequence[Rule],
    costs: Mapping[str, float],
    outcomes: Mapping[frozenset[str], int],
) -> Cascade:
    """Greedily order rules by rejection rate per unit cost on the remaining documents.

    ``outcomes`` counts documents by the set of rules they fail. Scoring only the remaining
    documents avoids crediting a rule for those an earlier rule already rejects (Babu et al., 2004).
    """
    pending, remaining, steps = list(rules), Counter(outcomes), []
    while pending:
        candidates = [
            CascadeStep(rule, costs[rule.name], _rejection_rate(rule, remaining))
            for rule in pending
        ]
        best = max(
            candidates, key=lambda step: (step.selectivity / step.cost, -step.cost)
        )
        steps.append(best)
        pending.remove(best.rule)
        remaining = Counter(
            {
                failed: n
                for failed, n in remaining.items()
                if best.rule.name not in failed
            }
        )
    return Cascade(steps)


def _rejection_rate(rule: Rule, outcomes: Counter) -> float:
    num_rejected = sum(
        count for failed_rules, count in outcomes.items() if rule.name in failed_rules
    )
    return num_rejected / max(outcomes.total(), 1)


def _time_predicate(sample: DataFrame, predicate: Column) -> float:
    """Time a predicate on the sample, after a warm-up run to exclude planning and compilation."""
    results = sample.select(predicate)
    results.collect()
    start = time.perf_counter()
    results.collect()
    return time.perf_counter() - start


def _exceeds_percent(count: Column, percent: int, total: Column) -> Column:
    return 100 * count.cast("bigint") > percent * total.cast("bigint")
