"""An interpretable text quality classifier based on a sparse rule ensemble.

Implements RuleFit from Friedman and Popescu, "Predictive learning via rule ensembles" (2008). Every path in a set of
boosted trees is a candidate rule. An L1-regularized logistic regression selects a small subset, which is compiled into
one column expression. Scoring is a single pass in the JVM.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    when,
)

from showlake.functions.binding import let
from showlake.llm.frames import sample_labelled_docs, safe_ratio, sigmoid, sanitize_text
from showlake.llm.learning import SplitNode, fit_boosted_trees, fit_logistic


@dataclass(frozen=True)
class Condition:
    """A predicate on one statistic: ``> threshold`` if ``above`` is true, otherwise ``<= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics):
        """Evaluate the rule on statistics indexed by name, such as a struct column or a dict of numeric arrays."""
        predicates = (
            (operator.gt if condition.above else operator.le)(
                statistics[condition.statistic], condition.threshold
            )
            for condition in self.conditions
        )
        return reduce(operator.and_, predicates)

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds of good quality are the ``intercept`` plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """Return the probability of good quality for a ``text_statistics`` struct."""
        terms = (
            when(rule.holds(statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return sigmoid(sum(terms, lit(self.intercept)))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        return "\n".join(
            [
                f"{self.intercept:+.2f} always",
                *(f"{weight:+.2f} if {rule}" for rule, weight in ranked),
            ]
        )


def text_statistics(text: Column) -> Column:
    """Return a struct of document-level statistics that need no vocabulary. All are 0 for empty text."""

    def compute_statistics(parsed: Column) -> Column:
        text = parsed["text"]
        words = parsed["words"]
        lines = parsed["lines"]

        def character_ratio(pattern: str) -> Column:
            return safe_ratio(regexp_count(text, lit(pattern)), parsed["length"])

        statistics = {
            "words": size(words).cast("double"),
            "word_length": safe_ratio(length(array_join(words, "")), size(words)),
            "words_per_line": safe_ratio(size(words), size(lines)),
            "distinct_word_share": safe_ratio(size(array_distinct(words)), size(words)),
            "distinct_line_share": safe_ratio(size(array_distinct(lines)), size(lines)),
            "short_word_share": safe_ratio(
                size(F.filter(words, lambda word: length(word) <= 3)), size(words)
            ),
            "capital_share": character_ratio(r"\p{Lu}"),
            "digit_share": character_ratio(r"\p{Nd}"),
            "punctuation_share": character_ratio(r"[.,;:!?]"),
            "symbol_share": character_ratio(r"[\p{S}#%&*@\\_{}\[\]]"),
        }
        return struct(*(value.alias(name) for name, value in statistics.items()))

    words, lines = (
        regexp_extract_all(text, lit(pattern), 0) for pattern in (r"\S+", r"[^\n]+")
    )
    parsed = struct(
        text.alias("text"),
        length(text).alias("length"),
        words.alias("words"),
        lines.alias("lines"),
    )
    return let(parsed, compute_statistics)


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 20_000,
    num_trees: int = 30,
    max_depth: int = 3,
    l1_penalty: float = 1e-3,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for good, 0 for bad); null labels are ignored. A larger ``l1_penalty``
    keeps fewer rules. With only one class the model has no rules, and with no labels every score is 0.5.
    """
    sample = sample_labelled_docs(docs, labels, sample_rows)
    training_data = sample.select("label", inline(array(text_statistics(col("text")))))
    feature_names = training_data.columns[1:]
    training_matrix = np.array(sorted(training_data.collect()), dtype=float).reshape(
        -1, len(training_data.columns)
    )
    targets = training_matrix[:, 0]
    features = training_matrix[:, 1:]

    forest = fit_boosted_trees(
        features, targets, num_trees, max_depth, feature_share=0.5
    )
    candidate_rules = sorted(
        (rule for tree in forest.trees for rule in _extract_rules(tree, feature_names)),
        key=lambda r: len(r.conditions),
    )
    statistics = dict(zip(feature_names, features.T))
    # Deduplicate rules that match exactly the same examples, keeping the shortest.
    rules = list(
        {
            rule.holds(statistics).tobytes(): rule for rule in reversed(candidate_rules)
        }.values()
    )
    rule_matrix = np.array(
        [rule.holds(statistics) for rule in rules], dtype=float
    ).reshape(len(rules), len(targets))
    intercept, weights = fit_logistic(rule_matrix.T, targets, l1_penalty)
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability that ``text`` is of good quality.

    The score depends only on the text, so duplicate rows score the same. Null is treated as empty text, and texts are
    never truncated. Empty input returns no rows, and an existing ``score`` column is replaced.
    """
    return docs.withColumn(
        "score", let(let(sanitize_text(), text_statistics), model.score)
    )


def _extract_rules(
    node: SplitNode | float,
    feature_names: list[str],
    parent_conditions: tuple[Condition, ...] = (),
) -> Iterator[Rule]:
    """Yield a rule for the decision path to each descendant of ``node``."""
    if isinstance(node, SplitNode):
        for above, child in ((False, node.low), (True, node.high)):
            conditions = (
                *parent_conditions,
                Condition(feature_names[node.feature], above, node.threshold),
            )
            yield Rule(conditions)
            yield from _extract_rules(child, feature_names, conditions)
