"""A short-circuiting cascade of rejection rules that evaluates cheap, selective rules first."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, octet_length, when

from playtrail.llm.documents import sanitized_text
from playtrail.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Lower bound on a rule's cost in seconds, since shorter timings cannot be distinguished reliably.
_MIN_COST = 1e-3


@dataclass(frozen=True)
class Rule:
    """A named filter rule. The ``rejects`` predicate takes non-null text and returns true to drop the document."""

    name: str
    rejects: Callable[[Column], Column]


@dataclass(frozen=True)
class Cascade:
    """Rules in evaluation order. The order affects the cost, but never which documents are kept."""

    rules: tuple[Rule, ...]

    @classmethod
    def tuned(
        cls,
        docs: DataFrame,
        rules: Sequence[Rule],
        sample_rows: int = 500,
        seed: int = 0,
    ) -> Cascade:
        """Order ``rules`` by selectivity and cost, measured on a random sample of about ``sample_rows`` documents."""
        fraction = min(1.0, sample_rows / max(docs.count(), 1))
        with scratch_scope(docs.sparkSession):
            sample = materialize(
                docs.select(sanitized_text().alias("text"))
                .sample(fraction, seed)
                .repartition(1)
            )
            predicates = [rule.rejects(col("text")) for rule in rules]
            counts = {
                tuple(flags): count
                for flags, count in sample.groupBy(array(*predicates)).count().collect()
            }
            scan_cost = min(
                _time_expression(sample, octet_length("text")) for _ in range(2)
            )
            costs = [
                max(_time_expression(sample, predicate) - scan_cost, _MIN_COST)
                for predicate in predicates
            ]
        cascade = cls(tuple(rules[i] for i in order_rules_by_cost(counts, costs)))
        log.info(
            "trying rules in the order %s",
            ", ".join(rule.name for rule in cascade.rules),
        )
        return cascade

    def first_rejection(self, text: Column) -> Column:
        """Return the name of the first rule that rejects ``text``, or null. Later rules are not evaluated."""
        return coalesce(
            *(when(rule.rejects(text), rule.name) for rule in self.rules),
            lit(None).cast("string"),
        )

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add a ``rejected_by`` column with the name of the first rule that rejects each row, or null."""
        return docs.withColumn("rejected_by", self.first_rejection(sanitized_text()))

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that pass every rule, unchanged. Duplicates are preserved."""
        return docs.filter(self.first_rejection(sanitized_text()).isNull())


def order_rules_by_cost(
    outcome_counts: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Return rule indices in evaluation order, given the sampled row count for each combination of rejections.

    Greedily picks the rule that rejects the most remaining rows per unit cost, so rows rejected by an earlier
    rule do not count towards a later one. Ties are broken by lowest cost.
    """
    order: list[int] = []
    while len(order) < len(costs):
        remaining = {
            flags: count
            for flags, count in outcome_counts.items()
            if not any(flags[i] for i in order)
        }
        candidates = [
            (
                -sum(count for flags, count in remaining.items() if flags[i]) / cost,
                cost,
                i,
            )
            for i, cost in enumerate(costs)
            if i not in order
        ]
        order.append(min(candidates)[-1])
    return order


def _time_expression(sample: DataFrame, expr: Column) -> float:
    writer = sample.select(expr.alias("value")).write.format("noop").mode("append")
    start_time = time.perf_counter()
    writer.save()
    return time.perf_counter() - start_time
