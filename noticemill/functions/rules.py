"""Ordered business rules."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


class Rule(NamedTuple):
    """A SQL ``condition`` and the ``outcome`` (string literal or Column) assigned to matching rows."""

    condition: str
    outcome: str | Column


def first_match(rules: Sequence[Rule], otherwise: str | None = None) -> Column:
    """Return the outcome of the first matching rule. A condition that evaluates to null does not match."""
    first_rule, *remaining_rules = rules
    outcome = when(expr(first_rule.condition), first_rule.outcome)
    for rule in remaining_rules:
        outcome = outcome.when(expr(rule.condition), rule.outcome)
    return outcome.otherwise(otherwise)
