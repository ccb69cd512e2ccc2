"""Row-level data quality rules for both batch and streaming DataFrames."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Literal

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from tollhouse.functions import count_rows, present


@dataclass(frozen=True)
class Rule:
    """A SQL condition that rows should satisfy, and the action to take on a violation.

    'fail' aborts the load, 'drop' quarantines the row and 'warn' only counts it.
    """

    name: str
    action: Literal["fail", "drop", "warn"]
    condition: str

    def is_broken(self) -> Column:
        """Return a non-null violation flag. A null condition counts as a violation except for 'warn' rules."""
        return expr(
            f"({self.condition}) IS {'FALSE' if self.action == 'warn' else 'NOT TRUE'}"
        )

    @property
    def error_message(self) -> str:
        return f"a row breaks the rule {self.name}."


class RuleViolation(RuntimeError):
    """Raised when a row violates a 'fail' rule during a load."""

    def __init__(self, rule: Rule) -> None:
        super().__init__(f"Load stopped: {rule.error_message}")
        self.rule = rule


class RuleSet:
    """Rules in their reporting order. Every row is either clean or quarantined, never both."""

    def __init__(self, *rules: Rule) -> None:
        self.rules = rules
        self._fail_rules = [rule for rule in rules if rule.action == "fail"]
        self._drop_rules = [rule for rule in rules if rule.action == "drop"]
        self._meets_drop_rules = (
            " AND ".join(f"({rule.condition})" for rule in self._drop_rules) or "true"
        )

    def is_rejected(self) -> Column:
        """Return a non-null flag that is true if the row violates any 'drop' rule."""
        return expr(f"({self._meets_drop_rules}) IS NOT TRUE")

    def passing(self, df: DataFrame) -> DataFrame:
        """Return rows that pass all 'drop' rules, allowing predicate pushdown. Use for analyses, not loads."""
        return df.filter(self._meets_drop_rules)

    def clean(self, df: DataFrame) -> DataFrame:
        """Return rows that pass all 'drop' rules. Any row that violates a 'fail' rule raises an error."""
        return df.filter(self._unless_fatal(~self.is_rejected()))

    def quarantine(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by ``clean``, with the violated rules in ``quarantine_reasons``."""
        reasons = present(
            when(rule.is_broken(), rule.name) for rule in self._drop_rules
        )
        return df.filter(self._unless_fatal(self.is_rejected())).withColumn(
            "quarantine_reasons", reasons
        )

    def metrics(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Count passed and failed rows per group and rule in a single pass."""
        return self.count_outcomes(self.outcomes(df, keep=by), by)

    def outcomes(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the ``keep`` columns and one violation flag per rule, named after the rule."""
        return df.select(
            *keep, *[rule.is_broken().alias(rule.name) for rule in self.rules]
        )

    def count_outcomes(self, outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
        """Compute ``metrics`` from ``outcomes``, aggregating before exploding to one row per rule."""
        failure_counts = [
            struct(
                lit(rule.name).alias("rule_name"),
                lit(rule.action).alias("rule_action"),
                count_if(rule.name).alias("failed_rows"),
            )
            for rule in self.rules
        ]
        passed_count = col("tested_rows") - col("failed_rows")
        return (
            outcomes.groupBy(*by)
            .agg(count_rows("tested_rows"), array(*failure_counts).alias("failures"))
            .select(*by, "tested_rows", inline("failures"))
            .select(
                *by,
                "rule_name",
                "rule_action",
                passed_count.alias("passed_rows"),
                "failed_rows",
            )
        )

    @contextmanager
    def reporting_violations(self) -> Iterator[None]:
        """Re-raise a Spark job failure caused by a 'fail' rule as a ``RuleViolation``."""
        try:
            yield
        except PySparkException as error:
            for rule in self._fail_rules:
                if f"[USER_RAISED_EXCEPTION] {rule.error_message}" in str(error):
                    raise RuleViolation(rule) from error
            raise

    def _unless_fatal(self, condition: Column) -> Column:
        # Use one expression: with two filters, the optimizer could drop a row before the 'fail' rules check it.
        for rule in reversed(self._fail_rules):
            condition = when(
                rule.is_broken(), raise_error(rule.error_message)
            ).otherwise(condition)
        return condition
