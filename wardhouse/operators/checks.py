"""Declarative data-quality rules. All rules for a table are evaluated in a single pass."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

ROW_COUNT = "row_count"
LENGTH = "length"
RANGE = "range"


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a table's row count, or on the length or value of one column."""

    check: str
    column: str
    low: float
    high: float

    def _measure(self) -> Column:
        return F.length(self.column) if self.check == LENGTH else F.col(self.column)

    def observed(self) -> tuple[Column, Column]:
        """Return min and max aggregates of the checked metric. Nulls are ignored and NaN sorts highest."""
        if self.check == ROW_COUNT:
            return F.count("*"), F.count("*")
        metric = self._measure()
        return F.min(metric), F.max(metric)

    def passed(self) -> Column:
        """Return an aggregate that is true if the metric is within bounds. An empty or all-null column fails."""
        observed_min, observed_max = self.observed()
        return F.coalesce(
            (observed_min >= self.low) & (observed_max <= self.high), F.lit(False)
        )

    def broken(self) -> Column:
        """Return a row-level predicate that is true for out-of-bounds values and null for null values."""
        if self.check == ROW_COUNT:
            raise ValueError("A single row cannot break a row-count rule")
        return ~self._measure().between(self.low, self.high)


def check_row_count(expected_count: int) -> Rule:
    """Build a rule requiring exactly ``expected_count`` rows."""
    return Rule(ROW_COUNT, "*", expected_count, expected_count)


def check_length(column: str, length: int) -> Rule:
    """Build a rule requiring every value to have exactly ``length`` characters."""
    return Rule(LENGTH, column, length, length)


def check_range(column: str, low: float, high: float) -> Rule:
    """Build a rule requiring every value to be between ``low`` and ``high``, inclusive."""
    return Rule(RANGE, column, low, high)


def _check_table(table_name: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def build_finding(rule: Rule) -> Column:
        observed_min, observed_max = rule.observed()
        labels = map(F.lit, (table_name, rule.check, rule.column))
        return F.struct(
            *labels,
            observed_min.cast("double"),
            observed_max.cast("double"),
            rule.passed(),
        )

    return (
        df.agg(F.array(*map(build_finding, rules)).alias("findings"))
        .select(F.inline("findings"))
        .toDF(
            "table_name",
            "check_name",
            "column_name",
            "observed_min",
            "observed_max",
            "passed",
        )
    )


def run_checks(
    tables: Mapping[str, DataFrame], suite: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Evaluate a suite of rules keyed by table name. Return one report row per rule, whether it passed or failed."""
    reports = [_check_table(name, tables[name], rules) for name, rules in suite.items()]
    return reduce(DataFrame.unionByName, reports)


class ChecksFailed(Exception):
    """Raised when at least one rule in a report has failed."""


def _format_finding(finding: Row) -> str:
    return (
        f"{'passed' if finding.passed else 'FAILED'}  {finding.table_name}.{finding.column_name} "
        f"{finding.check_name}: observed {finding.observed_min} to {finding.observed_max}"
    )


def log_report(report: DataFrame) -> list[Row]:
    """Collect a report, log each finding (failures as warnings), and return the rows."""
    findings = report.collect()
    for finding in findings:
        log.log(
            logging.INFO if finding.passed else logging.WARNING,
            _format_finding(finding),
        )
    return findings


def require_passed(findings: Sequence[Row]) -> None:
    """Raise ``ChecksFailed`` if any rule in a collected report failed, listing every failure."""
    failures = [_format_finding(finding) for finding in findings if not finding.passed]
    if failures:
        raise ChecksFailed(
            "\n".join([f"{len(failures)} of {len(findings)} rules failed:", *failures])
        )
