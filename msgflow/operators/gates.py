"""Row tests with a filter and thresholds, that decide if a table may be published."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowTest:
    """Counts the rows within ``where`` for which ``failing`` holds.

    More failures than ``warn_above`` give a warning, more than ``error_above``
    an error.
    """

    name: str
    failing: str
    where: str = "true"
    warn_above: int = 0
    error_above: int = 0

    def failing_rows(self, df: DataFrame) -> DataFrame:
        return df.where(f"({self.where}) AND ({self.failing})")

    def outcome(self, failures: int) -> str:
        if failures > self.error_above:
            return "error"
        return "warn" if failures > self.warn_above else "pass"


def count_failures(df: DataFrame, tests: list[RowTest]) -> dict[str, int]:
    """Failures of all tests of a table, in one scan."""
    counts = [F.count_if(F.expr(f"({t.where}) AND ({t.failing})")).alias(t.name) for t in tests]
    return df.agg(*counts).first().asDict()
