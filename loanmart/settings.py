"""Business parameters and their defaults. Every job takes them as arguments."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

FIRST_MONTH = date(2023, 1, 1)
LAST_MONTH = date(2025, 12, 1)
# A loan is classified as bad at or above this many days past due.
BAD_DPD = 30
# Loans originated before this date have completed their full term.
COMPLETED_BEFORE = date(2024, 1, 1)
# The final installment number of a standard-term loan.
FINAL_INSTALLMENT = 10
# Models are trained on data available before this date and evaluated on later data.
TRAINING_CUTOFF = date(2025, 1, 1)


@dataclass(frozen=True)
class LabelDefinition:
    """Defines loan default as at least ``dpd`` days past due at exactly ``mob`` months on book."""

    dpd: int = BAD_DPD
    mob: int = 6

    @property
    def name(self) -> str:
        return f"{self.dpd}dpd_{self.mob}mob"

    @classmethod
    def from_name(cls, name: str) -> LabelDefinition:
        return cls(*map(int, name.removesuffix("mob").split("dpd_")))


DEFAULT_LABEL = LabelDefinition()
CANDIDATE_LABELS = tuple(
    LabelDefinition(dpd, mob) for dpd in (30, 60, 90) for mob in (3, 6, 9)
)


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months from ``start`` to ``end``; open-ended if ``end`` is None."""

    start: date = FIRST_MONTH
    end: date | None = None


def month_starts(start: date = FIRST_MONTH, end: date = LAST_MONTH) -> list[date]:
    """Return the first day of each month from ``start`` to ``end``, including both months."""
    first, last = (day.year * 12 + day.month - 1 for day in (start, end))
    return [date(index // 12, index % 12 + 1, 1) for index in range(first, last + 1)]
