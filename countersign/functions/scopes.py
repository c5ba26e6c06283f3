"""Filters that define the scope of a row count: checkpoint cutoffs, date windows and replica filters."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from enum import StrEnum
from typing import Self

from countersign.errors import SetupError
from countersign.functions import times
from countersign.functions.expressions import literal

# The replication tool's conventions: the origin column and the soft-delete marker.
ORIGIN_COLUMN = "dsn"
DELETED = "D"


class CutoffPrecision(StrEnum):
    """The precision at which an audit time is compared with a checkpoint.

    Most databases compare exactly, the lake by whole seconds, and Teradata by whole days.
    Each rule is applied as a bound on the untransformed column to allow predicate pushdown.
    """

    EXACT = "EXACT"
    SECOND = "SECOND"
    DAY = "DAY"

    def first_checkpoint(self, audit_time: str) -> str:
        """Return the earliest checkpoint that covers ``audit_time``."""
        if self is CutoffPrecision.SECOND:
            return times.truncate_to_second(audit_time)
        if self is CutoffPrecision.DAY:
            return times.truncate_to_day(audit_time)
        return audit_time

    def last_covered(self, checkpoint: str) -> str:
        """Return the latest audit time that ``checkpoint`` covers."""
        if self is CutoffPrecision.EXACT:
            return checkpoint
        return f"({self.first_checkpoint(checkpoint)} + INTERVAL '1' {self} - {times.MICROSECOND})"

    def bound(self, checkpoint: datetime) -> tuple[str, datetime]:
        """Return the comparison operator and upper bound that select the rows a known checkpoint covers."""
        if self is CutoffPrecision.SECOND:
            return "<", checkpoint.replace(microsecond=0) + timedelta(seconds=1)
        if self is CutoffPrecision.DAY:
            return "<", datetime.combine(checkpoint.date(), time.min) + timedelta(
                days=1
            )
        return "<=", checkpoint


@dataclass(frozen=True)
class DateWindow:
    """A time range from 00:00 on ``lower`` to 00:00 on ``upper``, inclusive at both ends."""

    lower: date
    upper: date

    def __post_init__(self) -> None:
        if self.lower > self.upper:
            raise SetupError(
                f"the window starts on {self.lower}, after its end {self.upper}"
            )

    @classmethod
    def parse(cls, lower: str, upper: str) -> Self:
        """Build a window from two yyyy-MM-dd arguments."""
        return cls(_parse_date(lower), _parse_date(upper))

    @property
    def start(self) -> datetime:
        return datetime.combine(self.lower, time.min)

    @property
    def end(self) -> datetime:
        return datetime.combine(self.upper, time.min)

    def contains(self, audit_time: str) -> str:
        """Return a predicate that is true if ``audit_time`` falls within the window."""
        return f"{audit_time} BETWEEN {literal(self.start)} AND {literal(self.end)}"

    def every_date(self) -> str:
        """Return an expression that generates one row per date from ``lower`` to ``upper``."""
        return f"explode(sequence({literal(self.lower)}, {literal(self.upper)}))"


def _parse_date(text: str) -> date:
    try:
        return datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        raise SetupError(f"{text!r} is not a date of the form yyyy-MM-dd") from None


def last_covered(cutoff: str, checkpoint: str) -> str:
    """Apply ``CutoffPrecision.last_covered`` using each row's rule from the column ``cutoff``."""
    branches = " ".join(
        f"WHEN '{rule}' THEN {rule.last_covered(checkpoint)}"
        for rule in CutoffPrecision
    )
    return f"CASE {cutoff} {branches} END"


def first_checkpoint(cutoff: str, audit_time: str) -> str:
    """Apply ``CutoffPrecision.first_checkpoint`` using each row's rule from the column ``cutoff``."""
    branches = (
        f"WHEN '{rule}' THEN {rule.first_checkpoint(audit_time)}"
        for rule in CutoffPrecision
    )
    return f"CASE {cutoff} {' '.join(branches)} END"


def first_checkpoint_for_day_number(number: str) -> str:
    """Return the earliest checkpoint whose yyyyMMdd value is at least ``number``, or null if none exists.

    Day numbers are compared numerically, so 0 is always covered and 20240230 is covered from 1 March.
    """
    year = f"{number} DIV 10000"
    month = f"{number} DIV 100 % 100"
    day = f"{number} % 100"
    month_start = f"make_date({year}, {month}, 1)"
    return f"""CAST(CASE
        WHEN {number} <= 10101 THEN DATE '0001-01-01'
        WHEN {number} > 99991231 THEN NULL
        WHEN {month} = 0 THEN make_date({year}, 1, 1)
        WHEN {month} > 12 THEN make_date({year} + 1, 1, 1)
        ELSE least(date_add({month_start}, greatest({day}, 1) - 1), add_months({month_start}, 1))
    END AS TIMESTAMP_NTZ)"""


def matches_origin(tag: str, origin: str) -> str:
    """Return a predicate for replica rows with exactly this origin. A null on either side never matches."""
    return f"coalesce({tag} = {origin}, false)"


def not_deleted(marker: str) -> str:
    """Return a predicate that excludes soft-deleted replica rows and rows with a null marker."""
    return f"coalesce({marker} <> {literal(DELETED)}, false)"
