"""Timestamp parsing for audit values, and exact timestamp arithmetic.

All timestamps are ``TIMESTAMP_NTZ``. Spark's ``date_trunc``, ``unix_micros`` and ``timestampdiff``
depend on the session time zone, so interval arithmetic is used to keep results independent of it.
"""

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
NULL_TIMESTAMP = "CAST(NULL AS TIMESTAMP_NTZ)"
MICROSECOND = "INTERVAL '0.000001' SECOND"
MINUTES_PER_DAY = 1440
MICROS_PER_MINUTE = 60_000_000

# yyyy-MM-dd HH:mm:ss with up to six fractional digits. A plain cast also accepts time zones and partial times.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d(?:\z|\.\d{1,6}\z)"


def parse_timestamp(text: str) -> str:
    """Parse ``text`` as a timestamp, returning null if the format or value is invalid."""
    return f"CASE WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def parse_day_number(number: str) -> str:
    """Parse a yyyyMMdd number as a midnight timestamp, or null if it is not a valid eight-digit date."""
    parts = f"{number} DIV 10000, {number} DIV 100 % 100, {number} % 100"
    return (
        f"CASE WHEN {number} BETWEEN 10000101 AND 99991231"
        f" THEN try_make_timestamp_ntz({parts}, 0, 0, 0) END"
    )


def to_day_number(timestamp: str) -> str:
    """Convert ``timestamp`` to a yyyyMMdd number."""
    return f"(year({timestamp}) * 10000 + month({timestamp}) * 100 + day({timestamp}))"


def truncate_to_day(timestamp: str) -> str:
    """Truncate ``timestamp`` to the start of the day."""
    return f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"


def truncate_to_second(timestamp: str) -> str:
    """Truncate ``timestamp`` to whole seconds."""
    return f"({timestamp} - pmod({micros_between(EPOCH, timestamp)}, 1000000) * {MICROSECOND})"


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from ``start`` to ``end``."""
    return f"(({end} - {start}) DIV {MICROSECOND})"


def seconds_between(start: str, end: str) -> str:
    """Return the number of seconds from ``start`` to ``end``, including the fractional part."""
    return f"({micros_between(start, end)} / 1000000)"


def add_minutes(timestamp: str, minutes: str | int) -> str:
    """Add a whole number of minutes to ``timestamp``."""
    return f"({timestamp} + ({minutes}) * INTERVAL '1' MINUTE)"


def whole_steps_between(start: str, end: str, step_mins: str | int) -> str:
    """Return the number of whole steps from ``start`` to ``end``, truncated towards zero."""
    return f"(({end} - {start}) DIV (({step_mins}) * INTERVAL '1' MINUTE))"


def steps_to_reach(start: str, timestamp: str, step_mins: str | int) -> str:
    """Return the smallest k, possibly negative, such that ``start`` plus k steps is at or after ``timestamp``."""
    delta_micros = micros_between(start, timestamp)
    step_micros = f"(({step_mins}) * {MICROS_PER_MINUTE}L)"
    return (
        f"(({delta_micros} + pmod(-{delta_micros}, {step_micros})) DIV {step_micros})"
    )
