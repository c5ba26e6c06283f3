"""Order-independent checksums for comparing row sets. Hashes are summed, so duplicates do not cancel out."""

from collections.abc import Iterable


def row_hash(values: Iterable[str]) -> str:
    """Return a null-aware 64-bit hash of ``values``. Spark's built-in hash skips nulls."""
    return f"xxhash64({', '.join(f'{value} IS NULL, {value}' for value in values)})"


def sides_differ(values: Iterable[str]) -> str:
    """Return an aggregate that is true if the source (``is_source``) and target checksums differ."""
    return f"sum(CAST({row_hash(values)} AS DECIMAL(25)) * IF(is_source, 1, -1)) <> 0"
