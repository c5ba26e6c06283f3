"""Helpers for safely embedding Python values and identifiers in Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The dollar sign is escaped because Spark expands ${name} even inside a string literal.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})

WHITESPACE_CHARS = " \t\r\n"


def parse_exprs(*expressions: str) -> list[Column]:
    """Parse SQL expressions into columns, for ``agg`` and other methods that do not accept SQL strings."""
    return [F.expr(expr) for expr in expressions]


def parse_aliased_exprs(
    expressions: Mapping[str, str], template: str = "{}"
) -> list[Column]:
    """Parse an alias-to-expression mapping into columns, wrapping each expression in ``template``."""
    return parse_exprs(
        *(f"{template.format(expr)} AS {alias}" for alias, expr in expressions.items())
    )


def cast_to_schema(schema: StructType) -> list[str]:
    """Return expressions that select the columns of ``schema`` and cast them to its types."""
    return [
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]


def literal(value: str | int | float | date | datetime) -> str:
    """Format a typed SQL literal. A ``datetime`` is a wall-clock time, regardless of the session time zone."""
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no literal for a value of type {type(value).__name__}")


def quote_identifier(name: str) -> str:
    """Quote a column, table or database name."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Return an ``IN`` predicate over string literals, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(literal(choice) for choice in choices)
    return f"{value} IN ({in_list})" if in_list else "false"


def trim_to_null(expr: str) -> str:
    """Trim whitespace from a manually maintained setting, returning null if the result is empty."""
    return f"nullif(btrim({expr}, {literal(WHITESPACE_CHARS)}), '')"


def normalize_keyword(expr: str) -> str:
    """Uppercase a system or column name. Only ASCII letters are converted, regardless of locale."""
    return f"translate({expr}, '{ascii_lowercase}', '{ascii_uppercase}')"


def prevent_inlining(value: str) -> str:
    """Wrap an expensive projected expression so that downstream filters do not re-evaluate it.

    Catalyst inlines a projected expression into every filter on it, but does not inline generator output.
    """
    return f"explode(array({value}))"


def to_lossless_json(value: str) -> str:
    """Serialize a struct or array to JSON that round-trips, preserving nulls and microsecond precision."""
    ts_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    options = (
        "ignoreNullFields",
        "false",
        "timestampNTZFormat",
        ts_format,
        "timestampFormat",
        f"{ts_format}XXX",
    )
    return f"to_json({value}, map({', '.join(map(literal, options))}))"
