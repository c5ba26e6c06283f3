"""Errors that a caller can correct."""


class SetupError(ValueError):
    """Raised when an argument, a setting or the control table prevents a job from starting."""


class SchemaMismatchError(ValueError):
    """Raised when the rows being written do not match the target table's columns or types."""
