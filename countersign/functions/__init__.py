"""Spark SQL expression builders.

Each takes SQL expression strings and returns one for use in ``selectExpr``, ``where`` or ``expr``.
They use only built-in functions, so everything stays inside whole-stage code generation.
"""
