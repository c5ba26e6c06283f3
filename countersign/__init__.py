"""Countersign reconciles row counts between replicated tables and their sources on Spark."""

__version__ = "0.1.0"
