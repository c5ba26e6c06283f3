"""Identify when source and target mismatches occurred."""
